"""Builders for small test inputs. All addresses, IDs, log lines and malformed text are synthetic."""

import json
import os
import random
import time
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hitloom.functions.clock import DAY, HOUR, MINUTE, SECOND, SITE_ZONE
from hitloom.schemas import EVENT_FIELDS, TABLES
from hitloom.sources.tables import stream_parquet

NOON = SITE_ZONE.millis("2024-03-01 12:00")
LINE = (
    '192.0.2.10 - - [25/Mar/2021:14:47:36 +0800] "POST /collect?evt=pv HTTP/1.0" 200 0 "-" '
    '"Agent/1.0 (test)" "192.0.2.1"'
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ids = count(1)


def message(arrival: float = NOON, **fields: object) -> dict:
    """Build a feed row with a unique ``msg_id``, received at ``arrival`` (epoch milliseconds)."""
    return {
        "msg_id": next(_ids),
        "shard": 0,
        "received_at": _EPOCH + timedelta(milliseconds=arrival),
    } | fields


def event(
    offset_ms: int,
    evt: str = "pv",
    url: str | None = "home",
    arrival: int | None = None,
    **fields: object,
) -> dict:
    """Build a tracked event ``offset_ms`` milliseconds after noon. Arrival time defaults to the event time."""
    defaults = {
        "evt": evt,
        "app": "shop",
        "uid": "ann",
        "ts": str(NOON + offset_ms),
        "url": url,
        "action": None,
    }
    return message(
        NOON + (offset_ms if arrival is None else arrival), **defaults | fields
    )


def as_payload(row: dict) -> dict:
    """Convert a tracked event to an event topic row by adding its JSON payload."""
    return row | {"payload": json.dumps({name: row[name] for name in EVENT_FIELDS})}


def to_arrow(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def make_dataframe(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(to_arrow(table, rows), TABLES[table])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(to_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


class FileStreamFixture:
    """A streaming file source whose input directory is populated one file at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        table: str,
        files_per_batch: int | None = None,
    ) -> None:
        self._folder = folder / "inbox"
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = stream_parquet(
            spark, str(self._folder), TABLES[table], files_per_batch
        )
        self._opened = time.time()

    def deliver(self, rows: Iterable[dict]) -> DataFrame:
        """Write ``rows`` to a new input file and return the stream."""
        temp_path = self._folder / ".incoming"
        pq.write_table(to_arrow(self._table, rows), temp_path)
        file_number = next(self._numbers)
        os.utime(temp_path, (self._opened, self._opened + file_number))
        temp_path.rename(self._folder / f"{file_number}.parquet")
        return self.stream

    def replay(self, data_dir: str, num_files: int) -> Iterator[DataFrame]:
        """Replay a table in arrival order as ``num_files`` input files, yielding the stream after each one."""
        rows = (
            pq.read_table(f"{data_dir}/{self._table}.parquet")
            .sort_by("received_at")
            .to_pylist()
        )
        for part in range(num_files):
            yield self.deliver(
                rows[
                    part * len(rows) // num_files : (part + 1) * len(rows) // num_files
                ]
            )


def delete_last_commit(checkpoint: str) -> None:
    """Delete a stopped stream's latest commit to simulate a crash just after writing its last micro-batch."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class EdgeCaseTables:
    """Generator of random tables with many ties, boundary values, nulls, duplicates and malformed strings."""

    ANCHORS = [
        "2024-02-26",
        "2024-02-28 09:00",
        "2024-03-01",
        "2024-03-02 20:12",
        "2024-03-04",
        "2024-03-06",
    ]
    STEPS = [
        0,
        0,
        5 * SECOND,
        10 * SECOND,
        MINUTE,
        MINUTE,
        5 * MINUTE,
        30 * MINUTE,
        HOUR,
    ]
    BAD_CLOCKS = [
        None,
        "",
        "0",
        "-1",
        "1.5",
        " 17",
        "17\n",
        "+17",
        "undefined",
        "9" * 13,
        "9" * 14,
        "0001",
        "١٢",
    ]
    APPS = ["shop"] * 8 + ["news", "news", "SHOP", "shop ", "", None]
    UIDS = ["kiosk"] * 6 + ["ann", "Ann", "bo", "cy", "～", "😀", "", None]
    URLS = ["home", "order/cart", "order/checkout", "order/done"] * 3 + [
        *(
            "a/b",
            "/a//b/c?x=/y",
            "/",
            "～",
            "😀",
            'say "hi"',
            "é",
            "é",
            "two\nlines",
            "",
            None,
        )
    ]
    EXTRAS = [""] * 9 + [
        *(
            "&evt",
            "&uid&app=",
            "&url=a=b",
            "&app==x",
            "&EVT=pv",
            "&&=x&",
            "&x=%zz",
            "&x=%",
            "&==",
            "&%3D",
            "&url=%E9",
        ),
        *(
            "&url=a%3Fx%3D1%26evt%3Dpv",
            "?uid=late",
            "&utm_source=a+b",
            "&utm_source=a%20b&utm_medium=",
            "&url=%252F",
        ),
    ]
    REQUESTS = [
        "GET /",
        "GET /?evt=pv",
        "GET /item/7/8x/09",
        "GET /item/12/",
        "HEAD /a?",
        "GET 5",
        "-",
        "",
        None,
    ]

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def write(self, folder: Path, num_rows: int = 1500) -> str:
        """Write all tables, with about ``num_rows`` rows per feed (twice as many for tracked events)."""
        return write_tables(
            folder,
            tracked_events=self._replayed(self._feed(2 * num_rows, self._event)),
            access_records=self._replayed(self._feed(num_rows, self._record)),
            access_lines=self._feed(
                num_rows, lambda time_ms: {"log": self._line(time_ms)}
            ),
            event_messages=self._feed(
                num_rows,
                lambda time_ms: {"payload": self._payload(self._event(time_ms))},
            ),
            parsed_log_messages=self._feed(
                num_rows,
                lambda time_ms: {"payload": self._payload(self._record(time_ms))},
            ),
            robot_labels=[
                {
                    "client_addr": f"192.0.2.{n}",
                    "is_robot": n < 3,
                    "held_out": n % 2 == 1,
                }
                for n in range(7)
            ],
        )

    def _feed(self, num_rows: int, make_fields: Callable[[int], dict]) -> list[dict]:
        feed = []
        for msg_id in self._random.sample(range(-num_rows, 3 * num_rows), num_rows):
            time_ms = (
                SITE_ZONE.millis(self._pick(self.ANCHORS)) + self._step() + self._step()
            )
            delay = self._pick(
                [0, 0, 0.25, 7, self._step(), self._step(), DAY, -DAY, DAY + 1]
            )
            feed.append(
                message(
                    time_ms + delay,
                    msg_id=msg_id,
                    shard=self._pick([0, 0, 0, 1, 5]),
                    **make_fields(time_ms),
                )
            )
        return feed

    def _step(self) -> int:
        return self._pick(self.STEPS) * self._pick([-1, 1]) + self._pick(
            [-1, 0, 0, 0, 1]
        )

    def _replayed(self, feed: list[dict]) -> list[dict]:
        resent = [feed[0] | {"msg_id": 10**12 + n} for n in range(len(feed) // 10)]
        return feed + resent + self._random.choices(feed, k=len(feed) // 10)

    def _event(self, time_ms: int) -> dict:
        return {
            "evt": self._pick(["pv"] * 9 + ["cli"] * 4 + ["PV", "pv ", "", None]),
            "app": self._pick(self.APPS),
            "uid": self._pick(self.UIDS),
            "ts": (
                str(time_ms)
                if self._random.random() < 0.93
                else self._pick(self.BAD_CLOCKS)
            ),
            "url": self._pick(self.URLS),
            "action": self._pick(
                ["submitOrder", "submitOrder", "zoom", "a\nb", "", None]
            ),
        }

    def _record(self, time_ms: int) -> dict:
        household_id = self._random.randrange(300)
        beacon = self._event(time_ms) | (
            {"uid": f"u{household_id + self._pick([0, 1, 9])}"}
            if household_id % 2
            else {}
        )
        query = "&".join(
            f"{key}={quote_plus(value)}"
            for key, value in beacon.items()
            if value is not None
        )
        return {
            "remote_addr": self._pick(
                ["192.0.2.1", "192.0.2.2", "2001:db8::1", "-", "", None]
            ),
            "remote_user": self._pick(["-", "ann"]),
            "time_local": self._pick(
                [time_ms] * 30 + [None, -1, 0, 10**13 - 1, 10**13, 2**63 - 1]
            ),
            "request": self._pick(
                [f"POST /collect?{query}{self._pick(self.EXTRAS)}"] * 20 + self.REQUESTS
            ),
            "status": self._pick(
                ["200"] * 6
                + ["404", "404", "500", "503", "302", "000", "5000", "-", "", None]
            ),
            "body_bytes_sent": self._pick(
                ["0", "17", "0042", "9" * 12, "9" * 13, str(household_id), "-", None]
            ),
            "http_referer": self._pick(
                [
                    "-",
                    "HTTPS://A.example:8/x",
                    "http://É.example#x",
                    "http://",
                    "a:b",
                    "",
                    None,
                ]
            ),
            "http_user_agent": self._pick(
                ["Fox/12.1 (x)", "Fox/x", "Fox 1/2", "/3", "-/4", "bot", "-", "", None]
            ),
            "http_x_forwarded_for": self._pick(
                [f"192.0.2.{household_id}"] * 4 + ["192.0.2.4, 10.0.0.1", "-", "", None]
            ),
        }

    def _line(self, time_ms: int) -> str | None:
        local_time = f"{_EPOCH + timedelta(milliseconds=time_ms + SITE_ZONE.offset):%d/%b/%Y:%H:%M:%S}"
        local_time = self._pick(
            [local_time] * 20 + [local_time.upper(), "30/Feb/2024:00:00:00", "no"]
        )
        fields = self._record(time_ms) | {
            "time": f"{local_time} {self._pick(['+0800'] * 9 + ['+0530', '-0330', 'local'])}"
        }
        line = (
            '{remote_addr} - {remote_user} [{time}] "{request} HTTP/1.1" {status} {body_bytes_sent} '
            '"{http_referer}" "{http_user_agent}" "{http_x_forwarded_for}"'
        ).format(**fields)
        return self._pick(
            [line] * 15
            + [f"host nginx: {line}", f'{line} "x" 0.1\n', line[:70], "", None]
        )

    def _payload(self, fields: dict) -> str | None:
        fields = fields | self._pick(
            [{}] * 6
            + [{"uid": 7}, {"time_local": "soon"}, {"x": [1.5], "EVT": {"ts": True}}]
        )
        if (fields.get("ts") or "").startswith("170") and self._pick([True, False]):
            fields["ts"] = int(fields["ts"])
        text = json.dumps(fields, ensure_ascii=self._pick([True, False]))
        malformed = [
            text[:-1],
            f"{text} x",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
            "{}",
            "null",
            "",
            None,
        ]
        return self._pick(
            [text] * 40
            + [f" {text}\n", text[:-1] + ', "app": "again", "x": false}', *malformed]
        )
