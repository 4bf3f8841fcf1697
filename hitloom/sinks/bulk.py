"""The executor side of bulk indexing: fill requests, send them and check every document's result."""

import base64
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext

MAX_DOCUMENTS = 1_000
MAX_BYTES = 2 * 1024 * 1024

# HTTP statuses that mean "not now" and not "never".
_RETRYABLE = (429, 502, 503, 504)
_TIMEOUT_SECONDS = 60

Transport = Callable[[str, Mapping[str, str], bytes], tuple[int, bytes]]


class BulkError(RuntimeError):
    """The search cluster refused a request or a document, or stayed unavailable."""


def batch_entries(
    entries: Iterable[bytes], max_documents: int, max_bytes: int
) -> Iterator[list[bytes]]:
    """Group entries into requests within both limits; an oversized entry travels alone."""
    request, size = [], 0
    for entry in entries:
        if request and (len(request) == max_documents or size + len(entry) > max_bytes):
            yield request
            request, size = [], 0
        request.append(entry)
        size += len(entry)
    if request:
        yield request


def pack_batches(
    batches: Iterable[pa.RecordBatch], max_documents: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Turn a task's entries into rows of ``request_id`` and ``body``, one request at a time."""
    task = TaskContext.get().partitionId()
    for number, request in enumerate(
        batch_entries(_entries(batches), max_documents, max_bytes)
    ):
        body = pa.array([b"".join(request)], pa.string())
        yield pa.RecordBatch.from_pydict(
            {"request_id": [f"{task}-{number}"], "body": body}
        )


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        yield from batch.column("entry").to_pylist()


def http_post(url: str, headers: Mapping[str, str], body: bytes) -> tuple[int, bytes]:
    """Send a request and return the status and body of the answer."""
    request = urllib.request.Request(url, body, dict(headers), method="POST")
    try:
        with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, error.read()


@dataclass(frozen=True)
class BulkClient:
    """Talks to the ``_bulk`` endpoint of an Elasticsearch-compatible cluster.

    The password travels only in the request header: it is in no plan, option or printed form.
    """

    hosts: Sequence[str]
    username: str | None = None
    password: str = field(default="", repr=False)
    attempts: int = 5
    backoff_seconds: float = 1.0
    transport: Transport = field(default=http_post, repr=False)

    def send_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Deliver a task's entries, taking turns on the hosts, and count the ``documents`` sent."""
        requests = batch_entries(_entries(batches), MAX_DOCUMENTS, MAX_BYTES)
        for turn, request in enumerate(requests, start=TaskContext.get().partitionId()):
            self.send(request, turn)
            yield pa.RecordBatch.from_pydict({"documents": [len(request)]})

    def send(self, entries: Sequence[bytes], turn: int = 0) -> None:
        """Index the entries, resending to the next host only those that were put off."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            entries = self._put_off(
                self.hosts[(turn + attempt) % len(self.hosts)], entries
            )
            if not entries:
                return
        raise BulkError(
            f"{len(entries)} documents were not indexed after {self.attempts} attempts"
        )

    def _put_off(self, host: str, entries: Sequence[bytes]) -> Sequence[bytes]:
        try:
            status, answer = self.transport(
                f"{host.rstrip('/')}/_bulk", self._headers(), b"".join(entries)
            )
        except OSError:
            return entries
        if status in _RETRYABLE:
            return entries
        if status != 200:
            raise BulkError(f"the bulk request was refused with status {status}")
        results = [item["index"] for item in json.loads(answer)["items"]]
        for result in results:
            if result["status"] >= 300 and result["status"] not in _RETRYABLE:
                raise BulkError(
                    f"document {result.get('_id')} was refused: {result.get('error')}"
                )
        return [
            entry
            for entry, result in zip(entries, results, strict=True)
            if result["status"] in _RETRYABLE
        ]

    def _headers(self) -> dict[str, str]:
        headers = {"Content-Type": "application/x-ndjson"}
        if self.username is not None:
            login = base64.b64encode(
                f"{self.username}:{self.password}".encode()
            ).decode()
            headers["Authorization"] = f"Basic {login}"
        return headers
