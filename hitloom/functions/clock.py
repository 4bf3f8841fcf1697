"""Arithmetic on epoch milliseconds, independent of the session time zone."""

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitloom.functions.text import column, parse_unsigned_int

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 13-digit epoch milliseconds cover dates up to the year 2286; longer values use other units or are invalid.
MILLIS_DIGITS = 13


def parse_millis(text: Column | str) -> Column:
    """Parse a client timestamp as epoch milliseconds, returning null unless it is 1 to 13 digits."""
    return parse_unsigned_int(text, MILLIS_DIGITS)


def is_millis(value: Column | str) -> Column:
    """Check whether a value is in the timestamp range that ``parse_millis`` accepts."""
    return column(value).between(0, 10**MILLIS_DIGITS - 1)


def floor_to(value: Column | str, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``, including for negative values."""
    return column(value) - F.pmod(value, F.lit(width))


def arrival_millis() -> Column:
    """Return the time the broker received the message, in whole epoch milliseconds."""
    return F.unix_millis("received_at")


def is_near_arrival(millis: Column | str, tolerance: int) -> Column:
    """Check whether a timestamp is at most ``tolerance`` before or after the message's arrival time."""
    return F.abs(column(millis) - arrival_millis()) <= tolerance


def format_interval(millis: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{millis} milliseconds"


@dataclass(frozen=True)
class Zone:
    """A fixed UTC offset that determines wall-clock times and day boundaries."""

    offset: int

    @classmethod
    def of(cls, offset: str) -> "Zone":
        """Parse a UTC offset such as ``+08:00`` or ``-0500``."""
        return cls(
            datetime.strptime(offset, "%z").utcoffset() // timedelta(milliseconds=1)
        )

    def millis(self, wall_clock: str) -> int:
        """Convert an ISO date or wall-clock time in this zone to epoch milliseconds."""
        as_utc = datetime.fromisoformat(wall_clock).replace(tzinfo=UTC)
        return round(as_utc.timestamp() * SECOND) - self.offset

    def wall_clock(self, millis: Column | str) -> Column:
        """Convert epoch milliseconds to local time in this zone, as a ``timestamp_ntz``."""
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return F.timestamp_add("MILLISECOND", column(millis) + self.offset, epoch)

    def instant_sql(self, local_millis: str) -> str:
        """Return SQL that converts a local time in milliseconds to epoch milliseconds."""
        return f"{local_millis} - ({self.offset})"

    def floor(self, millis: Column | str, width: int) -> Column:
        """Return the start of the local hour, day or other period, in epoch milliseconds."""
        return floor_to(column(millis) + self.offset, width) - self.offset

    def time_of_day(self, millis: Column | str) -> Column:
        """Return the milliseconds since local midnight."""
        return F.pmod(column(millis) + self.offset, F.lit(DAY))

    def day(self, millis: Column | str) -> Column:
        """Return the local date."""
        return F.date_from_unix_date(
            F.floor((column(millis) + self.offset) / DAY).cast("int")
        )


@dataclass(frozen=True)
class NamedZone:
    """A variable-offset zone such as ``Asia/Almaty``, for log parsing and local dates; reports need a ``Zone``."""

    name: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9/_+-]*", self.name):
            raise ValueError(f"{self.name!r} is no zone name")

    def wall_clock(self, millis: Column | str) -> Column:
        """Convert epoch milliseconds to local time in this zone, as a ``timestamp_ntz``."""
        return F.convert_timezone(
            F.lit("UTC"), F.lit(self.name), Zone(0).wall_clock(millis)
        )

    def instant_sql(self, local_millis: str) -> str:
        """Return SQL that converts local to epoch milliseconds, using the earlier instant for ambiguous times."""
        epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
        utc_time = f"convert_timezone('{self.name}', 'UTC', timestampadd(MILLISECOND, {local_millis}, {epoch}))"
        return f"cast(cast({utc_time} - {epoch} AS DECIMAL(18, 3)) * 1000 AS BIGINT)"

    def day(self, millis: Column | str) -> Column:
        """Return the local date."""
        return self.wall_clock(millis).cast("date")


AnyZone = Zone | NamedZone
SITE_ZONE = Zone.of("+08:00")


def zone_of(text: str) -> AnyZone:
    """The zone written as an offset such as ``+08:00`` or as a name such as ``Europe/Berlin``."""
    return Zone.of(text) if text.startswith(("+", "-")) else NamedZone(text)
