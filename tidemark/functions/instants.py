"""Timestamp helpers for config values and columns.

All arithmetic is done on epoch offsets, so no result depends on the session's time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ColumnOrName, as_column, integer_divide

Instant = datetime | str

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# Options that let Spark's text formats round-trip timestamps without losing precision.
EXACT_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_HH_MM = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = rf"\A\d{{4}}-\d\d-\d\dT{_HH_MM}:[0-5]\d(?:\.\d{{1,9}})?(?:Z|[+-]{_HH_MM})\z"


def parse_instant(value: Instant) -> datetime:
    """Parse an ISO-8601 config value into a UTC datetime with microsecond precision.

    Raises ``ValueError`` for invalid input, including a time without a zone offset: guessing
    a sync start or a read time would silently lose changes.
    """
    try:
        parsed = value if isinstance(value, datetime) else datetime.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not an ISO-8601 instant") from error
    if parsed.tzinfo is None:
        raise ValueError(f"{value!r} is not an ISO-8601 instant: it has no zone offset")
    return parsed.astimezone(UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def count_exact_steps(duration: timedelta, step: timedelta) -> int:
    """Divide ``duration`` by ``step``. Raises ``ValueError`` unless it is a positive multiple."""
    steps, remainder = divmod(duration, step)
    if remainder or steps < 1:
        raise ValueError(f"{duration} is not a whole number of steps of {step}")
    return steps


def instant(value: Instant) -> Column:
    """Convert a config value to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(parse_instant(value) - EPOCH)))


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step`` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(step)))
    )


def ceil_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``step`` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, F.lit(to_micros(step)))
    )


def lag_ms(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Subtract two timestamps, flooring each to epoch milliseconds first. May be negative."""
    return F.unix_millis(later) - F.unix_millis(earlier)


def gap_us(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the exact difference between two timestamps in microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def parse_rfc3339(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse an RFC 3339 string with nanosecond precision.

    Spark timestamps only have microsecond precision, so the result is a timestamp and the
    remaining 0 to 999 nanoseconds. The timestamp is null if the input is not a valid instant.
    """
    text = as_column(text)
    is_well_formed = text.rlike(_RFC_3339)
    wall_clock = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    hours, minutes = (F.substring(text, start, 2).cast("long") for start in (-5, -2))
    offset_minutes = hours * 60 + minutes
    signed_offset_minutes = (
        F.when(text.endswith("Z"), 0)
        .when(F.substring(text, -6, 1) == "+", offset_minutes)
        .otherwise(-offset_minutes)
    )
    fraction_digits = F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 9, "0")
    epoch_micros = (
        F.unix_micros(wall_clock)
        - signed_offset_minutes * to_micros(MINUTE)
        + F.substring(fraction_digits, 1, 6).cast("long")
    )
    return (
        F.when(is_well_formed, F.timestamp_micros(epoch_micros)),
        F.when(is_well_formed, F.substring(fraction_digits, 7, 3).cast("int")),
    )


def seconds_and_nanos(
    timestamp: ColumnOrName, extra_nanos: ColumnOrName
) -> tuple[Column, Column]:
    """Convert a timestamp and its extra nanoseconds to epoch seconds and nanosecond-of-second."""
    micros_of_second = F.pmod(F.unix_micros(timestamp), F.lit(to_micros(SECOND)))
    nanos = micros_of_second * 1000 + as_column(extra_nanos)
    return F.unix_seconds(timestamp), nanos.cast("int")


@dataclass(frozen=True)
class Schedule:
    """A check every ``step`` from ``start`` to ``end`` inclusive, indexed by zero-based ticks."""

    start: Instant
    end: Instant
    step: timedelta

    @property
    def last_tick(self) -> int:
        """The tick of the last check."""
        return (parse_instant(self.end) - parse_instant(self.start)) // self.step

    def checks(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with columns ``tick`` and ``check_time``."""
        ticks_df = spark.range(0, self.last_tick + 1, numPartitions=1).toDF("tick")
        epoch_micros = F.unix_micros(instant(self.start)) + F.col("tick") * to_micros(
            self.step
        )
        return ticks_df.withColumn("check_time", F.timestamp_micros(epoch_micros))

    def tick_at_or_after(self, timestamp: ColumnOrName) -> Column:
        """Return the first tick at or after ``timestamp``. It may be outside the schedule."""
        elapsed = gap_us(timestamp, instant(self.start))
        step = to_micros(self.step)
        return integer_divide(elapsed + F.pmod(-elapsed, F.lit(step)), step)
