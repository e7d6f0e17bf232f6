from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import BAD_LINE_TIMES, MICROSECOND
from tests.support.rows import START, at, evaluate, create_df, collect_sorted_tuples
from tidemark.functions import instants
from tidemark.functions.instants import EPOCH, HOUR, MINUTE, Schedule


def test_parse_instant_accepts_non_utc_offset():
    assert instants.parse_instant("2026-03-10T10:10:00+02:00") == START


@pytest.mark.parametrize(
    "text", ["", "soon", "2026-03-10", "2026-03-10T08:10:00", "2026-02-30T00:00Z"]
)
def test_parse_instant_rejects_invalid_or_ambiguous_input(text):
    with pytest.raises(ValueError, match="not an ISO-8601 instant"):
        instants.parse_instant(text)


def test_parse_rfc3339_preserves_nanosecond_precision(spark):
    def parse_seconds_and_nanos(text):
        return F.struct(*instants.seconds_and_nanos(*instants.parse_rfc3339(text)))

    expected = {
        "1970-01-01T00:33:20.0000005Z": (2000, 500),
        "1970-01-01T02:00:01.123456789+02:00": (1, 123_456_789),
        "1969-12-31T18:30:00-05:30": (0, 0),
        "1969-12-31T23:59:59.25Z": (-1, 250_000_000),
    }
    assert evaluate(spark, parse_seconds_and_nanos, expected) == list(expected.values())


def test_parse_rfc3339_returns_null_for_invalid_timestamps(spark):
    texts = [str(text) for text in BAD_LINE_TIMES]
    assert set(
        evaluate(spark, lambda text: instants.parse_rfc3339(text)[0], texts)
    ) == {None}


def test_pre_epoch_timestamps_are_floored_not_truncated(spark):
    result_df = create_df(spark, "time timestamp", [(EPOCH - MICROSECOND,)]).select(
        instants.floor_time("time", HOUR),
        instants.ceil_time("time", HOUR),
        instants.lag_ms(instants.instant(EPOCH), "time"),
    )
    assert collect_sorted_tuples(result_df) == [(EPOCH - HOUR, EPOCH, 1)]


def test_schedule_bounds_are_inclusive(spark):
    schedule = Schedule(at(7), at(127), MINUTE)
    assert collect_sorted_tuples(schedule.checks(spark)) == [
        (0, at(7)),
        (1, at(67)),
        (2, at(127)),
    ]
    times_df = create_df(
        spark,
        "time timestamp",
        [(at(-54),), (at(6),), (at(7),), (at(7) + MICROSECOND,)],
    )
    assert collect_sorted_tuples(
        times_df.select(schedule.tick_at_or_after("time"))
    ) == [(-1,), (0,), (0,), (1,)]


def test_window_must_be_multiple_of_step():
    with pytest.raises(ValueError, match="not a whole number of steps"):
        instants.count_exact_steps(MINUTE, timedelta(seconds=7))
