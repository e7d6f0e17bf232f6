"""Test that the compacted log and version history are consistent with the full change feed."""

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import TIMES
from tests.support.rows import collect_sorted_tuples
from tidemark.functions.instants import instant
from tidemark.operators.marks import FEED_ORDER
from tidemark.operators.versions import get_latest_per_key
from tidemark.plans import history
from tidemark.plans.diffs import diff_at_read_time
from tidemark.queries import scenario
from tidemark.sources.changes import combine


@pytest.fixture
def live(spark, awkward_dir):
    return scenario.load_all_mutations(spark, awkward_dir)


def test_compacted_log_replays_to_same_state_as_full_log(live):
    columns = [*FEED_ORDER.columns, "deleted", "fields_json"]
    column_mapping = {"delivery_id": "seq", "event_time": "commit_time"}
    compacted_df = (
        history.compact_log(live).withColumnsRenamed(column_mapping).select(*columns)
    )
    assert compacted_df.count() < live.count()
    full_df = live.select(*columns)
    assert collect_sorted_tuples(
        get_latest_per_key(compacted_df, FEED_ORDER)
    ) == collect_sorted_tuples(get_latest_per_key(full_df, FEED_ORDER))


@pytest.mark.parametrize("read_time", TIMES[1::25])
def test_version_history_matches_point_in_time_snapshot(live, read_time):
    as_of = instant(read_time)
    is_valid = (F.col("valid_from") <= as_of) & (
        F.isnull("valid_to") | (F.col("valid_to") > as_of)
    )
    versions_df = history.build_version_history(live).filter(is_valid)
    actual = collect_sorted_tuples(versions_df, "rel_path", "fields_json", "valid_from")
    assert actual == collect_sorted_tuples(
        history.snapshot(combine(live, live.limit(0)), read_time)
    )
