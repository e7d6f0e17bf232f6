"""Check the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support.rows import exports, fields, collect_sorted_tuples
from tidemark.plans.diffs import full_diff
from tidemark.queries.catalogue import all_queries


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query_name):
        all_queries()[query_name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_operators(plan, name):
    """Return the plan's detail section for each operator with the given name."""
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL)


@pytest.mark.parametrize(
    "name", ["classify_deliveries", "replication_backlog", "journal_audit"]
)
def test_metadata_queries_prune_fields_json_column(plan_of, name):
    schemas = re.findall("ReadSchema: .*", plan_of(name))
    assert schemas
    assert not any("fields_json" in schema for schema in schemas)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("classify_deliveries", "GreaterThan(event_time"),
        ("snapshot_as_of", "LessThanOrEqual(event_time"),
        ("strict_shard_check", "StringContains(doc_name,/parcels/)"),
        ("lag_histogram", "EqualTo(service_name,live-sink)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert any(
        pushed in filters for filters in re.findall("PushedFilters: .*", plan_of(name))
    )


def test_full_diff_parses_each_side_once_and_shuffles_only_digests(plan_of):
    plan = plan_of("full_diff")
    assert len(find_operators(plan, "ArrowEvalPython")) == 2
    [shuffle] = find_operators(plan, "Exchange")
    assert "fields_json" not in shuffle


def test_full_diff_skips_parsing_identical_payloads(spark):
    # The payload is deliberately malformed, so any attempt to parse it would fail.
    identical_docs = {"a/same": "not JSON"}
    export_dfs = exports(
        spark,
        {**identical_docs, "a/edited": "{}"},
        {**identical_docs, "a/edited": fields({"n": 1})},
    )
    assert collect_sorted_tuples(full_diff(*export_dfs)) == [
        ("a/edited", "a", "MISMATCH")
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [("document_history", "change_events"), ("lag_anomalies", "sink_logs")],
)
def test_input_is_not_rescanned_after_reduction(plan_of, name, table):
    assert f"{table}.parquet" not in plan_of(name)


@pytest.mark.usefixtures("as_if_huge")
def test_replay_window_is_partitioned_by_slice(plan_of):
    shuffles = find_operators(plan_of("classify_deliveries"), "Exchange")
    [row_level_shuffle] = [shuffle for shuffle in shuffles if "seq#" in shuffle]
    assert re.search(r"hashpartitioning\(rel_path#\d+, _slice#", row_level_shuffle)
