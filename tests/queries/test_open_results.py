"""Check the guarantees of queries with no single expected result against brute-force baselines."""

import json
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tests.support.oracle import run_sql
from tidemark.functions.field_encoding import content_hash
from tidemark.functions.instants import EPOCH
from tidemark.queries import (
    feed,
    inventory,
    monitoring,
    replication,
    streams,
    verification,
)
from tidemark.queries import shared_sql as sql
from tidemark.queries.scenario import DESTINATION, SOURCE


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(statement, data_dir):
    return run_sql(statement, data_dir).to_pylist()


def result(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pylist()


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected_rows = run_reference_sql(
        f"""WITH {sql.FEED} SELECT {sql.floor_time("received_at", 3600)} AS hour,
            list_sort(list({sql.lag_ms("received_at", "t")})) AS lags FROM synced GROUP BY 1""",
        data_dir,
    )
    rows_by_hour = {
        row["hour_start"]: row
        for row in result(feed.approx_lag_percentiles, spark, data_dir)
    }
    assert rows_by_hour.keys() == {expected["hour"] for expected in expected_rows}
    for expected in expected_rows:
        lags, row = expected["lags"], rows_by_hour[expected["hour"]]
        n = len(lags)
        assert (row["n"], row["p100"]) == (n, lags[-1])
        assert row["p50"] <= row["p90"] <= row["p99"] <= row["p100"]
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile / 100 - 0.005) * n) - 1, 0)
            max_rank = min(math.ceil((percentile / 100 + 0.005) * n), n - 1)
            assert lags[min_rank] <= row[f"p{percentile}"] <= lags[max_rank]


def test_distinct_document_counts_are_within_five_percent(spark, data_dir):
    expected_rows = run_reference_sql(
        f"""WITH {sql.FEED} SELECT split_part(rel_path, '/', 1) AS root,
            {sql.floor_time("t", 3600)} AS hour, list(rel_path) AS paths
            FROM synced GROUP BY 1, 2 ORDER BY 2""",
        data_dir,
    )
    rows = result(feed.approx_changed_documents, spark, data_dir)
    rows_by_key = {(row["root"], row["hour_start"]): row for row in rows}
    assert len(rows) == len(expected_rows)
    seen_by_root = defaultdict(set)
    for expected in expected_rows:
        row, seen = (
            rows_by_key[expected["root"], expected["hour"]],
            seen_by_root[expected["root"]],
        )
        seen.update(expected["paths"])
        assert row["deliveries"] == len(expected["paths"])
        assert row["documents"] == pytest.approx(
            len(set(expected["paths"])), rel=0.05, abs=2
        )
        assert row["documents_so_far"] == pytest.approx(len(seen), rel=0.05, abs=2)


def test_hot_documents_include_all_heavy_hitters_and_no_infrequent_paths(
    spark, data_dir
):
    paths = [
        row["rel_path"]
        for row in run_reference_sql(f"WITH {sql.FEED} FROM mutations", data_dir)
    ]
    counts_by_root = Counter(path.split("/")[0] for path in paths)
    rows_by_path = {
        row["rel_path"]: row
        for row in result(feed.approx_hot_documents, spark, data_dir)
    }
    assert rows_by_path.keys() <= set(paths)
    for path, count in Counter(paths).items():
        total = counts_by_root[path.split("/")[0]]
        if path in rows_by_path:
            assert count >= 0.001 * total
            assert rows_by_path[path]["root_deliveries"] == total
            assert abs(rows_by_path[path]["deliveries"] - count) <= 0.001 * total
        else:
            assert count < 0.002 * total


def test_drift_is_estimated_within_sampling_error(spark, data_dir):
    pairs = run_reference_sql(
        f"{sql.compare_exports(sql.NOT_JOURNAL)} FROM pairs", data_dir
    )
    expected_share = sum(pair["kind"] is not None for pair in pairs) / len(pairs)
    [row] = result(verification.estimate_drift, spark, data_dir)
    sample_size = row["sampled"]
    assert abs(sample_size - 0.1 * len(pairs)) <= 1.5 * math.sqrt(len(pairs)) + 1
    assert row["drift_share"] == row["differing"] / sample_size
    margin = (
        5 * math.sqrt(expected_share * (1 - expected_share) / sample_size)
        + 2 / sample_size
    )
    assert abs(row["drift_share"] - expected_share) <= margin


def test_sampled_shards_mismatch_and_have_exact_counts(spark, data_dir):
    mismatched_shards = run_reference_sql(
        f"""{sql.compare_exports(sql.IN_PARCELS)}
        SELECT shard, count(*) FILTER (kind = 'MISSING') AS missing,
               count(*) FILTER (kind = 'EXTRA') AS extra,
               count(*) FILTER (kind = 'MISMATCH') AS mismatched,
               count(*) OVER () AS mismatching_shards
        FROM placed JOIN shards USING (shard) WHERE mismatch GROUP BY shard""",
        data_dir,
    )
    sampled_shards = result(verification.sample_mismatching_shards, spark, data_dir)
    assert len(sampled_shards) == len({row["shard"] for row in sampled_shards}) == 5
    assert all(row in mismatched_shards for row in sampled_shards)


def test_strict_checksums_differ_if_and_only_if_documents_differ(spark, data_dir):
    expected_rows = run_reference_sql(
        f"""{sql.compare_exports(sql.IN_PARCELS)}
        SELECT shard, count(src_hash) AS src_count, count(dst_hash) AS dst_count,
               count(kind) > 0 AS mismatch
        FROM placed GROUP BY shard ORDER BY shard""",
        data_dir,
    )
    rows = result(verification.strict_shard_check, spark, data_dir)
    for row in rows:
        assert (row.pop("src_checksum") != row.pop("dst_checksum")) == row["mismatch"]
    assert sorted(rows, key=lambda row: row["shard"]) == expected_rows


@pytest.mark.usefixtures("as_if_huge")
def test_key_ranges_partition_each_collection_evenly(spark, data_dir):
    collections = run_reference_sql(
        """SELECT split_part(doc_name, '/', -2) AS id, list(doc_name ORDER BY doc_name) AS names
        FROM source_docs GROUP BY 1""",
        data_dir,
    )
    rows = result(inventory.scan_key_ranges, spark, data_dir)
    ranges = {(row["collection_id"], row["range_no"]): row for row in rows}
    for collection in collections:
        names, offset = collection["names"], 0
        range_count = math.ceil(len(names) / 100)
        for range_no in range(1, range_count + 1):
            key_range = ranges.pop((collection["id"], range_no))
            assert abs(key_range["docs"] - len(names) / range_count) < 1
            assert key_range["first_name"] == names[offset]
            offset += key_range["docs"]
            assert key_range["last_name"] == names[offset - 1]
        assert offset == len(names)
    assert not ranges


def test_anomalies_include_both_delivery_pauses_and_the_catch_up(spark, sample_dir):
    anomalies = result(monitoring.lag_anomalies, spark, sample_dir)
    rows = [row for row in anomalies if row["instance_id"] is None]

    def get_signals_at(time_of_day):
        return {
            row["signal"]
            for row in rows
            if f"{row['period_start']:%H:%M}"
            <= time_of_day
            < f"{row['period_end']:%H:%M}"
        }

    assert get_signals_at("10:23") == get_signals_at("12:00") == {"silence"}
    assert get_signals_at("10:27") == {"lag", "throughput"}
    assert sum(bool(get_signals_at(f"08:{minute}")) for minute in range(15, 60)) <= 2


def test_commit_lag_is_reported_for_each_applied_change(spark, data_dir):
    expected_rows = run_reference_sql(
        f"""WITH {sql.OUTCOMES} SELECT seq AS delivery_id, rel_path, lag AS delivery_lag_ms
            FROM outcomes WHERE op IN ('WRITE', 'DELETE') ORDER BY seq""",
        data_dir,
    )
    started_at = datetime.now(UTC)
    millisecond = timedelta(milliseconds=1)
    rows = sorted(
        result(streams.live_commit_lag, spark, data_dir), key=lambda r: r["delivery_id"]
    )
    assert [
        {column: row[column] for column in expected_rows[0]} for row in rows
    ] == expected_rows
    timestamps = [started_at, *(row["committed_at"] for row in rows), datetime.now(UTC)]
    assert timestamps == sorted(timestamps) and len(set(timestamps)) > 3
    for row in rows:
        commit_ms, event_ms = (
            (row[column] - EPOCH) // millisecond
            for column in ("committed_at", "event_time")
        )
        assert row["commit_lag_ms"] == commit_ms - event_ms


def test_retargeting_rewrites_all_source_references_and_nothing_else(spark, data_dir):
    def retarget(json_object):
        reference = json_object.get("referenceValue")
        if not isinstance(reference, str) or not reference.startswith(SOURCE.prefix):
            return json_object
        retargeted_refs.append(reference)
        return {
            "referenceValue": DESTINATION.prefix + reference.removeprefix(SOURCE.prefix)
        }

    rows_by_name = {
        row["doc_name"]: row
        for row in result(replication.retarget_references, spark, data_dir)
    }
    for document in run_reference_sql("FROM dest_docs", data_dir):
        retargeted_refs, row = [], rows_by_name.pop(document["doc_name"])
        expected_hash = content_hash(
            json.loads(document["fields_json"], object_hook=retarget, parse_int=str)
        )
        assert row["retargeted"] == len(retargeted_refs)
        assert row["content_hash"] == expected_hash.hex().lstrip("0")
        assert retargeted_refs or row["fields_json"] == document["fields_json"]
    assert not rows_by_name
