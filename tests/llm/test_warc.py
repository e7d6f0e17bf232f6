import gzip
import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import row_multiset, create_df, long_text
from tidemark.llm.capture_index import index_captures, merge_runs, url_key
from tidemark.llm.warc import read_archives, read_pages, write_archives
from tidemark.llm.warc_records import compress_record, read_records

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2026-03-10T01:02:03.000004Z"


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    delimiter_html = "a\r\n\r\nWARC/1.1\r\n\0"
    pages = [
        ((1, "http://a/", large_html), 7),
        ((None, "http://b/", large_html), 7),
        *[((7, "http://c/", large_html), None)] * 2,
        ((2, "http://d/\r\nWARC-Type: revisit", small_html), None),
        ((3, None, small_html), None),
        ((4, "http://e/é", None), None),
        ((5, "", delimiter_html), None),
        ((6, "http://f/", long_text()), None),
    ]
    pages_df = create_df(spark, [page for page, _ in pages], PAGES_SCHEMA)
    manifest = write_archives(
        pages_df, str(tmp_path), F.lit(DATE), archive_bytes=1_000
    ).collect()
    assert sorted(row.name for row in manifest) == sorted(
        path.name for path in tmp_path.iterdir()
    )
    assert len(manifest) > 2 and sum(row.n_records for row in manifest) == len(pages)

    expected = Counter()
    for (page_id, _, html), refers_to in pages:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        digest = hashlib.sha1(payload).hexdigest()
        expected[
            page_id, len(payload), digest, record_type, refers_to, stored_payload
        ] += 1
    captures_df = read_archives(spark, str(tmp_path), payloads=True)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert (
        row_multiset(captures_df.filter(F.col("captured_at") == DATE), *columns)
        == expected
    )

    restored = row_multiset(read_pages(spark, str(tmp_path)), "page_id", "html")
    assert restored == Counter((page_id, html or "") for (page_id, _, html), _ in pages)

    for row in captures_df.drop("payload").collect():
        archive = (tmp_path / row.file.rpartition("/")[2]).read_bytes()
        record = gzip.decompress(archive[row.offset : row.offset + row.length])
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    assert (
        write_archives(
            create_df(spark, [], PAGES_SCHEMA), str(tmp_path), F.lit(None)
        ).count()
        == 0
    )
    assert index_captures(read_archives(spark, str(tmp_path))).count() == 0
    assert read_pages(spark, str(tmp_path)).count() == 0


def test_rejects_corrupt_archives():
    # Build a synthetic record, then deliberately truncate and corrupt it.
    record = compress_record({"WARC-Type": "resource"}, b"payload")
    assert [parsed.block for parsed in read_records(memoryview(record * 2))] == [
        b"payload"
    ] * 2
    for corrupted in (
        record[:-3],
        record[:20] + b"?" + record[21:],
        gzip.compress(b"not a record"),
    ):
        with pytest.raises(ValueError, match="offset 0"):
            list(read_records(memoryview(corrupted)))


@settings(derandomize=True)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://user@WWW.Example.org:443/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org/x": "org,example)/x",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected


def test_capture_index_is_sorted_across_runs_and_ranges(spark):
    rng = random.Random(0)
    hosts = ["hot"] * 6 + ["a", "hot2", "z"]
    seconds = [None, *range(-5, 30)]
    rows = [
        (rng.choice(hosts), rng.choice(seconds), f"f{n % 3}", n) for n in range(300)
    ]
    captures_df = create_df(
        spark, rows, "url string, second long, file string, offset long"
    )
    captures_df = captures_df.repartition(5).withColumn(
        "captured_at", F.timestamp_seconds("second")
    )
    index_rows = (
        index_captures(captures_df, range_rows=40).orderBy("position").collect()
    )
    rows.sort(key=lambda row: (row[0], -99 if row[1] is None else row[1], *row[2:]))
    assert [(row.position, row.offset) for row in index_rows] == list(
        enumerate(row[3] for row in rows)
    )
    capture_counts = Counter()
    for row in index_rows:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]
