import os

from tests.support.rows import at, create_df, collect_sorted_tuples
from tidemark.plans import ingest
from tidemark.sources.op_requests import read_request_files
from tidemark.sources.tables import OP_REQUESTS

# Synthetic request bodies, most of them deliberately malformed.
EXPECTED_RESULTS = {
    "a=insert\r\nb=update\ra=delete\na=insert": ("accepted", None, 2, 1, 1),
    "\x00\n =insert\nx=insert==\t\n": ("accepted", None, 2, 0, 0),
    None: ("empty", None, 0, 0, 0),
    " \r\n": ("empty", None, 0, 0, 0),
    "a=insert\n\nb=upsert": ("bad_format", 2, 0, 0, 0),
    "a=": ("bad_format", 1, 0, 0, 0),
    "a==insert": ("bad_format", 1, 0, 0, 0),
    "a=insert \nb": ("bad_operation", 1, 0, 0, 0),
    "a=insert\nb=INSERT": ("bad_operation", 2, 0, 0, 0),
    "a=insert\u2028": ("bad_operation", 1, 0, 0, 0),
}


def test_first_invalid_line_determines_status(spark):
    rows = [
        (request_id, at(0), body) for request_id, body in enumerate(EXPECTED_RESULTS)
    ]
    result_df = ingest.validate_requests(create_df(spark, OP_REQUESTS.schema, rows))
    assert [row[1:] for row in collect_sorted_tuples(result_df)] == list(
        EXPECTED_RESULTS.values()
    )


def test_requests_apply_atomically_in_time_order_across_loads(spark, store):
    later_batch = [
        (1, at(9), "a=delete\nb=delete\nb=update"),
        (2, at(9), "c=delete\noops"),
    ]
    earlier_batch = [(3, at(1), "a=insert\nb=insert\nc=insert")]
    for rows in (later_batch, earlier_batch, later_batch):
        result_df = ingest.load_requests(
            create_df(spark, OP_REQUESTS.schema, rows), store
        )
    assert collect_sorted_tuples(result_df, "doc_id", "request_id") == [
        ("b", 1),
        ("c", 3),
    ]
    assert collect_sorted_tuples(
        ingest.read_rejected_requests(store), "request_id", "status"
    ) == [(2, "bad_format")]


def test_reads_each_file_as_one_request(spark, tmp_path, store):
    requests_dir = tmp_path / "requests"
    requests_dir.mkdir()
    for mtime, body in enumerate(
        ["a=insert\nb=insert\n", "a=delete\n", "b=delete\nb=\n"], 1
    ):
        (requests_dir / f"{mtime}.txt").write_text(body)
        os.utime(requests_dir / f"{mtime}.txt", (mtime, mtime))
    result_df = ingest.load_requests(
        read_request_files(spark, str(requests_dir)), store
    )
    assert collect_sorted_tuples(result_df, "doc_id", "written_ms") == [("b", 1000)]
