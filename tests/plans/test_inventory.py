import pyarrow.parquet as pq
import pytest

from tests.support.rows import exports, source_name, collect_sorted_tuples
from tidemark.plans import inventory


def create_source_df(spark, paths):
    return exports(spark, dict.fromkeys(paths, "{}"), {})[0]


@pytest.mark.usefixtures("as_if_huge")
def test_export_is_sorted_by_document_name_across_files(spark, tmp_path):
    paths = [f"{parent}a/{i}" for parent in ("", "z/1/", "B/1/") for i in range(50)]
    docs_df = create_source_df(spark, [*paths, "a/1/below/1"])
    exported_df = inventory.export_collection(docs_df, "a", str(tmp_path / "out"))

    files = sorted((tmp_path / "out").glob("*.parquet"))
    assert len(files) > 1
    written_names = [
        name for file in files for name in pq.read_table(file)["doc_name"].to_pylist()
    ]
    assert written_names == sorted(map(source_name, paths))
    assert collect_sorted_tuples(exported_df, "ordinal", "rel_path") == list(
        enumerate(sorted(paths), 1)
    )


def test_key_ranges_exceed_target_size_when_capped_by_max_ranges(spark):
    docs_df = create_source_df(spark, [f"a/{i}" for i in range(50)])
    ranges_df = inventory.compute_key_ranges(docs_df, range_docs=2, max_ranges=4)
    assert collect_sorted_tuples(ranges_df, "range_no", "docs") == [
        (1, 13),
        (2, 12),
        (3, 13),
        (4, 12),
    ]


def test_scan_includes_root_collection_with_only_nested_documents(spark):
    docs_df = create_source_df(spark, ["a/1/b/1", "c/1/a/1", "c/my_ShadowJournal"])
    expected_names = [source_name("c/1/a/1"), source_name("c/my_ShadowJournal")]
    assert collect_sorted_tuples(
        inventory.scan_root_collections(docs_df), "doc_name"
    ) == list(zip(expected_names))
    assert collect_sorted_tuples(
        inventory.find_coverage_gaps(docs_df), "rel_path", "reason"
    ) == [
        ("a/1/b/1", "not_scanned"),
        ("c/my_ShadowJournal", "name_filtered"),
    ]
