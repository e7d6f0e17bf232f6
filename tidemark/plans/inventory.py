"""Profile the contents of a database export for migration planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.files.paths import microsecond_writer
from tidemark.files.scratch import materialize
from tidemark.functions import names
from tidemark.functions.columns import integer_divide
from tidemark.functions.fields import field_kinds
from tidemark.operators.comparison import key_by_path
from tidemark.operators.running import preceding_sum, total, with_window_columns
from tidemark.operators.skew import join_dimension


def root_collections(documents: DataFrame) -> DataFrame:
    """Summarize each root collection: document counts, collection ids, size and latest update."""
    is_top_level = F.isnull(names.parent_path("rel_path"))
    return (
        _with_path_columns(documents)
        .groupBy("root")
        .agg(
            F.count_if(is_top_level).alias("top_docs"),
            F.count_if(~is_top_level).alias("nested_docs"),
            F.sort_array(F.collect_set("collection_id")).alias("collection_ids"),
            F.sum(F.octet_length("fields_json")).alias("field_bytes"),
            F.max("update_time").alias("newest_update"),
        )
    )


def scan_root_collections(documents: DataFrame) -> DataFrame:
    """Return the documents a standard scan reads: those with a root collection id, at any depth."""
    return _with_is_root(documents).filter("is_root").select(*documents.columns)


def find_coverage_gaps(documents: DataFrame) -> DataFrame:
    """Find the user documents that a standard backfill misses, with a ``reason`` for each.

    Either `scan_root_collections` excludes them (``not_scanned``), or the backfill filters them
    out because their name contains the journal's collection id (``name_filtered``).
    """
    user_documents = _with_is_root(documents).filter(
        ~names.has_journal_segment("rel_path")
    )
    reason = F.when(F.isnull("is_root"), "not_scanned").when(
        names.mentions_journal("rel_path"), "name_filtered"
    )
    return user_documents.select(
        "rel_path", "collection_id", reason.alias("reason")
    ).dropna()


def export_collection(
    documents: DataFrame, collection: str, output_dir: str
) -> DataFrame:
    """Write a collection group to a new directory, globally sorted by document name.

    Returns the written documents with a 1-based ``ordinal``. It is derived from the row's index in
    its file plus the row count of preceding files, so documents are shuffled only for the sort.
    """
    ordered = key_by_path(documents, collection).orderBy("doc_name")
    microsecond_writer(ordered).option("maxRecordsPerFile", 0).parquet(output_dir)
    reader = documents.sparkSession.read.schema(ordered.schema)
    written = reader.parquet(output_dir).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )

    # One row per file, so the size is bounded by the number of shuffle partitions.
    file_stats = written.groupBy("file_name").agg(
        F.min("doc_name").alias("first"), F.count("*").alias("rows")
    )
    rows_before = F.sum("rows").over(Window.orderBy("first")) - F.col("rows")
    offsets = file_stats.select("file_name", rows_before.alias("rows_before"))
    return written.join(F.broadcast(offsets), "file_name").select(
        (F.col("rows_before") + F.col("row_index") + 1).alias("ordinal"),
        "rel_path",
        names.parent_path("rel_path").alias("parent_path"),
        "fields_json",
        "update_time",
    )


def compute_key_ranges(
    documents: DataFrame, range_docs: int = 100, max_ranges: int = 5000
) -> DataFrame:
    """Partition each collection group into name ranges whose sizes differ by at most one document.

    A collection gets one range per ``range_docs`` documents, capped at ``max_ranges``.
    """
    doc_names = documents.select(
        names.collection_id("doc_name").alias("collection_id"), "doc_name"
    )
    one, size = F.lit(1), F.col("size")
    ranked = with_window_columns(
        doc_names,
        ["collection_id"],
        ["doc_name"],
        earlier=preceding_sum(one),
        size=total(one),
    )
    num_ranges = F.least(
        integer_divide(size + range_docs - 1, range_docs), F.lit(max_ranges)
    )
    range_no = (integer_divide(F.col("earlier") * num_ranges, size) + 1).cast("int")
    return ranked.groupBy("collection_id", range_no.alias("range_no")).agg(
        F.min("doc_name").alias("first_name"),
        F.max("doc_name").alias("last_name"),
        F.count("*").alias("docs"),
    )


def profile_field_types(documents: DataFrame) -> DataFrame:
    """Count documents per collection, field path and type, and flag fields with mixed types."""
    with_collection = documents.withColumn(
        "collection_id", names.collection_id("doc_name")
    )
    collection_sizes = with_collection.groupBy("collection_id").agg(
        F.count("*").alias("collection_docs")
    )
    # Each window partition has at most twelve rows, one per field type.
    num_types = F.count_if(F.col("kind") != "null").over(
        Window.partitionBy("collection_id", "field_path")
    )
    field_counts = materialize(
        with_collection.select(
            "collection_id", F.inline_outer(field_kinds("fields_json"))
        )
        .filter(F.isnotnull("field_path"))
        .groupBy("collection_id", "field_path", "kind")
        .agg(F.count("*").alias("docs"))
        .withColumn("mixed", num_types > 1),
        "field-counts",
    )
    joined = join_dimension(
        field_counts,
        collection_sizes,
        ["collection_id"],
        spread_by=["field_path", "kind"],
        how="inner",
    )
    share = (F.col("docs") / F.col("collection_docs")).alias("share")
    return joined.select("collection_id", "field_path", "kind", "docs", share, "mixed")


def _with_path_columns(documents: DataFrame) -> DataFrame:
    root = names.root_collection("rel_path")
    collection = names.collection_id("rel_path")
    return key_by_path(documents).withColumns(
        {"root": root, "collection_id": collection}
    )


def _with_is_root(documents: DataFrame) -> DataFrame:
    """Add ``is_root``: true if the collection id matches any root collection, otherwise null."""
    with_paths = _with_path_columns(documents)
    distinct_roots = with_paths.selectExpr(
        "root AS collection_id", "true AS is_root"
    ).distinct()
    roots = materialize(distinct_roots, "roots")
    return join_dimension(
        with_paths, roots, ["collection_id"], spread_by=["rel_path"], likely_small=True
    )
