"""Comparing two sets of documents: by shard checksums, by document, and by field.

Documents are reduced to digests where they are read. Only paths and digests are shuffled, never
the documents themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions import checksums, names
from tidemark.functions.columns import or_default
from tidemark.functions.fields import content_digest, field_digests, field_values
from tidemark.operators.skew import try_materialize_for_broadcast

# The kinds of difference: only in the source, only in the destination, in both but not equal.
MISSING = "MISSING"
EXTRA = "EXTRA"
MISMATCH = "MISMATCH"


def key_by_path(documents: DataFrame, collection: str | None = None) -> DataFrame:
    """Key an export by ``rel_path``, optionally keeping only one collection group."""
    if collection is not None:
        documents = documents.filter(names.in_collection("doc_name", collection))
    return documents.withColumn("rel_path", names.required_relative_path("doc_name"))


def get_user_documents(documents: DataFrame) -> DataFrame:
    """Key an export by ``rel_path``, leaving out the migration's own journal documents."""
    return key_by_path(documents.filter(~names.is_journal_document("doc_name")))


def union_sides(source: DataFrame, destination: DataFrame) -> DataFrame:
    """The rows of both sides in one DataFrame, told apart by ``in_source``."""
    return source.withColumn("in_source", F.lit(True)).unionByName(
        destination.withColumn("in_source", F.lit(False))
    )


def union_exports(
    source: DataFrame, destination: DataFrame, collection: str | None = None
) -> DataFrame:
    """`both_sides` of two exports: one collection group, or else all user documents."""
    if collection is None:
        return union_sides(get_user_documents(source), get_user_documents(destination))
    return union_sides(
        key_by_path(source, collection), key_by_path(destination, collection)
    )


def drop_identical_pairs(sides: DataFrame) -> DataFrame:
    """Leave out the paths whose texts are the same on both sides, as they need not be parsed.

    A first pass pairs built-in digests of the texts. If too many paths are left to broadcast, all
    documents are returned: parsing them where they lie then costs less than shuffling them.
    """
    text_digest = F.unhex(F.sha2(or_default("fields_json", "{}"), 256)).alias(
        "fingerprint"
    )
    unequal = diff_digests(sides.select("rel_path", "in_source", text_digest))
    wanted = try_materialize_for_broadcast(
        unequal.select(F.xxhash64("rel_path").alias("_path_hash"))
    )
    if wanted is None:
        return sides
    return sides.join(
        wanted, F.xxhash64("rel_path") == F.col("_path_hash"), "left_semi"
    )


def with_content_hashes(documents: DataFrame) -> DataFrame:
    """`with_digests` without the fingerprint, which the standard checksums do not need."""
    added = {
        "shard": names.shard("rel_path"),
        "content_hash": content_digest("fields_json"),
    }
    return documents.withColumns(added)


def with_digests(documents: DataFrame) -> DataFrame:
    """Add ``shard``, ``content_hash`` and ``fingerprint`` to documents keyed by path."""
    return (
        documents.withColumn("_digests", field_digests("fields_json"))
        .select("*", names.shard("rel_path").alias("shard"), "_digests.*")
        .drop("_digests")
    )


def strict_digest() -> Column:
    """A digest of a document's path and fingerprint.

    Content hashes leave out the path, so they cannot show that two documents swapped contents, and
    equal documents cancel each other in a checksum. No two rows of one side share a strict digest.
    """
    return F.unhex(
        F.sha2(F.concat("fingerprint", F.col("rel_path").cast("binary")), 256)
    )


def compute_side_checksums(
    sides: DataFrame, by: Sequence[str], digest: Column
) -> DataFrame:
    """Per group and side: the number of ``docs`` and the XOR of their digests, as lanes."""
    lanes = sides.select(*by, "in_source", digest.alias("_digest")).select(
        *by, "in_source", *checksums.split_digest("_digest")
    )
    return lanes.groupBy(*by, "in_source").agg(
        F.count("*").alias("docs"), *checksums.xor_checksum_columns()
    )


def compare_checksums(per_side: DataFrame, by: Sequence[str]) -> DataFrame:
    """Set the two sides' `side_checksums` next to each other; an absent side has zeros.

    One row per group: ``src_count``, ``dst_count``, ``src_hash``, ``dst_hash`` and ``mismatch``.
    """
    texts = per_side.withColumns(
        {"count": F.col("docs"), "hash": checksums.checksum_to_hex()}
    )
    paired = _outer_join_sides(texts, by, ["count", "hash"]).fillna(
        {"src_count": 0, "dst_count": 0, "src_hash": "0", "dst_hash": "0"}
    )
    return paired.withColumn(
        "mismatch", F.expr("src_count <> dst_count OR src_hash <> dst_hash")
    )


def compare_shards(
    digests: DataFrame, by: Sequence[str] = ("shard",), *, strict: bool = False
) -> DataFrame:
    """`compare_checksums` for the digests of both sides, by content hash or `strict_digest`."""
    digest = strict_digest() if strict else F.col("content_hash")
    return compare_checksums(compute_side_checksums(digests, by, digest), by)


def difference_kind(
    in_source: Column, in_destination: Column, differs: Column
) -> Column:
    """`MISSING`, `EXTRA` or `MISMATCH` for a pair of rows; null if they agree."""
    return (
        F.when(~in_destination, MISSING).when(~in_source, EXTRA).when(differs, MISMATCH)
    )


def pair_documents(digests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per path on either side, with the ``kind`` of difference or null.

    Each column in ``keep`` comes along as ``src_<name>`` and ``dst_<name>``. A path that occurs
    twice on one side fails the job, because its comparison would be arbitrary.
    """
    paired = _outer_join_sides(
        digests, ["rel_path"], ["fingerprint", *keep], F.count("*").alias("_n")
    )
    in_source = F.isnotnull("src_fingerprint")
    in_destination = F.isnotnull("dst_fingerprint")
    repeated = F.col("_n") > in_source.cast("int") + in_destination.cast("int")
    differs = F.col("src_fingerprint") != F.col("dst_fingerprint")
    problem = F.concat(F.lit("a document occurs twice on one side: "), "rel_path")
    kind = F.when(repeated, F.raise_error(problem)).otherwise(
        difference_kind(in_source, in_destination, differs)
    )
    return paired.withColumn("kind", kind).drop(
        "src_fingerprint", "dst_fingerprint", "_n"
    )


def diff_digests(digests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The rows of `pair_documents` that differ."""
    return pair_documents(digests, keep).filter(F.isnotnull("kind"))


def diff_documents(sides: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """`diff_digests` for the documents of `both_sides`."""
    return diff_digests(with_digests(drop_identical_pairs(sides)), keep)


def hash_string_columns() -> list[Column]:
    """``src_hash`` and ``dst_hash`` as text, for pairs that kept their ``content_hash``."""
    sides = ("src", "dst")
    return [
        checksums.digest_to_hex(f"{side}_content_hash").alias(f"{side}_hash")
        for side in sides
    ]


def difference_counts() -> list[Column]:
    """Aggregates that count a group's ``missing``, ``extra`` and ``mismatched`` documents."""
    labels = {MISSING: "missing", EXTRA: "extra", MISMATCH: "mismatched"}
    return [
        F.count_if(F.col("kind") == kind).alias(label) for kind, label in labels.items()
    ]


def diff_fields(sides: DataFrame) -> DataFrame:
    """For documents present on both sides: ``rel_path, field_path, src_kind, dst_kind``.

    Maps on both sides are compared member by member. A map that faces anything else is one
    difference, so the fields whose parent differs are not listed again.
    """
    fields = sides.select(
        "rel_path", "in_source", F.inline_outer(field_values("fields_json"))
    )
    paired = _outer_join_sides(
        fields, ["rel_path", "field_path"], ["kind", "fingerprint"]
    )
    unequal = paired.filter(
        "NOT (src_kind <=> dst_kind AND src_fingerprint <=> dst_fingerprint)"
    )
    columns = ["rel_path", "field_path", "src_kind", "dst_kind"]
    differing = materialize(unequal.select(*columns), "fields")

    parent = F.regexp_replace("field_path", r"/[^/]*+\z", "")
    differing_maps = differing.filter("'map' IN (src_kind, dst_kind)")
    parents = differing_maps.select("rel_path", F.col("field_path").alias("parent"))
    return (
        differing.withColumn("parent", parent)
        .join(parents, ["rel_path", "parent"], "left_anti")
        .select(*columns)
    )


def _outer_join_sides(
    sides: DataFrame, keys: Sequence[str], columns: Sequence[str], *also: Column
) -> DataFrame:
    """A full outer join of the two sides, done as one aggregation of their union."""
    in_source = F.col("in_source")
    picks = [
        F.max(F.when(on_side, F.col(name))).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, on_side in (("src", in_source), ("dst", ~in_source))
    ]
    return sides.groupBy(*keys).agg(*picks, *also)
