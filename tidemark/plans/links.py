"""Audit and rewrite references between documents, which a migration copies unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.functions import names
from tidemark.functions.fields import references, retargeted
from tidemark.functions.names import Database
from tidemark.operators.comparison import key_by_path
from tidemark.operators.reachability import shortest_hops
from tidemark.operators.skew import join_dimension
from tidemark.sinks.destination import Destination


def audit_references(
    documents: DataFrame, source: Database, destination: Database
) -> DataFrame:
    """Report, per document and reference, the target database and if the target was migrated."""
    target = F.col("target")
    points_to = (
        F.when(target.startswith(source.prefix), "source")
        .when(target.startswith(destination.prefix), "destination")
        .otherwise("other")
    )
    target_path = F.when(F.col("points_to") != "other", names.relative_path(target))
    occurrences = F.count("*").cast("int").alias("occurrences")
    ref_counts = materialize(
        _extract_references(documents).groupBy("doc_name", "target").agg(occurrences),
        "links",
    )
    classified = (
        key_by_path(ref_counts)
        .withColumn("points_to", points_to)
        .withColumn("target_path", target_path)
    )
    migrated = key_by_path(documents).selectExpr(
        "rel_path AS target_path", "true AS found"
    )
    return join_dimension(
        classified, migrated, ["target_path"], spread_by=["rel_path", "target"]
    ).select(
        "rel_path",
        "target",
        "occurrences",
        "points_to",
        F.when(F.isnotnull("target_path"), F.isnotnull("found")).alias(
            "target_migrated"
        ),
    )


def retarget_references(
    destination: Destination, old: Database, new: Database
) -> DataFrame:
    """Rewrite references into ``old`` to the same path in ``new``, even if the target is missing.

    Only affected documents are rewritten, in a single commit that preserves their timestamps and
    high-water marks. Returns each ``doc_name`` with its count of ``retargeted`` values. Run this
    after the final verification, because the rewritten documents no longer match the source.
    """
    stale_refs = F.filter(
        references("fields_json"), lambda target: target.startswith(old.prefix)
    )
    with_counts = destination.documents().withColumn("retargeted", F.size(stale_refs))
    rewritten_json = retargeted("fields_json", old.prefix, new.prefix)
    updates = with_counts.filter("retargeted > 0").withColumn(
        "fields_json", rewritten_json
    )
    updates = materialize(updates, "retargeted")
    metadata_columns = {"deleted": F.lit(False), "as_of": F.lit(None).cast("timestamp")}
    destination.correct(key_by_path(updates).withColumns(metadata_columns))
    return updates.select("doc_name", "retargeted")


def compute_transitive_closure(documents: DataFrame, collection: str) -> DataFrame:
    """Return ``rel_path, hops`` for a collection's documents and all those reachable from them.

    Dangling reference targets have no outgoing edges, so they can be dropped after the traversal.
    """
    nodes = documents.select(F.col("doc_name").alias("node"))
    edges = _extract_references(documents).withColumnRenamed("doc_name", "node")
    reachable = shortest_hops(
        nodes.filter(names.in_collection("node", collection)), edges
    )
    existing = reachable.join(nodes, "node")
    return existing.select(names.relative_path("node").alias("rel_path"), "hops")


def _extract_references(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_name", F.explode(references("fields_json")).alias("target")
    )
