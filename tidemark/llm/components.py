"""Distributed connected components using hooking and pointer jumping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize, materialize_with_metrics
from tidemark.operators.skew import join_dimension, estimate_broadcast_bytes


@dataclass(frozen=True)
class ComponentRoots:
    """Mapping from ``node`` to ``root``, stored in ``rows``, with its estimated ``size`` in bytes.

    The root is the smallest node in its component and has no row of its own.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of_no_edges(cls, spark: SparkSession) -> ComponentRoots:
        """Return an empty mapping, in which every node is its own component."""
        return cls(spark.range(0).selectExpr("id AS node", "id AS root"), 0)

    def relabel(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace node ids in the given columns with their roots. Handles skewed join keys."""
        for column in columns if self.size else ():
            mapping = self.rows.selectExpr(f"node AS {column}", "root AS new_name")
            other_columns = [name for name in df.columns if name != column]
            joined = join_dimension(
                df, mapping, [column], spread_by=other_columns, size=self.size
            )
            df = joined.withColumn(column, F.coalesce("new_name", column)).select(
                *df.columns
            )
        return df

    def then(self, next_roots: ComponentRoots) -> ComponentRoots:
        """Compose this mapping with a later one that maps some of its roots to new roots."""
        if not (self.size and next_roots.size):
            return self if self.size else next_roots
        composed = next_roots.relabel(self.rows, "root").unionByName(next_roots.rows)
        return ComponentRoots(
            materialize(composed, "roots"), self.size + next_roots.size
        )


def connected_components(edges: DataFrame) -> ComponentRoots:
    """Compute connected components from an edge list with integer columns ``a`` and ``b``.

    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees to
    their roots. Every two iterations at least halve the number of nodes in a component.
    """
    roots = ComponentRoots.of_no_edges(edges.sparkSession)
    max_node = F.greatest("a", "b").alias("node")
    min_node = F.least("a", "b")
    while True:
        active_edges = edges.filter("a <> b").select("a", "b")
        edges, [n_edges] = materialize_with_metrics(active_edges, "edges", F.count("*"))
        if not n_edges:
            return roots
        next_roots = _compress_paths(
            edges.groupBy(max_node).agg(F.min(min_node).alias("root"))
        )
        roots = roots.then(next_roots)
        edges = next_roots.relabel(edges, "a", "b").distinct()


def _compress_paths(pointers: DataFrame) -> ComponentRoots:
    """Repeatedly point each node at its grandparent until every node points to a root."""
    pointers, [size] = materialize_with_metrics(
        pointers, "hooks", estimate_broadcast_bytes(pointers)
    )
    n_updated = None
    while n_updated != 0:
        updated = ComponentRoots(pointers, size).relabel(
            pointers.withColumn("parent", F.col("root")), "root"
        )
        updated, [n_updated] = materialize_with_metrics(
            updated, "hooks", F.expr("count_if(root < parent)")
        )
        pointers = updated.drop("parent")
    return ComponentRoots(pointers, size)
