"""Breadth-first search over a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.files.scratch import cached, create_scratch_dir


class _BreadthFirstSearch:
    """Search state, with each hop's frontier checkpointed to the shared scratch directory."""

    def __init__(self, start_nodes: DataFrame) -> None:
        self._folder = create_scratch_dir(start_nodes.sparkSession, "reached")
        self._hops = self._rows = self._hops_when_reread = self._rows_when_reread = 0
        self.frontier = start_nodes.select("node").limit(0)
        self._record(start_nodes)

    def advance(self, neighbors: DataFrame) -> None:
        """Advance the frontier to ``neighbors``, excluding nodes known to be visited."""
        if (
            self._rows >= 2 * self._rows_when_reread
            or self._hops >= 2 * self._hops_when_reread
        ):
            self._hops_when_reread, self._rows_when_reread = self._hops, self._rows
            visited = self.arrivals()
        else:
            visited = self.frontier.union(self._previous)
        self._record(neighbors.distinct().join(visited, "node", "left_anti"))

    def arrivals(self) -> DataFrame:
        """Return ``node, hops`` for every frontier recorded so far."""
        return self._read(str(self._folder))

    def _record(self, nodes: DataFrame) -> None:
        hop_df = nodes.select("node", F.lit(self._hops).alias("hops"))
        observation = Observation()
        path, self._schema = str(self._folder / f"hop-{self._hops}"), hop_df.schema
        hop_df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
        self._previous, self.frontier = self.frontier, self._read(path).select("node")
        self.frontier_size = observation.get["rows"]
        self._hops, self._rows = self._hops + 1, self._rows + self.frontier_size

    def _read(self, path: str) -> DataFrame:
        reader = self.frontier.sparkSession.read.schema(self._schema)
        return reader.parquet(path, recursiveFileLookup=True)


def shortest_hops(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, hops`` for nodes reachable from ``start_nodes`` via ``node, target`` edges.

    The edges are partitioned once and cached; only the frontier is shuffled after that. Each hop
    is checkpointed to the shared scratch directory, which truncates the lineage and protects
    completed hops against executor loss. Targets are deduplicated before the shuffle, so nodes
    with a high in-degree do not cause skew.

    The full visited set is reread only when the hop count or row count has doubled; otherwise only
    the last two frontiers are checked. Longer cycles may therefore be revisited for a while. This
    does not affect the result, which takes the minimum hop count per node.
    """
    search = _BreadthFirstSearch(start_nodes)
    with cached(
        edges.repartition("node").sortWithinPartitions("node")
    ) as partitioned_edges:
        while search.frontier_size:
            outgoing_edges = partitioned_edges.join(
                search.frontier, "node", "left_semi"
            )
            search.advance(outgoing_edges.selectExpr("target AS node"))
    return search.arrivals().groupBy("node").agg(F.min("hops").alias("hops"))
