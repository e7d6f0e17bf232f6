"""Maintain shard checksums incrementally so the live sync can be verified without a rescan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.files.scratch import cached
from tidemark.functions import names
from tidemark.functions.checksums import CHECKSUM_COLUMNS, checksum_to_hex, split_digest
from tidemark.functions.fields import content_digest
from tidemark.operators.marks import FEED_ORDER
from tidemark.operators.rollup import Rollup
from tidemark.sinks.merged import KeyedTable
from tidemark.sinks.store import Store
from tidemark.streaming.runner import (
    UNTIL_CAUGHT_UP,
    MicroBatch,
    StreamOptions,
    start_stream,
)

_VERSIONS_SCHEMA = "rel_path string, commit_time timestamp, seq bigint, deleted boolean, content_hash binary"
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "shard int, doc_count bigint, " + ", ".join(
    f"{col_name} bigint" for col_name in CHECKSUM_COLUMNS
)
_SHARD_ROLLUP = Rollup(
    ["shard"], {"doc_count": F.sum, **dict.fromkeys(CHECKSUM_COLUMNS, F.bit_xor)}
)


class ChecksumMonitor:
    """Maintains per-document content hashes and a manifest of per-shard counts and checksums.

    Each batch XORs the previous hashes of affected documents out of their shard checksums and XORs
    in the hashes of the latest versions. Both tables are updated in a single commit.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self._versions = KeyedTable(
            store, "versions", FEED_ORDER, _VERSIONS_SCHEMA, by_key=True
        )

    def start(
        self, mutations: DataFrame, options: StreamOptions = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start updating checksums from a stream of decoded mutations."""
        projected = mutations.select(*FEED_ORDER.columns, "deleted", "fields_json")
        return start_stream("checksums", projected, self._store, self._commit, options)

    def read(self) -> DataFrame:
        """Return ``shard, doc_count, checksum`` for each non-empty shard."""
        return self._manifest().select(
            "shard", "doc_count", checksum_to_hex().alias("checksum")
        )

    def _manifest(self) -> DataFrame:
        return self._store.read(_MANIFEST, _MANIFEST_SCHEMA)

    def _commit(self, batch: MicroBatch) -> None:
        content_hash = content_digest("fields_json")
        hashed = self._versions.merge(batch.rows).withColumn(
            "content_hash", content_hash
        )
        with (
            cached(hashed.drop("fields_json")) as incoming,
            cached(self._versions.current_versions(incoming)) as previous,
        ):
            current = self._versions.merge(incoming.unionByName(previous))
            deltas = _compute_shard_deltas(current, 1).unionByName(
                _compute_shard_deltas(previous, -1)
            )
            manifest = _SHARD_ROLLUP(deltas.unionByName(self._manifest())).filter(
                "doc_count > 0"
            )
            tables = {_MANIFEST: manifest}
            self._versions.commit(
                current,
                batch.commit_id,
                alongside=tables,
                replace=tables,
                in_parallel=True,
            )


def _compute_shard_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Return shard count and checksum deltas for adding (1) or removing (-1) these versions."""
    return versions.filter(~F.col("deleted")).select(
        names.shard("rel_path").alias("shard"),
        F.lit(sign).alias("doc_count"),
        *split_digest("content_hash"),
    )
