"""Tokenize a corpus once and store its token IDs in shards of bounded size.

Each shard has its own vocabulary. Across all shards there are still too many words to shuffle as
individual rows, so a shard's words are packed into one *payload* row per hash bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.columns import quoted
from tidemark.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    run_start_mask,
)
from tidemark.llm.blocks import arrow_schema, map_blocks, record_batch, reduce_blocks
from tidemark.llm.frequencies import HashBuckets, unpack_column
from tidemark.llm.shards import compute_shard_sizes, store_shards
from tidemark.llm.texts import TextBatch, WordBatch

_BYTES_PER_DISTINCT_WORD = 32
_WORDS_PER_BUCKET = 1 << 19
_STORED_SCHEMA = (
    "shard long, row_id long, ids binary, letters binary, lengths binary, counts binary"
)
_BUCKET_TOTALS_SCHEMA = "shard long, bucket long, totals binary"


@dataclass(frozen=True)
class TokenBatch:
    """The tokens of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``, as indices into `words`."""

    words: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        """Tokenize each text into lowercase words, followed by an empty end-of-text token."""
        words = WordBatch.of(TextBatch.of(texts))
        vocabulary = pa.concat_arrays(
            [words.vocabulary, pa.array([b""], pa.large_binary())]
        )
        ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
        return cls(vocabulary, ids, words.bounds + np.arange(len(words.bounds)))


@dataclass(frozen=True)
class TokenizedCorpus:
    """A corpus whose ``rows`` each hold their token ``ids`` and a slice of the shard vocabulary."""

    rows: DataFrame
    n_bytes: int
    stored_names: dict[str, str]

    @classmethod
    def write(
        cls, docs: DataFrame, keep: Sequence[str] = (), shard_bytes: int | None = None
    ) -> TokenizedCorpus:
        """Split each partition into shards and store the `TokenBatch` of each shard's ``text``."""
        text = F.col("text").cast("string")
        stored_names = {name: f"kept_{index}" for index, name in enumerate(keep)}
        passthrough_cols = [
            text if name == "text" else F.col(quoted(name)) for name in stored_names
        ]
        df = docs.select(text, *passthrough_cols).toDF("text", *stored_names.values())
        n_bytes, shard_bytes = compute_shard_sizes(df, shard_bytes)

        def tokenize_shard(texts: pa.Array, row_ids: pa.Array) -> list:
            tokens = TokenBatch.of(texts)
            vocabulary = TextBatch.of(tokens.words)
            slice_bounds = np.arange(len(texts) + 1) * len(vocabulary) // len(texts)
            return [
                np.full(len(texts), row_ids[0].as_py()),
                row_ids,
                _pack_numbers(tokens.bounds, tokens.ids),
                binary_array(vocabulary.bounds[slice_bounds], vocabulary.data),
                _pack_numbers(
                    slice_bounds, np.diff(vocabulary.bounds).astype(np.int32)
                ),
                _pack_numbers(slice_bounds, np.bincount(tokens.ids).astype(np.int32)),
            ]

        inputs = [F.col("text"), F.monotonically_increasing_id()]
        df = map_blocks(
            df,
            inputs,
            tokenize_shard,
            _STORED_SCHEMA,
            list(stored_names.values()),
            shard_bytes,
        )
        return cls(store_shards(df, n_bytes / shard_bytes), n_bytes, stored_names)

    def word_counts(self) -> DataFrame:
        """Return each ``word`` with its total ``count`` across all shards."""
        buckets = self._buckets()
        ddl = "word binary, count long"
        schema = arrow_schema(ddl)

        def pack_counts(shard: pa.Table) -> list:
            return _build_bucket_payloads(
                _unpack_words(shard), buckets, unpack_column(shard, "counts", np.int32)
            )

        def sum_counts(payloads: pa.Table) -> pa.Table:
            words = _extract_payload_words(payloads).dictionary_encode()
            counts = unpack_column(payloads, "counts", np.int32).astype(np.int64)
            totals = np.zeros(len(words.dictionary), np.int64)
            np.add.at(totals, words.indices.to_numpy(), counts)
            return pa.table(record_batch([words.dictionary, totals], schema))

        partial_counts = self._visit(
            pack_counts, "bucket long, words binary, counts binary", "counts"
        )
        return partial_counts.groupBy("bucket").applyInArrow(sum_counts, ddl)

    def visit(self, func: Callable[[TokenBatch], Iterable], ddl: str) -> DataFrame:
        """Apply ``func`` to each shard. It may return any number of rows, as equal-length columns."""
        return self._visit(lambda shard: func(_unpack_tokens(shard)), ddl, "ids")

    def annotate(
        self,
        func: Callable[[TokenBatch, np.ndarray], Iterable],
        ddl: str,
        vocabulary: DataFrame,
    ) -> DataFrame:
        """Return each row's passthrough columns, followed by the columns computed by ``func``.

        ``func`` receives a shard's tokens and the ``count`` of each ``word`` in ``vocabulary``,
        with 0 for out-of-vocabulary words.
        """
        buckets = self._buckets(vocabulary.count())
        schema = arrow_schema(ddl)
        passthrough_names = [
            name for name in self.stored_names if name.lower() not in schema.names
        ]
        stored_names = [self.stored_names[name] for name in passthrough_names]

        def annotate_shard(shard: pa.Table, bucket_totals: pa.Table) -> pa.Table:
            shard = shard.sort_by("row_id")
            tokens = _unpack_tokens(shard)
            _, order = _sort_by_bucket(tokens.words, buckets)
            counts = np.empty(len(order), np.int64)
            counts[order] = unpack_column(
                bucket_totals.sort_by("bucket"), "totals", np.int64
            )
            annotations = record_batch(func(tokens, counts), schema)
            return pa.table(
                [*shard.select(stored_names).columns, *annotations],
                [*stored_names, *schema.names],
            )

        df = self.rows.select(
            "shard", "row_id", "letters", "lengths", "ids", *stored_names
        )
        output_schema = StructType(
            [*df.select(*stored_names).schema, *StructType.fromDDL(ddl)]
        )
        totals_by_shard = self._look_up(vocabulary, buckets).groupBy("shard")
        annotated = (
            df.groupBy("shard")
            .cogroup(totals_by_shard)
            .applyInArrow(annotate_shard, output_schema)
        )
        return annotated.toDF(*passthrough_names, *schema.names)

    def _look_up(self, vocabulary: DataFrame, buckets: HashBuckets) -> DataFrame:
        """Look up the word ``totals`` for each shard and bucket, in the payload's word order."""
        schema = arrow_schema(_BUCKET_TOTALS_SCHEMA)

        def build_requests(shard: pa.Table) -> list:
            payloads = _build_bucket_payloads(_unpack_words(shard), buckets)
            return [np.full(len(payloads[0]), shard["shard"][0].as_py()), *payloads]

        def pack_vocabulary(words: pa.Array, counts: pa.Array) -> list:
            return _build_bucket_payloads(words, buckets, counts.to_numpy())

        def look_up_totals(
            bucket_requests: pa.Table, bucket_vocab: pa.Table
        ) -> pa.Table:
            word_lists = pc.split_pattern(
                bucket_requests["words"].combine_chunks(), b" "
            )
            indices = (
                pc.index_in(word_lists.flatten(), _extract_payload_words(bucket_vocab))
                .fill_null(-1)
                .to_numpy()
            )
            totals = np.append(unpack_column(bucket_vocab, "counts", np.int64), 0)[
                indices
            ]
            key_cols = (
                bucket_requests[name].combine_chunks() for name in ("shard", "bucket")
            )
            bounds = lengths_to_offsets(word_lists.value_lengths().to_numpy())
            return pa.table(
                record_batch([*key_cols, _pack_numbers(bounds, totals)], schema)
            )

        requests = self._visit(
            build_requests, "shard long, bucket long, words binary"
        ).groupBy("bucket")
        lookup_df = vocabulary.select("word", "count")
        lookup_df = reduce_blocks(
            lookup_df, pack_vocabulary, "bucket long, words binary, counts binary"
        )
        return requests.cogroup(lookup_df.groupBy("bucket")).applyInArrow(
            look_up_totals, _BUCKET_TOTALS_SCHEMA
        )

    def _buckets(self, n_extra_words: int = 0) -> HashBuckets:
        n_words = self.n_bytes / _BYTES_PER_DISTINCT_WORD + n_extra_words
        n_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return HashBuckets(max(n_partitions, math.ceil(n_words / _WORDS_PER_BUCKET)))

    def _visit(
        self, func: Callable[[pa.Table], Iterable], ddl: str, *columns: str
    ) -> DataFrame:
        schema = arrow_schema(ddl)

        def process_shard(shard: pa.Table) -> pa.Table:
            return pa.table(record_batch(func(shard.sort_by("row_id")), schema))

        df = self.rows.select("shard", "row_id", "letters", "lengths", *columns)
        return df.groupBy("shard").applyInArrow(process_shard, ddl)


def _pack_numbers(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return binary_array(bounds * values.itemsize, values.view(np.uint8))


def _unpack_words(shard: pa.Table) -> pa.Array:
    bounds = lengths_to_offsets(unpack_column(shard, "lengths", np.int32))
    return binary_array(bounds, unpack_column(shard, "letters", np.uint8))


def _unpack_tokens(shard: pa.Table) -> TokenBatch:
    packed = TextBatch.of(shard["ids"])
    ids = np.frombuffer(packed.data, np.int32)
    return TokenBatch(
        _unpack_words(shard), ids.astype(np.intp), packed.bounds // ids.itemsize
    )


def _sort_by_bucket(
    words: pa.Array, buckets: HashBuckets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' bucket IDs in ascending order, and the corresponding word indices."""
    batch = TextBatch.of(words)
    bucket_ids = buckets.slots(batch.hashes(batch.bounds[:-1], batch.bounds[1:])) >> 32
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(buckets.count)), kind="stable"
    )
    return bucket_ids[order], order


def _build_bucket_payloads(
    words: pa.Array, buckets: HashBuckets, *value_arrays: np.ndarray
) -> list:
    """Build one payload per bucket: its ID, its space-separated words and their packed values."""
    bucket_ids, order = _sort_by_bucket(words, buckets)
    bounds = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(order))
    joined = pc.binary_join(
        list_array(bounds, words.cast(pa.binary()).take(order)), b" "
    )
    return [
        bucket_ids[bounds[:-1]],
        joined,
        *(_pack_numbers(bounds, values[order]) for values in value_arrays),
    ]


def _extract_payload_words(payloads: pa.Table) -> pa.Array:
    return pc.split_pattern(payloads["words"].combine_chunks(), b" ").flatten()
