"""Byte-level BPE backed by a SentencePiece model built from a ranks file.

Each byte is mapped to one character, so a token becomes a piece. With a piece's score set to its
negated rank and normalisation disabled, SentencePiece merges the lowest-ranked, leftmost pair
first, which matches the byte-level BPE merge rule.
"""

from __future__ import annotations

import base64
import itertools
import struct
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import binary_array, lengths_to_offsets, list_array
from tidemark.llm.blocks import broadcast, map_blocks, to_valid_utf8
from tidemark.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from tidemark.llm.texts import TextBatch

# Map bytes to the letters U+0100 to U+01FF, which have no special meaning in SentencePiece.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}
_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 32
# Larger blocks mean fewer pre-tokens are duplicated across blocks.
_ENCODING_BYTES = 4 << 20
_PRE_TOKENS_PER_CALL = 32


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise the vocabulary as a SentencePiece ``ModelProto``, with the required unk last."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= r < 1 << 24 for r in ranks.values()
    ):
        raise ValueError(
            "ranks must be distinct and below 2**24, where scores are still exact"
        )
    pieces = [
        _encode_bytes_field(1, _to_piece(token).encode())
        + _encode_float_field(2, -rank)  # piece, score
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1])
        if token
    ]
    pieces.append(
        _encode_bytes_field(1, b"<unk>") + _encode_int_field(3, 2)
    )  # type UNKNOWN
    trainer = _encode_int_field(3, 2) + _encode_int_field(
        4, len(pieces)
    )  # model_type BPE, vocab_size
    # add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces are all disabled.
    normaliser = (
        _encode_bytes_field(1, b"identity")
        + _encode_int_field(3, 0)
        + _encode_int_field(4, 0)
        + _encode_int_field(5, 0)
    )
    return b"".join(
        [
            *(_encode_bytes_field(1, p) for p in pieces),
            _encode_bytes_field(2, trainer),
            _encode_bytes_field(3, normaliser),
        ]
    )


class Tokenizer:
    """A vocabulary and its split pattern. A token's id is its rank; there are no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.model = serialise_model(ranks)
        self.pattern = regex.compile(pattern)

    def __getstate__(self) -> dict:
        """Exclude cached state from pickling; each process builds its own cache."""
        return {"model": self.model, "pattern": self.pattern}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        indices, unique_pre_tokens, offsets = self._splitter.pre_tokens(texts)
        ids = self._cache.ids_of(unique_pre_tokens).take(indices)
        return list_array(ids.offsets.to_numpy()[offsets], ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        token_batch = TextBatch.of(tokens)
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return binary_array(token_batch.bounds[list_offsets], token_batch.data)

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(self.pattern)

    @cached_property
    def _cache(self) -> _PreTokenCache:
        return _PreTokenCache(
            sentencepiece.SentencePieceProcessor(model_proto=self.model)
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = dict(zip(self._cache.ranks.tolist(), self._cache.tokens, strict=True))
        return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary())


class _PreTokenCache:
    """Cache of token ids by pre-token. Cache misses are encoded with SentencePiece."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        piece_ids = list(range(processor.unk_id()))
        self.processor = processor
        self.ranks = -np.array(processor.get_score(piece_ids)).astype(np.int32)
        self.tokens = list(map(_from_piece, processor.id_to_piece(piece_ids)))
        # A pre-token in the vocabulary encodes as one token, even if no merge sequence produces it.
        self._known = pa.array(self.tokens, pa.large_binary())
        self._ids = list_array(np.arange(len(self.ranks) + 1), self.ranks)

    def ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token. The pre-tokens must be distinct."""
        input_indices = pc.index_in(self._known, pre_tokens).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pre_tokens), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            uncached = pre_tokens.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._merge(TextBatch.of(uncached))]
            )
            self._known = pa.concat_arrays([self._known, uncached])
        id_lists = self._ids.take(cache_indices)
        cache_bytes = (
            self._known.nbytes
            + self._ids.nbytes
            + _CACHE_ENTRY_BYTES * len(self._known)
        )
        if cache_bytes > _CACHE_BYTES:
            # Evict the newer half, since frequent pre-tokens tend to be cached early.
            n_retained = max(len(self._known) // 2, len(self.tokens))
            self._known, self._ids = self._known[:n_retained], self._ids[:n_retained]
        return id_lists

    def _merge(self, pre_tokens: TextBatch) -> pa.Array:
        """Batch-encode pre-tokens, delimited by an out-of-vocabulary character that never merges."""
        code_points = pre_tokens.data.astype("<u2") + _BYTE_TO_CHARACTER[0]
        joined = (
            np.insert(code_points, pre_tokens.bounds[1:], ord("|"))
            .tobytes()
            .decode("utf-16-le")
        )
        starts = pre_tokens.bounds[:-1] + np.arange(len(pre_tokens))
        batch_ranges = itertools.pairwise(
            [*starts[::_PRE_TOKENS_PER_CALL].tolist(), len(joined)]
        )
        encoded = (
            self.processor.encode(joined[start:end]) for start, end in batch_ranges
        )
        piece_ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int64)
        is_delimiter = piece_ids == self.processor.unk_id()
        offsets = np.append(
            0, np.flatnonzero(is_delimiter) - np.arange(len(pre_tokens))
        )
        return list_array(offsets, self.ranks[piece_ids[~is_delimiter]])


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each ``text`` into ``token_ids`` without truncation, with the count in ``n_tokens``.

    With ``round_trip``, the same task also decodes the ids into the binary column ``decoded``.
    Null or empty text has no tokens. Returns one row per input row, including duplicates.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def encode_block(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            *([tokenizer_bc.value.decode(ids)] if round_trip else []),
        ]

    ddl = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return map_blocks(docs, [to_valid_utf8()], encode_block, ddl, keep, _ENCODING_BYTES)


def decode(
    df: DataFrame, tokenizer: Tokenizer, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``.

    A null list decodes to empty bytes. An unknown id raises an error.
    """
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)
    return map_blocks(
        df,
        [F.col("token_ids")],
        lambda ids: [tokenizer_bc.value.decode(ids)],
        "decoded binary",
        keep,
    )


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _from_piece(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_int_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_bytes_field(field_number: int, payload: bytes) -> bytes:
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_float_field(field_number: int, value: float) -> bytes:
    return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
