"""Pseudonymize PII with realistic surrogates that are consistent across a corpus.

An entity maps to one surrogate regardless of location or formatting, preserving referential
integrity. Surrogates are unique per entity and never equal a real value from the corpus. The only
exception is common given names, which are permuted among names of the same gender and script.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize, materialize_with_metrics
from tidemark.functions.columns import quoted
from tidemark.llm.blocks import BLOCK_BYTES, map_blocks, reduce_blocks, to_valid_utf8
from tidemark.llm.entities import Mention, find_mentions
from tidemark.llm.person_names import (
    FEMALE,
    GENDER_BY_GIVEN_NAME,
    GIVEN,
    MALE,
    NAME_KINDS,
)
from tidemark.llm.surrogates import generate_surrogate, format_surrogate
from tidemark.operators.skew import broadcast_if_small, join_dimension

_REWRITE_RESULT_SCHEMA = (
    "text string, entities array<struct<kind: string, start: int, end: int>>"
)
# Use large blocks: compiling the detectors' patterns costs as much as scanning a small block.
_SCAN_BYTES = 8 << 20
_MAX_ATTEMPTS_PER_ROUND = 64


def replace_entities(
    docs: DataFrame, key: bytes, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace PII in the full text of each ``doc_id`` and ``text`` row. Keep ``key`` secret.

    Replaces names; street, email and IP addresses; phone, card, bank account and social security
    numbers; passwords and access keys. Surrogates preserve the gender and script of names, and the
    format, case and checksum validity of other values. ``entities`` lists their kinds and code point
    spans in the output text. Null texts and texts without entities are unchanged. Returns one row
    per input row, including duplicates.

    Nearly every entity uses its first candidate surrogate, which any task can derive from the key,
    so only the overrides need to be joined to the documents. If they are too large to broadcast,
    only the texts that contain entities are shuffled.
    """
    if not key:
        raise ValueError("a secret key is required")
    ungendered_metric = F.count_if(F.col("kind") == GIVEN)
    mentions, [n_ungendered] = materialize_with_metrics(
        _extract_mentions(docs), "mentions", ungendered_metric
    )
    if n_ungendered:
        overrides = _build_surrogate_overrides(mentions, key)
    else:
        overrides = assign_surrogates(mentions, key).filter("attempt > 0")
    overrides = join_dimension(
        mentions,
        overrides,
        ["kind", "value"],
        spread_by=["row"],
        how="inner",
        likely_small=True,
    )
    overrides_agg = F.collect_set(F.struct("kind", "value", "surrogate")).alias(
        "exceptions"
    )
    overrides_by_row = materialize(
        overrides.groupBy("row").agg(overrides_agg), "exceptions"
    )

    def rewrite_batch(texts: pa.Array, overrides: pa.Array) -> list:
        rewritten = []
        entities = [[]] * len(texts)
        take_indices = np.arange(len(texts))
        for row, row_mentions in find_mentions(texts).items():
            row_overrides = overrides[row].as_py() or []
            surrogates = {
                (entry["kind"], entry["value"]): entry["surrogate"]
                for entry in row_overrides
            }
            text, entities[row] = _rewrite_text(
                texts[row].as_py(), row_mentions, surrogates, key
            )
            take_indices[row] = len(texts) + len(rewritten)
            rewritten.append(text)
        return [
            pa.concat_arrays([texts, pa.array(rewritten, texts.type)]).take(
                take_indices
            ),
            entities,
        ]

    keep_cols = [
        name for name in dict.fromkeys(keep) if name.lower() not in ("text", "entities")
    ]
    aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    df = docs.select(to_valid_utf8(), _row_hash(), *map(quoted, keep_cols)).toDF(
        "text", "row", *aliases
    )
    df = _with_overrides(df, overrides_by_row)
    inputs = [F.col("text"), F.col("exceptions")]
    rewritten = map_blocks(
        df, inputs, rewrite_batch, _REWRITE_RESULT_SCHEMA, aliases, _SCAN_BYTES
    )
    return rewritten.toDF(*keep_cols, "text", "entities")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and canonical ``value``.

    A candidate is rejected if it collides with a real value or an assigned surrogate of the same
    kind; all name kinds share one pool. Collisions between candidates are resolved by the lowest
    ``attempt``, then the smallest value, and the remaining entities are retried.
    """
    pool = (
        F.when(F.col("kind").isin(*NAME_KINDS), "name")
        .otherwise(F.col("kind"))
        .alias("pool")
    )
    pending = materialize(entities.select("value", "kind").distinct(), "entities")
    is_common_name = F.col("kind").isin(FEMALE, MALE) & F.col("value").isin(
        list(GENDER_BY_GIVEN_NAME)
    )
    reserved = pending.filter(~is_common_name).select(
        pool, F.col("value").alias("surrogate")
    )
    assigned = None
    n_pending = None
    attempts = range(1)
    while n_pending != 0:
        candidates = _generate_candidates(pending, key, attempts).select("*", pool)
        available = candidates.join(reserved, ["pool", "surrogate"], "left_anti")
        deduplicated = _min_per_key(
            available, ["pool", "surrogate"], ["attempt", "value", "kind"]
        )
        selected = _min_per_key(
            deduplicated, ["kind", "value"], ["attempt", "surrogate"]
        )
        round_result, [n_pending] = materialize_with_metrics(
            pending.join(selected, ["kind", "value"], "left"),
            "surrogates",
            F.count_if(F.isnull("surrogate")),
        )
        newly_assigned = round_result.filter("surrogate IS NOT NULL")
        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        reserved = reserved.union(newly_assigned.select(pool, "surrogate"))
        pending = round_result.filter("surrogate IS NULL").select("value", "kind")
        n_attempts = min(8 * len(attempts), _MAX_ATTEMPTS_PER_ROUND)
        attempts = range(attempts.stop, attempts.stop + n_attempts)
    return assigned


def _build_surrogate_overrides(mentions: DataFrame, key: bytes) -> DataFrame:
    """Return entities whose ``surrogate`` is not the first candidate for their kind and value.

    These include collisions and given names whose gender can only be inferred from other texts.
    Such a name resolves to the entity with its most frequent gender in those texts.
    """
    gender_counts = (
        mentions.filter(F.col("kind").isin(FEMALE, MALE))
        .groupBy("value", "kind")
        .count()
    )
    genders = gender_counts.groupBy("value").agg(
        F.max(F.struct("count", "kind"))["kind"].alias("kind")
    )
    ungendered_names = (
        mentions.filter(F.col("kind") == GIVEN).select("value").distinct()
    )
    inferred = materialize(genders.join(ungendered_names, "value"), "genders")
    detected_kind = F.lit(GIVEN)
    entities = mentions.select("value", "kind").distinct()
    entities = entities.join(
        inferred.withColumn("kind", detected_kind), ["value", "kind"], "left_anti"
    )
    assigned = assign_surrogates(entities, key)
    gender_overrides = assigned.join(inferred, ["kind", "value"]).withColumn(
        "kind", detected_kind
    )
    return assigned.filter("attempt > 0").unionByName(gender_overrides).drop("attempt")


def _with_overrides(df: DataFrame, overrides_by_row: DataFrame) -> DataFrame:
    """Left join the ``exceptions`` column on ``row``. It is null for texts without overrides."""
    overrides_by_row, is_small = broadcast_if_small(overrides_by_row)
    if is_small:
        return df.join(overrides_by_row, "row", "left")

    def flag_pii(texts: pa.Array) -> list:
        mentions_by_row = find_mentions(texts)
        return [[row in mentions_by_row for row in range(len(texts))]]

    inputs = [F.col("text")]
    flagged = map_blocks(
        df, inputs, flag_pii, "personal boolean", df.columns, _SCAN_BYTES
    )
    # Add a unique ID so the join can salt heavily duplicated rows across partitions.
    pii_docs = flagged.filter("personal").withColumn(
        "number", F.monotonically_increasing_id()
    )
    joined = join_dimension(
        materialize(pii_docs, "personal"),
        overrides_by_row,
        ["row"],
        spread_by=["number"],
    )
    return joined.unionByName(flagged.filter("NOT personal"), allowMissingColumns=True)


def _row_hash() -> Column:
    """Return the row's join key. Hash collisions are harmless because overrides apply globally."""
    return F.xxhash64("doc_id", "text")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the distinct entities for each ``row``."""

    def extract_batch(texts: pa.Array, hashes: pa.Array) -> list:
        records = {
            (hashes[row].as_py(), mention.kind, mention.value)
            for row, mentions in find_mentions(texts).items()
            for mention in mentions
        }
        return [[record[field] for record in records] for field in range(3)]

    df = docs.select(to_valid_utf8().alias("text"), _row_hash().alias("row"))
    return reduce_blocks(
        df, extract_batch, "row long, kind string, value string", _SCAN_BYTES
    )


def _generate_candidates(entities: DataFrame, key: bytes, attempts: range) -> DataFrame:
    def generate_batch(values: pa.Array, kinds: pa.Array) -> list:
        candidates = [
            (kind, value, attempt, generate_surrogate(key, kind, value, attempt))
            for kind, value in zip(kinds.to_pylist(), values.to_pylist(), strict=True)
            for attempt in attempts
        ]
        return list(zip(*candidates, strict=True))

    ddl = "kind string, value string, attempt int, surrogate string"
    return reduce_blocks(entities, generate_batch, ddl, BLOCK_BYTES // len(attempts))


def _min_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order_by)).alias("least"))
        .select(*keys, "least.*")
    )


def _rewrite_text(
    text: str,
    mentions: list[Mention],
    surrogates: dict[tuple[str, str], str],
    key: bytes,
) -> tuple[str, list[dict]]:
    fragments = []
    entities = []
    read_pos = 0
    write_pos = 0
    for start, end, kind, value in mentions:
        if (kind, value) not in surrogates:
            surrogates[kind, value] = generate_surrogate(key, kind, value)
        replacement = format_surrogate(kind, surrogates[kind, value], text[start:end])
        fragments += [text[read_pos:start], replacement]
        write_pos += start - read_pos + len(replacement)
        entities.append(
            {"kind": kind, "start": write_pos - len(replacement), "end": write_pos}
        )
        read_pos = end
    return "".join([*fragments, text[read_pos:]]), entities
