"""Near-duplicate clustering using a Jaccard join with prefix filtering (Xiao et al., 2008).

Shingles are ordered rarest first. Two sets can only reach the threshold if their prefixes in that
order overlap, so candidates come from a join on prefix tokens. They are pruned by length,
positional and suffix filters, and each pair is verified at most once.

A large cluster would still produce quadratically many pairs. Each token's records are therefore
first paired with one representative, its *hub*, which connects most of a cluster. The exhaustive
join runs last, and only across different components, so the final clusters are still exact.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize, materialize_with_metrics
from tidemark.llm.arrays import lengths_to_offsets, split_by_weight, list_array
from tidemark.llm.blocks import BLOCK_BYTES, arrow_schema, row_weights
from tidemark.llm.components import ComponentRoots, connected_components
from tidemark.llm.frequencies import HashBuckets, SharedCounts, count_shared
from tidemark.llm.shards import Shard, ShardedCorpus
from tidemark.llm.shingles import (
    has_min_overlap,
    build_shingle_sets,
    shingles_to_tokens,
)
from tidemark.operators.skew import join_dimension

_BYTES_PER_WORD = 6
_SHINGLES_PER_BUCKET = 1 << 20
# Run another hub round while the exhaustive join would exceed this many pairs per posting,
# provided the last round cut the pair count to at most this fraction of its previous value.
_AFFORDABLE_PAIRS = 16
_WORTHWHILE_SHARE = 0.75
# Target postings per salt value when the exhaustive join spreads a token across tasks.
_POSTINGS_PER_PIECE = 1_000
_VERDICTS = "a long, b long, linked boolean"


@dataclass(frozen=True)
class Similarity:
    """Texts match if their ``width``-word shingle sets have a Jaccard index >= ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("width must be positive")
        if not (isinstance(self.threshold, Fraction) and 0 < self.threshold <= 1):
            raise ValueError("threshold must be a Fraction above 0 and up to 1")

    def required_overlap(self, total_size: int) -> int:
        """Return the minimum overlap for two sets to match, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-total_size * numerator // (numerator + denominator))

    def can_fill[T: (Column, np.ndarray)](self, overlap: T, size: T) -> T:
        """Check whether ``overlap`` shared shingles could be enough to match a set of this size."""
        return overlap * self.threshold.denominator >= size * self.threshold.numerator

    def can_link(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap would match, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity | None = None,
    *,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Group rows with an integer ``doc_id`` and a ``text`` into connected components of matches.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    yields one shingle; a null text or one with no words yields none and never matches.
    Returns one row per input row, including duplicates, with:

    - ``doc_id``, and ``n_shingles``: the size of its shingle set;
    - ``component_id``: the smallest ID in its group, null only if all IDs in the group are null;
    - ``component_size``: the number of rows in its group;
    - ``is_first``: true for exactly one row per group, which has the smallest ID.

    Shingles are compared by 56-bit hashes. For two texts of 100,000 words, the probability of any
    hash collision is below one in a million.
    """
    corpus = ShardedCorpus.write(docs, shard_bytes=shard_bytes)
    return _assign_groups(corpus, similarity or Similarity()).drop("shard", "row_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    *,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first row of each group from `near_duplicate_groups`, with all columns by default."""
    corpus = ShardedCorpus.write(docs, keep or docs.columns)
    return corpus.without(
        _assign_groups(corpus, similarity or Similarity()).filter("NOT is_first")
    )


def similar_pairs(docs: DataFrame, similarity: Similarity | None = None) -> DataFrame:
    """Return all matching pairs of distinct texts as ``first_id, second_id``, smaller ID first.

    Each text is represented by its smallest ID, and its exact duplicates pair only with that ID.
    Unlike the grouped output, the result is still quadratic in the size of a near-duplicate group.
    Edge cases are handled as in `near_duplicate_groups`, with null IDs sorting last.
    """
    similarity = similarity or Similarity()
    corpus = ShardedCorpus.write(docs).with_copies_marked()
    records = materialize(_build_shingle_records(corpus, similarity), "shingles")
    eligible_records = records.filter(F.size("tokens") > 0)
    postings = _prefix_postings(eligible_records, similarity)
    postings = _join_hubs(
        postings, materialize(_unresolved_tokens(postings, attempt=0), "tokens")
    )
    candidates = _candidates(_candidate_pairs(postings, similarity), similarity)
    edges = (
        _verify(candidates, eligible_records, similarity)
        .filter("linked")
        .select("a", "b")
    )
    edges = materialize(
        edges.union(corpus.copies.select("original", "row_id")), "links"
    )
    for side, other_side in ("ab", "ba"):
        ids = records.filter("size > 0").selectExpr(
            f"row_id AS {side}", f"doc_id AS {side}_id"
        )
        edges = join_dimension(edges, ids, [side], spread_by=[other_side], how="inner")
    ids = F.array_sort(F.array("a_id", "b_id"))
    return edges.select(ids[0].alias("first_id"), ids[1].alias("second_id"))


def _assign_groups(corpus: ShardedCorpus, similarity: Similarity) -> DataFrame:
    corpus = corpus.with_copies_marked()
    records = materialize(_build_shingle_records(corpus, similarity), "shingles")
    roots = _find_components(records.filter(F.size("tokens") > 0), similarity)

    rows = records.drop("tokens").join(corpus.copies.drop("shard"), "row_id", "left")
    original = F.when(F.col("size") > 0, F.col("original"))
    rows = rows.withColumn("component", F.coalesce(original, "row_id")).drop("original")
    rows = materialize(roots.relabel(rows, "component"), "members")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_id"))
    groups = rows.groupBy("component").agg(
        first.alias("first"), F.count("*").alias("members")
    )
    groups = materialize(groups.filter("members > 1"), "groups")
    return join_dimension(
        rows, groups, ["component"], spread_by=["row_id"], likely_small=True
    ).selectExpr(
        "shard",
        "row_id",
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
        "coalesce(first.row_id = row_id, true) AS is_first",
    )


def _build_shingle_records(corpus: ShardedCorpus, similarity: Similarity) -> DataFrame:
    """Compute each row's shingle set ``size`` and the ``tokens`` it shares with any other row.

    Unique shingles are the rarest, so they sort first and only their count matters. ``tokens`` is
    empty if they fill the whole prefix, as in most texts, and for exact duplicates.
    """
    buckets = HashBuckets.for_keys(
        corpus, corpus.n_bytes / _BYTES_PER_WORD, _SHINGLES_PER_BUCKET
    )

    def iter_shingle_blocks(
        texts: pa.Array,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for start, end in split_by_weight(row_weights(texts), BLOCK_BYTES):
            yield start, *build_shingle_sets(texts[start:end], similarity.width)

    def get_slots(shard: Shard) -> np.ndarray:
        blocks = iter_shingle_blocks(shard.originals())
        return np.concatenate([buckets.slots(hashes) for _, hashes, _ in blocks])

    def build_shard_records(shard: Shard) -> list:
        shared_counts = SharedCounts(shard.notes)
        n_rows = len(shard.texts)
        sizes = []
        tokens = [np.empty(0, np.int64)] * n_rows
        for start, hashes, bounds in iter_shingle_blocks(shard.texts):
            sizes.append(np.diff(bounds))
            frequencies = shared_counts.of(buckets.slots(hashes))
            shared_indices = np.flatnonzero(frequencies > 1)
            shared_bounds = np.searchsorted(shared_indices, bounds)
            may_match = similarity.can_fill(np.diff(shared_bounds), sizes[-1])
            for row in np.flatnonzero(
                may_match & ~shard.is_copy[start : start + len(may_match)]
            ):
                indices = shared_indices[shared_bounds[row] : shared_bounds[row + 1]]
                tokens[start + row] = shingles_to_tokens(
                    hashes[indices], frequencies[indices]
                )
        token_lists = list_array(
            lengths_to_offsets([len(arr) for arr in tokens]), np.concatenate(tokens)
        )
        row_ids = shard.number + np.arange(n_rows)
        return [
            np.full(n_rows, shard.number),
            row_ids,
            shard.doc_ids,
            np.concatenate(sizes),
            token_lists,
        ]

    ddl = "shard long, row_id long, doc_id long, size long, tokens array<long>"
    return corpus.visit(build_shard_records, ddl, count_shared(corpus, get_slots))


def _find_components(records: DataFrame, similarity: Similarity) -> ComponentRoots:
    """Find the connected components of matching records, keyed by row ID."""
    postings = _prefix_postings(records, similarity)
    roots = ComponentRoots.of_no_edges(records.sparkSession)
    rejected_pairs = records.selectExpr("row_id AS a", "row_id AS b").limit(0)
    prev_n_pairs = math.inf
    for attempt in itertools.count():
        tokens, [n_pairs, n_postings] = materialize_with_metrics(
            _unresolved_tokens(postings, attempt),
            "tokens",
            F.sum("pairs"),
            F.sum("postings"),
        )
        if not n_postings:
            return roots
        with_hubs = _join_hubs(postings, tokens)
        is_final_round = attempt > 0 and not (
            _AFFORDABLE_PAIRS * n_postings < n_pairs <= _WORTHWHILE_SHARE * prev_n_pairs
        )
        if is_final_round:
            raw_pairs = _candidate_pairs(with_hubs, similarity)
        else:
            raw_pairs = with_hubs.select(
                "token", F.col("hub").alias("x"), _record().alias("y")
            )
        pairs = _candidates(raw_pairs, similarity).join(
            rejected_pairs, ["a", "b"], "left_anti"
        )
        results = materialize(_verify(pairs, records, similarity), "verdicts")
        merged = connected_components(roots.relabel(results.filter("linked"), "a", "b"))
        roots = roots.then(merged)
        if is_final_round:
            return roots
        rejected_pairs = rejected_pairs.union(
            results.filter("NOT linked").select("a", "b")
        )
        postings = merged.relabel(with_hubs.select(*postings.columns), "component")
        prev_n_pairs = n_pairs


def _prefix_postings(records: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per prefix token, with ``rest`` counting the tokens from that position on.

    The smaller set of a matching pair must share a token within a shorter, ``indexed`` prefix.
    This avoids pairing texts that share a template but differ too much to match.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")
    prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
    n_tokens = F.size("tokens").cast("long").alias("n_tokens")
    exploded = records.select(
        "shard", "row_id", "size", n_tokens, prefix.alias("prefix")
    ).select(
        "shard",
        "row_id",
        "size",
        "n_tokens",
        F.posexplode("prefix").alias("position", "token"),
    )
    postings = exploded.selectExpr(
        "token",
        "row_id",
        "shard",
        "size",
        "n_tokens - position AS rest",
        "row_id AS component",
    )
    return postings.withColumn(
        "indexed", similarity.can_link(F.col("rest"), 2 * F.col("size"))
    )


def _record() -> Column:
    return F.struct("row_id", "shard", "size", "rest", "component")


def _unresolved_tokens(postings: DataFrame, attempt: int) -> DataFrame:
    """Return tokens that may still merge components, with a ``hub`` and remaining ``pairs`` count.

    The first hub is the record with the smallest fraction of rarer shingles, which is likely to be
    central to its cluster. Later hubs are chosen at random.
    """
    random_priority = F.xxhash64("token", "row_id", F.lit(attempt))
    priority = random_priority if attempt else -F.col("rest") / F.col("size")
    hub_candidate = F.struct(priority.alias("priority"), _record().alias("record"))
    component_stats = postings.groupBy("token", "component").agg(
        F.count("*").cast("double").alias("n"),
        F.count_if("indexed").alias("n_indexed"),
        F.min(F.when(F.col("indexed"), hub_candidate)).alias("offer"),
    )
    intra_component_pairs = F.sum(F.col("n") * F.col("n_indexed"))
    tokens = component_stats.groupBy("token").agg(
        F.count("*").alias("components"),
        F.min("offer")["record"].alias("hub"),
        F.sum("n").alias("postings"),
        (F.sum("n") * F.sum("n_indexed") - intra_component_pairs).alias("pairs"),
    )
    return tokens.filter("components > 1 AND hub IS NOT NULL")


def _join_hubs(postings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Inner-join postings to ``tokens``, adding each token's ``hub`` and salt count, ``pieces``."""
    n_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.least(
        F.ceil(F.col("postings") / _POSTINGS_PER_PIECE), F.lit(n_partitions)
    )
    token_hubs = tokens.select("token", "hub", n_salts.alias("pieces"))
    joined = join_dimension(
        postings, token_hubs, ["token"], spread_by=["row_id"], how="inner"
    )
    return materialize(joined, "postings")


def _candidate_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair records ``x`` and ``y`` from different components that share a prefix ``token``.

    Each posting is joined to a summary of every other component, then to its members only if the
    best case could pass the filters. Records in the same component are never paired. Both joins
    are salted by ``piece`` to reduce skew from frequent tokens.
    """
    salted = postings.withColumn("piece", F.pmod(F.hash("row_id"), "pieces"))
    indexed = salted.filter("indexed")
    other_component = F.col("component").alias("other")
    summaries = indexed.groupBy("token", other_component).agg(
        F.min("size").alias("least_size"),
        F.max("rest").alias("most_rest"),
        F.collect_set("piece").alias("homes"),
        F.explode(F.sequence(F.lit(0), F.max("pieces") - 1)).alias("piece"),
    )
    may_match = similarity.can_link(
        F.least("rest", "most_rest"), F.col("size") + F.col("least_size")
    )
    probes = (
        salted.join(summaries, ["token", "piece"])
        .filter(
            F.expr("if(indexed, component > other, component <> other)") & may_match
        )
        .select(
            "token", "other", F.explode("homes").alias("piece"), _record().alias("x")
        )
    )
    members = indexed.select("token", other_component, "piece", _record().alias("y"))
    return probes.join(members, ["token", "other", "piece"])


def _candidates(raw_pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct pairs ``a`` < ``b`` that pass the length and positional filters.

    The positional filter assumes each token is the first one the two sets share. No match is lost,
    because a matching pair always passes on its actual first shared token.
    """
    sizes = (F.col("x.size"), F.col("y.size"))
    remaining = (F.col("x.rest"), F.col("y.rest"))
    filtered = raw_pairs.filter(
        (F.col("x.component") != F.col("y.component"))
        & similarity.can_fill(F.least(*sizes), F.greatest(*sizes))
        & similarity.can_link(F.least(*remaining), sizes[0] + sizes[1])
    )
    # Shards are numbered by their first row ID, so ``b`` is in the higher-numbered shard.
    return filtered.groupBy(
        F.least("x.row_id", "y.row_id").alias("a"),
        F.greatest("x.row_id", "y.row_id").alias("b"),
    ).agg(
        F.max(F.greatest("x.shard", "y.shard")).alias("shard"),
        F.min("token").alias("token"),
    )


def _verify(pairs: DataFrame, records: DataFrame, similarity: Similarity) -> DataFrame:
    """Verify pairs, shuffling record ``a`` once to each shard that holds any of its candidates."""
    schema = arrow_schema(_VERDICTS)

    def verify_shard(local_records: pa.Table, probes: pa.Table) -> pa.Table:
        sets = zip(
            local_records["n"].to_pylist(),
            local_records["shared"].to_numpy(),
            strict=True,
        )
        sets_by_id = dict(zip(local_records["b"].to_pylist(), sets, strict=True))
        results = []
        probe_rows = probes.select(["a", "size", "partners"]).to_pylist()
        for probe, tokens in zip(probe_rows, probes["tokens"].to_numpy(), strict=True):
            for candidate in probe["partners"]:
                size, other_tokens = sets_by_id[candidate["b"]]
                min_overlap = similarity.required_overlap(probe["size"] + size)
                is_match = has_min_overlap(
                    tokens, other_tokens, candidate["token"], min_overlap
                )
                results.append(
                    {"a": probe["a"], "b": candidate["b"], "linked": is_match}
                )
        return pa.Table.from_pylist(results, schema)

    candidates = F.collect_list(F.struct("b", "token")).alias("partners")
    grouped = pairs.groupBy("a", "shard").agg(candidates)
    probes = grouped.join(
        records.selectExpr("row_id AS a", "size", "tokens"), "a"
    ).groupBy("shard")
    local_records = records.selectExpr(
        "shard AS home", "row_id AS b", "size AS n", "tokens AS shared"
    )
    return (
        local_records.groupBy("home")
        .cogroup(probes)
        .applyInArrow(verify_shard, _VERDICTS)
    )
