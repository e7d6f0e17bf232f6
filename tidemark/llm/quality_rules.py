"""Quality filtering: two fixed thresholds, then an isolation forest over per-text statistics."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.llm.arrays import dense_ids, run_start_mask
from tidemark.llm.blocks import map_blocks, to_valid_utf8
from tidemark.llm.isolation_forest import IsolationForest
from tidemark.llm.texts import WHITESPACE, TextBatch, WordBatch

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_punctuation",
    "n_symbol_words",
)

# Isolation forest features are ratios, mostly in [0, 1], so that length alone is not anomalous.
# Duplicate lines are excluded to avoid double counting, as they already appear as repeated words.
_RATIO_FEATURES = (
    ("word_chars", "10 * n_words"),
    ("n_symbols", "word_chars"),
    ("n_symbol_words", "n_words"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_repeat_words", "n_words"),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# A power of two, so that thresholds fall exactly on bin edges.
_SCORE_BINS = 1024


@dataclass(frozen=True)
class QualityRulesConfig:
    """Fixed rule thresholds and isolation forest hyperparameters.

    ``sample_size`` is small because clusters of similar junk texts mask each other in larger samples.
    ``default_threshold`` is used unless the labelled rows include both good and bad examples.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 200
    sample_size: int = 64
    default_threshold: float = 0.65
    seed: int = 0


def compute_text_statistics(
    docs: DataFrame, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute `STATISTICS` over each full ``text``. All are 0 for a null or empty text.

    Words are case-sensitive and split on ASCII whitespace. ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in trigrams that occur more than once in the text.
    """
    ddl = ", ".join(f"{name} long" for name in STATISTICS)
    return map_blocks(docs, [to_valid_utf8()], _compute_batch_statistics, ddl, keep)


def apply_rules(
    docs: DataFrame, labels: DataFrame, config: QualityRulesConfig | None = None
) -> DataFrame:
    """Apply the quality rules to each ``doc_id`` and ``text`` row, including duplicates.

    Returns the `compute_text_statistics` columns plus ``base_failed`` (too short or too repetitive,
    including null and empty texts), ``anomaly_score``, ``threshold`` and ``kept`` (passed the base
    rules and scored below the threshold). The trees are fitted on subsamples of all texts that pass
    the base rules. ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad) and is used only
    to calibrate the threshold; rows with a null ID or any other label are ignored.
    """
    config = config or QualityRulesConfig()
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * n_words
    base_failed = (n_words < config.min_words) | is_repetitive
    stats = materialize(
        compute_text_statistics(docs).withColumn("base_failed", base_failed),
        "statistics",
    )
    forest = _fit_isolation_forest(stats.filter("NOT base_failed"), config)
    scored = map_blocks(
        stats,
        [_feature_vector()],
        lambda features: [forest.scores(_to_feature_matrix(features))],
        "anomaly_score double",
        stats.columns,
    )
    threshold = calibrate_threshold(
        scored.filter("NOT base_failed"), labels, config.default_threshold
    )
    passes_rules = ~F.col("base_failed") & (F.col("anomaly_score") < threshold)
    return scored.withColumns({"threshold": F.lit(threshold), "kept": passes_rules})


def calibrate_threshold(scored: DataFrame, labels: DataFrame, default: float) -> float:
    """Return the ``anomaly_score`` rejection threshold that misclassifies the fewest labelled rows.

    Uses a score histogram of all labelled rows. Ties are broken by taking the middle threshold.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    score_bin = F.floor(F.col("anomaly_score") * _SCORE_BINS)
    bin_counts = scored.join(valid_labels, "doc_id").groupBy("label", score_bin).count()
    histogram = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for label, bin_index, count in bin_counts.collect():
        histogram[label, bin_index] = count
    bad_counts, good_counts = histogram
    if not (bad_counts.any() and good_counts.any()):
        return default
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return (int(best_bins[len(best_bins) // 2]) + 1) / _SCORE_BINS


def _fit_isolation_forest(
    stats: DataFrame, config: QualityRulesConfig
) -> IsolationForest:
    sample_key = F.xxhash64("doc_id", *STATISTICS, F.lit(config.seed))
    sample = (
        stats.orderBy(sample_key)
        .limit(config.trees * config.sample_size)
        .select(_feature_vector())
    )
    features = _to_feature_matrix(sample.toArrow().column(0).combine_chunks())
    return IsolationForest.grow(features, config.trees, config.sample_size, config.seed)


def _feature_vector() -> Column:
    return F.array(
        *(F.expr(f"{num} / greatest({denom}, 1)") for num, denom in _RATIO_FEATURES)
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_RATIO_FEATURES))


def _compute_batch_statistics(column: pa.Array) -> list[np.ndarray]:
    texts = TextBatch.of(column)
    words = WordBatch.of(texts, fold_case=False)
    symbols = np.flatnonzero(texts.is_any_of(SYMBOLS))
    symbol_words = np.flatnonzero(
        np.bincount(np.searchsorted(words.ends, symbols, side="right"))
    )
    return [
        words.counts(),
        np.diff(texts.bounds) - texts.count(WHITESPACE + _CONTINUATION_BYTES),
        np.diff(np.searchsorted(symbols, texts.bounds)),
        _count_duplicate_lines(texts, words),
        np.diff(np.searchsorted(_find_repeated_words(words), words.bounds)),
        texts.count(string.ascii_uppercase.encode()),
        texts.count(string.punctuation.encode()),
        np.diff(np.searchsorted(symbol_words, words.bounds)),
    ]


def _count_duplicate_lines(texts: TextBatch, words: WordBatch) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = WordBatch.of(texts, b"\n", fold_case=False)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    keys = np.sort(lines.owners()[has_words] << 32 | lines.ids[has_words])
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def _find_repeated_words(words: WordBatch) -> np.ndarray:
    """Return the indices of words in trigrams that occur more than once in the same text."""
    starts = words.window_starts(3)
    ngram_ids = words.owners()[starts]
    for offset in range(3):
        ngram_ids = dense_ids(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.flatnonzero(is_repeated)
