"""Text quality classifier based on supervised subword embeddings (Joulin et al., 2016).

Each text is represented by the mean embedding of its words, character n-grams and word bigrams,
all hashed into a fixed-size embedding table. A softmax layer over that mean produces the score.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    mix_hashes,
    concat_ranges,
    remainders,
)
from tidemark.llm.blocks import broadcast, split_into_blocks, map_blocks, to_valid_utf8
from tidemark.llm.model_files import read_arrays, write_arrays
from tidemark.llm.texts import TextBatch, WordBatch

# Reserved embedding rows that no n-gram hashes to. The end-of-text row gives every text a feature.
# All repeated-word bigrams share one row, so repetition is learned once rather than per word.
_END_OF_TEXT = 0
_DOUBLED_WORD = 1
_RESERVED_ROWS = 2
# Each word contributes a dozen or more subwords to the mean, so bigrams are upweighted.
_BIGRAM_WEIGHT = 4
# Larger blocks reduce how often the same word is processed again in another block.
_SCORING_BYTES = 4 << 20
# Sized so that the n-grams of one batch of words fit in the CPU cache.
_WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    Training uses a deterministic random sample of untruncated labelled texts, capped at
    ``max_rows`` rows and ``max_bytes`` in total. These limits bound the single training task.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    character_ngrams: tuple[int, ...] = (2, 3, 4)
    steps: int = 12_000
    learning_rate: float = 1.0
    max_rows: int = 4_000
    max_bytes: int = 16 << 20
    seed: int = 0


@dataclass(frozen=True)
class Features:
    """Embedding row indices for a block of texts. Subwords are stored once per distinct word."""

    words: WordBatch
    subwords: np.ndarray
    subword_bounds: np.ndarray
    bigrams: np.ndarray
    bigram_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: Settings) -> Features:
        """Extract hashed n-gram features. Case is preserved because it is a quality signal."""
        words = WordBatch.of(TextBatch.of(texts), fold_case=False)
        word_hashes = words.vocabulary_hashes()
        subwords, subword_bounds = _subword_hashes(
            words, word_hashes, settings.character_ngrams
        )
        bigrams = _bigram_rows(words, word_hashes, settings)
        starts = words.window_starts(2)
        bigrams = bigrams[starts]
        bigram_bounds = np.searchsorted(starts, words.bounds)
        return cls(
            words,
            _table_rows(subwords, settings),
            subword_bounds,
            bigrams,
            bigram_bounds,
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct embedding rows and their normalised weights for each text."""
        subword_counts = np.diff(self.subword_bounds)
        word_lists = np.split(self.words.ids, self.words.bounds[1:-1])
        bigram_lists = np.split(self.bigrams, self.bigram_bounds[1:-1])
        for ids, bigrams in zip(word_lists, bigram_lists, strict=True):
            subwords = self.subwords[
                concat_ranges(self.subword_bounds[ids], subword_counts[ids])
            ]
            weighted_bigrams = bigrams.repeat(_BIGRAM_WEIGHT)
            features = np.concatenate(
                [subwords, weighted_bigrams, [_END_OF_TEXT]], dtype=np.int32
            )
            rows, counts = np.unique(features, return_counts=True)
            yield rows, (counts / len(features)).astype(np.float32)


@dataclass
class Classifier:
    """Binary classifier consisting of an embedding table and a softmax output layer."""

    settings: Settings
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by `save`."""
        arrays = read_arrays(spark, path)
        settings = json.loads(arrays.pop("settings").item())
        settings["character_ngrams"] = tuple(settings["character_ngrams"])
        return cls(Settings(**settings), **arrays)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory for use in later jobs."""
        arrays = {
            "embeddings": self.embeddings,
            "weights": self.weights,
            "bias": self.bias,
        }
        write_arrays(
            spark, path, settings=np.array(json.dumps(asdict(self.settings))), **arrays
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words = WordBatch.of(TextBatch.of(texts), fold_case=False)
        word_hashes = words.vocabulary_hashes()
        margin_sums, feature_counts = self._word_totals(words.vocabulary, word_hashes)
        non_empty = np.flatnonzero(words.counts())
        text_starts = words.bounds[non_empty]
        bigram_margins = self._margins.take(
            _bigram_rows(words, word_hashes, self.settings)
        )
        bigram_margins[text_starts[1:] - 1] = 0
        word_margins = margin_sums.take(words.ids)
        word_margins[:-1] += _BIGRAM_WEIGHT * bigram_margins
        totals = np.full(len(texts), self._margins[_END_OF_TEXT])
        totals[non_empty] += np.add.reduceat(word_margins, text_starts)
        n_features = 1 + _BIGRAM_WEIGHT * np.maximum(words.counts() - 1, 0)
        n_features[non_empty] += np.add.reduceat(
            feature_counts.take(words.ids), text_starts
        )
        logits = np.column_stack([np.zeros(len(texts)), totals / n_features])
        return _softmax(logits + self.bias)[:, 1]

    def _word_totals(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of feature margins and the feature count for each word."""
        sums = self._margins.take(_table_rows(hashes, self.settings))
        feature_counts = np.ones(len(words), np.int64)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            characters, bounds = _padded_characters(words[batch])
            for ngrams, counts in _ngram_hashes(
                characters, bounds, self.settings.character_ngrams
            ):
                margins = self._margins.take(_table_rows(ngrams, self.settings))
                spans = np.column_stack([bounds[:-1], bounds[:-1] + counts]).ravel()
                sums[batch] += np.add.reduceat(np.append(margins, 0), spans)[::2] * (
                    counts > 0
                )
                feature_counts[batch] += counts
        return sums, feature_counts

    @cached_property
    def _margins(self) -> np.ndarray:
        # Mean pooling and the output layer are both linear, so project the embedding table once.
        # A two-class softmax depends only on the margin, the difference between the two logits.
        logits = (self.weights.T @ self.embeddings.T).astype(np.float64)
        return logits[1] - logits[0]


def train(
    docs: DataFrame, labels: DataFrame, settings: Settings | None = None
) -> Classifier:
    """Train a classifier on ``text`` and ``label`` using stochastic gradient descent.

    The inputs are joined on ``doc_id`` and deduplicated. Null ids and labels other than 0 and 1 are
    ignored, and null text is treated as empty. With no training data, every score is 0.5.
    """
    settings = settings or Settings()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, targets = [], []
        for block in split_into_blocks(batches):
            bags += Features.of(block["text"], settings).bags()
            targets += block["label"].to_pylist()
        param_bytes = [[param.tobytes()] for param in _run_sgd(bags, targets, settings)]
        yield pa.record_batch(param_bytes, ["embeddings", "weights", "bias"])

    sample = (
        _sample_training_data(docs, labels, settings)
        .repartition(1)
        .sortWithinPartitions("draw", "label")
    )
    model_rows = sample.mapInArrow(
        fit, "embeddings binary, weights binary, bias binary"
    ).collect()
    if not model_rows:
        return Classifier(settings, *_run_sgd([], [], settings))
    embeddings, weights, bias = (
        np.frombuffer(buffer, np.float32) for buffer in model_rows[0]
    )
    embeddings = embeddings.reshape(settings.buckets, settings.dimensions)
    return Classifier(
        settings, embeddings, weights.reshape(settings.dimensions, 2), bias
    )


def classify(
    docs: DataFrame,
    classifier: Classifier,
    *,
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each full ``text`` from 0 to 1, setting ``predicted`` to 1 if ``score >= threshold``.

    Returns one row per input row. Null text is treated as empty; identical texts get equal scores.
    """
    broadcast_model = broadcast(docs.sparkSession, classifier)

    def predict(texts: pa.Array) -> list[np.ndarray]:
        scores = broadcast_model.value.probabilities(texts)
        return [scores, (scores >= threshold).astype(np.int32)]

    return map_blocks(
        docs,
        [to_valid_utf8()],
        predict,
        "score double, predicted int",
        keep,
        _SCORING_BYTES,
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Sample rows using only their hashes and sizes, then join back to fetch the sampled texts."""
    texts = docs.select("doc_id", F.coalesce(to_valid_utf8(), F.lit("")).alias("text"))
    texts = texts.withColumn("draw", F.xxhash64("doc_id", "text", F.lit(settings.seed)))
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    sizes = texts.select(
        "doc_id", "draw", F.octet_length("text").alias("size")
    ).distinct()
    candidates = (
        sizes.join(valid_labels, "doc_id")
        .orderBy("draw", "label")
        .limit(settings.max_rows)
        .toArrow()
    )
    fits, remaining_bytes = [], settings.max_bytes
    for size in candidates["size"].to_pylist():
        fits.append(size <= remaining_bytes)
        remaining_bytes -= size if fits[-1] else 0
    candidates_df = docs.sparkSession.createDataFrame(
        candidates.append_column("fits", pa.array(fits, "bool"))
    )
    sample = texts.join(
        F.broadcast(candidates_df.filter("fits")), ["doc_id", "draw"]
    ).distinct()
    return sample.select("text", "label", "draw")


def _run_sgd(
    bags: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    settings: Settings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy one example at a time, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    weights = rng.standard_normal((settings.dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    row_dtype = np.dtype((np.void, embeddings[0].nbytes))
    example_indices = rng.permutation(settings.steps) % len(bags) if bags else []
    for step, example_index in enumerate(example_indices):
        rows, feature_weights = bags[example_index]
        vectors = embeddings.take(rows, axis=0)
        mean_embedding = feature_weights @ vectors
        error = _softmax(mean_embedding @ weights + bias)
        error[labels[example_index]] -= 1
        error *= settings.learning_rate * (1 - step / settings.steps)
        vectors -= np.dot(feature_weights[:, None], (weights @ error)[None, :])
        embeddings.view(row_dtype).put(rows, vectors.view(row_dtype))
        weights -= np.outer(mean_embedding, error)
        bias -= error
    return embeddings, weights, bias


def _subword_hashes(
    words: WordBatch, word_hashes: np.ndarray, ngram_sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each distinct word and the character n-grams of its space-padded form."""
    characters, bounds = _padded_characters(words.vocabulary)
    hashes = np.zeros((len(characters), 1 + len(ngram_sizes)), np.uint64)
    mask = np.zeros(hashes.shape, bool)
    hashes[bounds[:-1], 0], mask[bounds[:-1], 0] = word_hashes, True
    for column, (ngrams, counts) in enumerate(
        _ngram_hashes(characters, bounds, ngram_sizes), 1
    ):
        hashes[:, column], mask[concat_ranges(bounds[:-1], counts), column] = (
            ngrams,
            True,
        )
    indices = np.flatnonzero(mask)
    return hashes.ravel()[indices], np.searchsorted(indices, bounds * hashes.shape[1])


def _padded_characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and word offsets."""
    space, separator = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(
        space, words.cast(pa.large_string()), space, separator
    )
    encoded = TextBatch.of(padded).data.tobytes().decode().encode("utf-32-le")
    bounds = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    return np.frombuffer(encoded, np.uint32).astype(np.uint64), bounds


def _ngram_hashes(
    characters: np.ndarray, bounds: np.ndarray, ngram_sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the hash at every position and each word's count of complete n-grams."""
    hashes = np.ones(len(characters), np.uint64)
    for size in range(1, max(ngram_sizes, default=0) + 1):
        hashes = hashes * ODD_MULTIPLIER
        last_characters = characters[size - 1 :]
        hashes[: len(last_characters)] += last_characters
        if size in ngram_sizes:
            yield hashes, np.maximum(np.diff(bounds) - size + 1, 0)


def _bigram_rows(
    words: WordBatch, word_hashes: np.ndarray, settings: Settings
) -> np.ndarray:
    """Return the embedding row of each word bigram, including those that cross text boundaries."""
    hashes = word_hashes.take(words.ids)
    rows = _table_rows(hashes[:-1] * ODD_MULTIPLIER + hashes[1:], settings)
    rows[hashes[:-1] == hashes[1:]] = _DOUBLED_WORD
    return rows


def _table_rows(hashes: np.ndarray, settings: Settings) -> np.ndarray:
    rows = remainders(mix_hashes(hashes), settings.buckets - _RESERVED_ROWS).view(
        np.int64
    )
    rows += _RESERVED_ROWS
    return rows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
