"""Score texts with a hidden Markov language model trained on the corpus itself.

Hidden states emit *symbols*. Each frequent word has its own symbol; all other words are bucketed by
suffix hash. Within a bucket, a word's probability is estimated from its training count.
This keeps the model small enough to broadcast, while the full vocabulary stays distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files.scratch import materialize
from tidemark.llm.arrays import binary_array, mix_hashes
from tidemark.llm.blocks import broadcast, reduce_blocks
from tidemark.llm.hmm import HiddenMarkovModel, split_counts
from tidemark.llm.model_files import read_arrays, write_arrays
from tidemark.llm.texts import TextBatch
from tidemark.llm.token_shards import TokenizedCorpus, TokenBatch

# Additive smoothing, applied to every known word and to the single out-of-vocabulary token.
SMOOTHING = 0.5
_UNKNOWN_SYMBOL = 0
_SUFFIX_CLASSES = 1023
_SUFFIX_BYTES = 3
# Interpolate each state's emissions with the unigram distribution to avoid zero probabilities.
_UNIGRAM_WEIGHT = 0.01
_AGGREGATION_TASKS = 8


@dataclass(frozen=True)
class Settings:
    """Training settings: the number of hidden states, words with their own symbol, and iterations."""

    states: int = 8
    frequent_words: int = 4096
    iterations: int = 4
    seed: int = 0


@dataclass(frozen=True)
class Alphabet:
    """Maps words to symbols."""

    frequent_words: pa.Array

    def __len__(self) -> int:
        return 1 + _SUFFIX_CLASSES + len(self.frequent_words)

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return the symbol ID of each word, assuming it is in the vocabulary."""
        batch = TextBatch.of(words)
        padded = np.append(batch.data, np.uint8(0))
        suffixes = np.zeros(len(words), np.uint64)
        for offset in range(1, _SUFFIX_BYTES + 1):
            positions = batch.bounds[1:] - offset
            suffix_bytes = padded[
                np.where(positions < batch.bounds[:-1], -1, positions)
            ]
            suffixes = suffixes << np.uint64(8) | suffix_bytes
        buckets = 1 + (mix_hashes(suffixes) % np.uint64(_SUFFIX_CLASSES)).astype(
            np.int64
        )
        ranks = (
            pc.index_in(words.cast(pa.binary()), self.frequent_words)
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(ranks < 0, buckets, 1 + _SUFFIX_CLASSES + ranks)


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM over symbols, with its ``vocabulary`` table of ``word`` and ``count``.

    ``masses`` holds the total smoothed word count per symbol. The empty word marks end of text.
    """

    vocabulary: DataFrame
    n_tokens: int
    alphabet: Alphabet
    masses: np.ndarray
    chain: HiddenMarkovModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by `save`."""
        arrays = read_arrays(spark, f"{folder}/tables")
        words = binary_array(arrays["word_bounds"], arrays["word_bytes"]).cast(
            pa.binary()
        )
        hmm = HiddenMarkovModel(
            arrays["initial"], arrays["transitions"], arrays["emissions"]
        )
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            vocabulary,
            arrays["n_tokens"].item(),
            Alphabet(words),
            arrays["masses"],
            hmm,
        )

    def save(self, folder: str) -> None:
        """Save the model to a new folder. An unsaved vocabulary is lost when the application exits."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        words = TextBatch.of(self.alphabet.frequent_words)
        write_arrays(
            self.vocabulary.sparkSession,
            f"{folder}/tables",
            n_tokens=np.array(self.n_tokens),
            word_bytes=words.data,
            word_bounds=words.bounds,
            masses=self.masses,
            **asdict(self.chain),
        )


def train(docs: DataFrame, settings: Settings | None = None) -> LanguageModel:
    """Train on every full ``text``. Each Baum-Welch iteration sums counts across all partitions.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Null texts are treated as empty, and rows are not deduplicated.
    """
    settings = settings or Settings()
    corpus = TokenizedCorpus.write(docs)
    vocabulary = materialize(corpus.word_counts(), "words")
    top_words = vocabulary.orderBy(F.desc("count"), "word").limit(
        settings.frequent_words
    )
    alphabet = Alphabet(top_words.toArrow()["word"].combine_chunks().cast(pa.binary()))
    counts, n_words = _symbol_totals(vocabulary, alphabet)
    n_words[_UNKNOWN_SYMBOL] = 1
    masses = counts + SMOOTHING * n_words
    symbol_dtype = np.min_scalar_type(len(alphabet))

    def encode_tokens(tokens: TokenBatch) -> list[pa.Array]:
        symbols = alphabet.symbols(tokens.words).astype(symbol_dtype).take(tokens.ids)
        return [binary_array(tokens.bounds * symbols.itemsize, symbols.view(np.uint8))]

    sequences = materialize(corpus.visit(encode_tokens, "symbols binary"), "symbols")
    hmm = _initialize_hmm(masses / masses.sum(), settings)
    for _ in range(settings.iterations):
        expected_counts = _expected_counts(sequences, symbol_dtype, hmm)
        hmm = _reestimate(expected_counts, SMOOTHING * n_words, masses / masses.sum())
    return LanguageModel(vocabulary, int(counts.sum()), alphabet, masses, hmm)


def score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int | None = None,
) -> DataFrame:
    """Score each ``doc_id`` and ``text`` row, including duplicates.

    Returns ``n_tokens``; ``n_known``, the number of tokens seen in training; ``base_score``, the
    log10 probability under the smoothed unigram model; and ``score``, the same under the HMM.
    A null text consists of only the end-of-text token. A model trained on an empty corpus has only
    the out-of-vocabulary token, so both scores are 0.
    """
    corpus = TokenizedCorpus.write(docs, keep, shard_bytes)
    broadcast_model = broadcast(
        docs.sparkSession, (model.alphabet, model.masses, model.chain)
    )

    def score_batch(tokens: TokenBatch, counts: np.ndarray) -> list[np.ndarray]:
        alphabet, masses, hmm = broadcast_model.value
        symbols = np.where(counts > 0, alphabet.symbols(tokens.words), _UNKNOWN_SYMBOL)
        sequences = symbols.astype(np.min_scalar_type(len(alphabet))).take(tokens.ids)
        log_counts = np.log10(counts + SMOOTHING)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values.take(tokens.ids), tokens.bounds[:-1])

        conditional_log_probs = sum_per_text(log_counts - np.log10(masses)[symbols])
        return [
            np.diff(tokens.bounds),
            sum_per_text(counts > 0),
            sum_per_text(log_counts - math.log10(masses.sum())),
            hmm.log10_likelihoods(sequences, tokens.bounds) + conditional_log_probs,
        ]

    ddl = "n_tokens long, n_known long, base_score double, score double"
    return corpus.annotate(score_batch, ddl, model.vocabulary)


def _symbol_totals(vocabulary: DataFrame, alphabet: Alphabet) -> np.ndarray:
    """Return the token count and distinct word count for each symbol."""

    def encode_words(words: pa.Array, counts: pa.Array) -> list:
        return [alphabet.symbols(words), counts]

    encoded = reduce_blocks(vocabulary, encode_words, "symbol long, count long")
    totals = np.zeros((2, len(alphabet)), np.int64)
    for symbol, *sums in (
        encoded.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[:, symbol] = sums
    return totals


def _initialize_hmm(unigram: np.ndarray, settings: Settings) -> HiddenMarkovModel:
    """Initialize an HMM with emissions randomly perturbed from the unigram distribution.

    High self-transition probabilities help the states differentiate faster.
    """
    rng = np.random.default_rng(settings.seed)
    n_states = settings.states
    emissions = unigram * rng.lognormal(sigma=0.5, size=(n_states, len(unigram)))
    transitions = 0.99 * np.eye(n_states) + 0.01 / n_states
    return HiddenMarkovModel(
        _normalize(np.ones(n_states)), transitions, _normalize(emissions)
    )


def _expected_counts(
    sequences: DataFrame, symbol_dtype: np.dtype, hmm: HiddenMarkovModel
) -> np.ndarray:
    """Run the E-step: compute expected counts per partition, then sum them in a few streaming tasks."""
    n_states, n_symbols = hmm.emissions.shape
    shape = (n_states, 1 + n_states + n_symbols)
    broadcast_hmm = broadcast(sequences.sparkSession, hmm.astype(np.float32))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            packed = TextBatch.of(batch.column(0))
            symbols = np.frombuffer(packed.data, symbol_dtype)
            total += broadcast_hmm.value.expected_counts(
                symbols, packed.bounds // symbols.itemsize
            )
        yield pa.record_batch({"counts": [total.tobytes()]})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += (
                np.frombuffer(TextBatch.of(batch.column(0)).data)
                .reshape(-1, *shape)
                .sum(axis=0)
            )
        yield pa.record_batch({"counts": [total.tobytes()]})

    partials = sequences.mapInArrow(
        compute_partial_counts, "counts binary"
    ).repartition(_AGGREGATION_TASKS)
    sums = partials.mapInArrow(merge_counts, "counts binary").collect()
    return sum(
        (np.frombuffer(row.counts).reshape(shape) for row in sums), np.zeros(shape)
    )


def _reestimate(
    counts: np.ndarray, pseudo_counts: np.ndarray, unigram: np.ndarray
) -> HiddenMarkovModel:
    """Run the M-step: re-estimate the HMM parameters from expected counts.

    Pseudo-counts are weighted by state occupancy, so a single-state HMM equals the unigram model.
    """
    starts, transitions, emissions = split_counts(counts)
    smoothed = emissions + np.outer(
        _normalize(emissions.sum(axis=1) + SMOOTHING), pseudo_counts
    )
    return HiddenMarkovModel(
        _normalize(starts + SMOOTHING),
        _normalize(transitions + SMOOTHING),
        (1 - _UNIGRAM_WEIGHT) * _normalize(smoothed) + _UNIGRAM_WEIGHT * unigram,
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
