import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    row_multiset,
    create_df,
    long_text,
    edge_case_rows,
    random_text,
    split_words,
)
from tidemark.llm import hmm
from tidemark.llm.arrays import lengths_to_offsets
from tidemark.llm.frequencies import HashBuckets
from tidemark.llm.language_model import Settings, score, train
from tidemark.llm.token_shards import TokenizedCorpus


def random_hmm(n_states=2, n_symbols=3):
    rng = np.random.default_rng(0)
    return hmm.HiddenMarkovModel(
        rng.dirichlet(np.ones(n_states)),
        rng.dirichlet(np.ones(n_states), n_states),
        rng.dirichlet(np.ones(n_symbols), n_states),
    )


@pytest.mark.parametrize("piece_length", [1, 2, 3, 100])
def test_likelihoods_and_expected_counts_match_path_enumeration(
    monkeypatch, piece_length
):
    monkeypatch.setattr(hmm, "PIECE_LENGTH", piece_length)
    model = random_hmm()
    sequences = [[0], [2, 1, 1, 0, 2, 2, 0], [1, 2], [0, 0, 1, 2]]
    log_likelihoods, counts = [], np.zeros((2, 6))
    for symbols in sequences:
        sequence_counts = np.zeros_like(counts)
        starts, transitions, emissions = hmm.split_counts(sequence_counts)
        for path in map(list, itertools.product(range(2), repeat=len(symbols))):
            weight = model.initial[path[0]] * model.emissions[path, symbols].prod()
            weight *= model.transitions[path[:-1], path[1:]].prod()
            starts[path[0]] += weight
            np.add.at(transitions, (path[:-1], path[1:]), weight)
            np.add.at(emissions, (path, symbols), weight)
        log_likelihoods.append(math.log10(starts.sum()))
        counts += sequence_counts / starts.sum()
    packed = np.concatenate(sequences), lengths_to_offsets(
        [len(symbols) for symbols in sequences]
    )
    assert model.log10_likelihoods(*packed) == pytest.approx(log_likelihoods)
    assert model.expected_counts(*packed) == pytest.approx(counts)


def test_long_sequence_likelihood_has_no_underflow_or_chunking_error():
    model = random_hmm(4)
    symbols = np.random.default_rng(1).integers(3, size=5_000)
    state_probs, expected = model.initial, 0
    for symbol in symbols:
        joint_probs = state_probs * model.emissions[:, symbol]
        state_probs = joint_probs / joint_probs.sum() @ model.transitions
        expected += math.log10(joint_probs.sum())
    assert model.log10_likelihoods(
        symbols, lengths_to_offsets([5_000])
    ) == pytest.approx([expected], 1e-12)


def test_single_state_model_counts_all_words_and_matches_unigram_model(spark):
    train_rows = [*edge_case_rows(), *((n, random_text(n, 30)) for n in range(20))]
    rows = [*train_rows, (50, long_text()), (51, "never seen ONE")]
    model = train(
        create_df(spark, train_rows),
        Settings(states=1, frequent_words=10, iterations=1),
    )
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert model.n_tokens == counts.total()

    scored_rows = score(
        create_df(spark, rows), model, keep=["doc_id", "text", "score"]
    ).collect()
    assert Counter(row[:2] for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        token_counts = [counts[token] for token in [*split_words(row.text), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(count > 0 for count in token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_hmm_learns_languages_and_outperforms_unigram_on_held_out_texts(spark):
    def make_text(seed):
        return " ".join(
            word + "x" * (seed % 2) for word in random_text(seed, 80).split()
        )

    model = train(
        create_df(spark, [(n, make_text(n)) for n in range(40, 1_000)]),
        Settings(states=4),
    )
    scored_df = score(
        create_df(spark, [(n, make_text(n)) for n in range(40)]),
        model,
        shard_bytes=5_000,
    )
    # Identifying which of two languages a text uses adds log10(2), about 0.3, per word to its score.
    assert scored_df.filter("score < base_score + 0.2 * n_tokens").isEmpty()


def test_handles_empty_inputs(spark):
    model = train(create_df(spark, []), Settings(iterations=1))
    scored_df = score(create_df(spark, [(1, "a b")]), model)
    assert row_multiset(
        scored_df, "n_tokens", "n_known", "base_score", "round(score, 9)"
    ) == {(3, 0, 0, 0): 1}
    assert score(create_df(spark, []), model).count() == 0


def test_word_counts_and_lookups_are_batched(spark):
    rows = [
        (n, " ".join(f"w{k}" for k in range(n * 100, n * 100 + 300))) for n in range(6)
    ]
    counts = Counter(word.encode() for _, text in rows for word in [*text.split(), ""])
    corpus = TokenizedCorpus.write(create_df(spark, rows), shard_bytes=1_500)
    vocabulary_df = corpus.word_counts()
    assert sorted(vocabulary_df.collect()) == sorted(counts.items())
    assert corpus._look_up(vocabulary_df, HashBuckets(3)).count() == 3 * len(rows)


def test_float32_expected_counts_are_stable_for_low_probability_sequences():
    near_identity = np.array([[1 - 1e-7, 1e-7], [1e-7, 1 - 1e-7]])
    model = hmm.HiddenMarkovModel(np.array([0.5, 0.5]), near_identity, near_identity)
    packed = np.arange(3_000) % 2, lengths_to_offsets([2_500, 500])
    float32_counts = model.astype(np.float32).expected_counts(*packed)
    assert float32_counts == pytest.approx(model.expected_counts(*packed), rel=1e-3)
    assert hmm.split_counts(float32_counts)[2].sum(axis=0) == pytest.approx(
        [1_500, 1_500], rel=1e-4
    )
