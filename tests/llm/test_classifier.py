from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    row_multiset,
    create_df,
    long_text,
    edge_case_rows,
    random_text,
    string_array,
)
from tidemark.llm.classifier import (
    Features,
    Settings,
    _sample_training_data,
    classify,
    train,
)

SMALL_SETTINGS = Settings(buckets=1 << 14, steps=4_000)
LABELS_SCHEMA = "doc_id long, label int"


def example(seed: int) -> tuple[str, int]:
    """Return synthetic text and its label: 1 if clean, 0 if corrupted in one of three ways."""
    words = random_text(seed, 40 + seed % 50).split()
    corrupted_texts = [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return (corrupted_texts[seed % 7], 0) if seed % 7 < 3 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, example(n)[0]) for n in range(300)] + edge_case_rows()
    labels = [(n, example(n)[1]) for n in range(300)] + [
        (None, 0),
        (901, None),
        (903, 7),
        (-1, 1),
    ]
    return train(
        create_df(spark, docs),
        create_df(spark, labels * 2, LABELS_SCHEMA),
        SMALL_SETTINGS,
    )


def test_classifies_held_out_texts_correctly(spark, model):
    held_out_ids = range(1_000, 1_200)
    predictions_df = classify(
        create_df(spark, [(n, example(n)[0]) for n in held_out_ids]), model
    )
    assert row_multiset(predictions_df, "doc_id", "predicted") == Counter(
        (n, example(n)[1]) for n in held_out_ids
    )


def test_score_is_softmax_of_mean_embedding_logits(model):
    texts = string_array([None, "a", "a a", *(example(n)[0] for n in range(9))])
    bags = Features.of(texts, SMALL_SETTINGS).bags()
    mean_embeddings = np.array(
        [weights @ model.embeddings[indices] for indices, weights in bags]
    )
    exp_logits = np.exp(mean_embeddings @ model.weights + model.bias)
    assert model.probabilities(texts) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-4
    )


def test_subword_features_include_word_and_character_ngrams():
    features = Features.of(string_array(["né"]), Settings(character_ngrams=(2, 3)))
    assert len(features.subwords) == 1 + len([" n", "né", "é "]) + len([" né", "né "])


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = [*edge_case_rows(), (1, long_text())]
    predictions_df = classify(
        create_df(spark, rows), model, keep=["doc_id", "text", "score"]
    )
    assert predictions_df.columns == ["doc_id", "text", "score", "predicted"]
    scored_rows = predictions_df.collect()
    assert Counter(row[:2] for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert row.score == pytest.approx(
            model.probabilities(string_array([row.text or ""]))[0]
        )


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = create_df(spark, [(n, "x" * (100 if n else 5_000)) for n in range(50)])
    labels_df = create_df(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    assert _sample_training_data(docs_df, labels_df, Settings(max_rows=7)).count() == 7
    assert (
        _sample_training_data(docs_df, labels_df, Settings(max_bytes=1_000)).count()
        == 10
    )


def test_model_trained_without_labels_scores_one_half(spark):
    empty_model = train(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA), SMALL_SETTINGS
    )
    assert empty_model.probabilities(string_array(["a b", None])).tolist() == [0.5, 0.5]
    assert classify(create_df(spark, []), empty_model).count() == 0
