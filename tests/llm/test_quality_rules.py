from collections import Counter

import numpy as np

from tests.llm.corpus import (
    row_multiset,
    create_df,
    long_text,
    edge_case_rows,
    random_text,
    split_words,
)
from tidemark.llm.isolation_forest import IsolationForest
from tidemark.llm.quality_rules import (
    STATISTICS,
    QualityRulesConfig,
    apply_rules,
    calibrate_threshold,
    compute_text_statistics,
)

LABELS_SCHEMA = "doc_id long, label int"


def brute_force(text):
    words = split_words(text, fold=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark):
    texts = [
        "a a a a",
        "a b c A b c",
        "x\n \nx\n \nx \nx\r\nx",
        "<a>|#é",
        "a b",
        "c a b c",
        long_text(),
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    actual = row_multiset(
        compute_text_statistics(create_df(spark, rows)), "doc_id", *STATISTICS[:5]
    )
    assert actual == Counter((doc_id, *brute_force(text)) for doc_id, text in rows)


def test_isolation_forest_scores_outlier_above_inlier():
    points = np.random.default_rng(0).normal(size=(500, 2))
    inlier_score, outlier_score = IsolationForest.grow(points, 50, 128, 0).scores(
        np.array([[0, 0], [6, -6]])
    )
    assert inlier_score < 0.5 < 0.65 < outlier_score


def test_isolation_forest_scores_identical_points_at_one_half():
    assert np.allclose(
        IsolationForest.grow(np.ones((9, 2)), 5, 8, 0).scores(np.ones((1, 2))), 0.5
    )


def test_calibrated_threshold_is_midpoint_between_classes(spark):
    scored_df = spark.createDataFrame(
        [(1, 0.25), (2, 0.75), (3, 0.3)], "doc_id long, anomaly_score double"
    )
    labels_df = create_df(
        spark, [(1, 1), (2, 0), (2, 0), (3, None), (None, 0)], LABELS_SCHEMA
    )
    assert abs(calibrate_threshold(scored_df, labels_df, 0.9) - 0.5) < 0.01
    assert calibrate_threshold(scored_df, labels_df.filter("label = 1"), 0.9) == 0.9


def test_rules_filter_unlabelled_documents_by_quality(spark):
    def generate_text(doc_id):
        # Deliberately corrupt every 20th document.
        return random_text(doc_id, 80).replace(" ", "$$$ " if doc_id % 20 == 0 else " ")

    boundary_rows = [
        (1_000, random_text(1, 49)),
        (1_001, random_text(1, 50)),
        (1_002, random_text(1, 30) + " " + random_text(1, 30)),
    ]
    rows = [
        *((n, generate_text(n)) for n in range(400)),
        *boundary_rows,
        *edge_case_rows(),
    ]
    labels_df = create_df(
        spark, [(n, int(n % 20 > 0)) for n in range(200)], LABELS_SCHEMA
    )
    result_rows = apply_rules(create_df(spark, rows), labels_df).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    by_id = {row.doc_id: row for row in result_rows}
    assert [n for n in range(200, 400) if not by_id[n].kept] == list(
        range(200, 400, 20)
    )
    assert [by_id[n].base_failed for n in (-1, -2, 1_000, 1_001, 1_002)] == [
        1,
        1,
        1,
        0,
        1,
    ]
    assert not any(row.kept and row.base_failed for row in result_rows)


def test_rules_handle_empty_documents_and_labels(spark):
    empty_labels_df = create_df(spark, [], LABELS_SCHEMA)
    assert apply_rules(create_df(spark, []), empty_labels_df).count() == 0
    result_df = apply_rules(
        create_df(spark, [(1, random_text(1, 60)), (2, None)]), empty_labels_df
    )
    threshold = QualityRulesConfig().default_threshold
    assert row_multiset(result_df, "doc_id", "kept", "threshold") == {
        (1, True, threshold): 1,
        (2, False, threshold): 1,
    }
