import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    row_multiset,
    create_df,
    long_text,
    edge_case_rows,
    random_text,
    split_words,
)
from tidemark.llm import jaccard_join
from tidemark.llm.components import connected_components
from tidemark.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tidemark.llm.shingles import overlap_upper_bound, has_min_overlap


def brute_force(rows, similarity):
    shingle_sets, width = [], similarity.width
    for _, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= similarity.threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    expected = Counter()
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        member_ids = [
            row[0]
            for row, row_group in zip(rows, groups, strict=True)
            if row_group == group
        ]
        expected[
            doc_id,
            len(shingles),
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        ] += 1
    return expected


def collect_duplicate_groups(spark, rows, similarity, **options):
    groups_df = near_duplicate_groups(create_df(spark, rows), similarity, **options)
    return row_multiset(
        groups_df, "doc_id", "n_shingles", "component_id", "component_size"
    )


def test_grouping_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(140)]
    rows = [
        *edge_case_rows(),
        (1, long_text()),
        (2, long_text()[5_000:]),
        (3, "ONE"),
        (4, "one two"),
    ]
    rows += [(10 + n, " ".join(words[5 * n : 5 * n + 60])) for n in range(6)]
    # Nested sets of 10, 8 and 6 shingles: 8/10 meets the Jaccard threshold, 6/8 does not.
    rows += [(20 + n, " ".join(words[100 : 114 - 2 * n])) for n in range(3)]
    assert collect_duplicate_groups(spark, rows, Similarity()) == brute_force(
        rows, Similarity()
    )


def test_dense_corpus_in_many_shards_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_PIECE", 5)
    rng = random.Random(5)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnop", rng.randint(3, 7))))
        for n in range(150)
    ]
    similarity = Similarity(width=1, threshold=Fraction(2, 3))
    assert collect_duplicate_groups(
        spark, rows, similarity, shard_bytes=2_000
    ) == brute_force(rows, similarity)


def test_large_group_comparisons_are_bounded_and_unique(spark, monkeypatch):
    pair_counts = Counter()
    original_verify = jaccard_join._verify

    def spy_verify(pairs_df, *args):
        pair_counts.update(row_multiset(pairs_df, "a", "b"))
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    words = random_text(3, 200).split()
    near_duplicates = [
        (n, " ".join([*words[: n % 200], f"own{n}", *words[n % 200 :]]))
        for n in range(400)
    ]
    rows = [
        *near_duplicates,
        *[(500 + n, "the same") for n in range(300)],
        (None, None),
        (7, None),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, [*rows, near_duplicates[0]])
    )
    assert deduplicated_df.columns == create_df(spark, []).columns
    assert row_multiset(deduplicated_df, "doc_id", "shard") == Counter(
        (n, "unrelated") for n in (0, 500, None, 7, 7)
    )
    assert max(pair_counts.values()) == 1 and len(pair_counts) < 10 * len(
        near_duplicates
    )


def test_skips_candidate_generation_for_templated_texts_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_candidates", pytest.fail)
    rows = [
        (n, random_text(0, 89) + "".join(f" own{n}.{k}" for k in range(15)))
        for n in range(50)
    ]
    assert collect_duplicate_groups(spark, rows, Similarity()) == brute_force(
        rows, Similarity()
    )


def test_similar_pairs_links_distinct_texts_and_their_exact_duplicates(spark):
    texts = [
        "a b c d",
        "a b c e",
        "a b c f",
        "a b g h",
        "a b c d",
        "a b c d",
        None,
        None,
    ]
    docs_df = create_df(spark, [*enumerate(texts), (None, "b g h")])
    pairs_df = jaccard_join.similar_pairs(
        docs_df, Similarity(width=1, threshold=Fraction(3, 5))
    )
    assert row_multiset(pairs_df) == Counter(
        [(0, 1), (0, 2), (1, 2), (0, 4), (0, 5), (3, None)]
    )


def test_empty_input_produces_no_groups(spark):
    assert not collect_duplicate_groups(spark, [], Similarity())


def test_similarity_rejects_float_threshold():
    with pytest.raises(ValueError, match="Fraction"):
        Similarity(threshold=0.8)


@settings(derandomize=True)
@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)), st.integers(0, 30))
def test_suffix_filter_has_no_false_negatives(left, right, token):
    left, right = left | {token}, right | {token}
    overlap = len(left & right)
    arrays = [np.array(sorted(side)) for side in (left, right)]
    assert overlap_upper_bound(*arrays, 3) >= overlap
    assert has_min_overlap(*arrays, token, overlap)
    assert not has_min_overlap(*arrays, token, overlap + 1)


def test_connected_components_of_path_and_star_graphs_without_broadcast(
    spark, as_if_huge
):
    path = random.Random(1).sample(range(100, 112), 12)
    edges = [*itertools.pairwise(path), *((60, leaf) for leaf in range(60)), (200, 200)]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert row_multiset(roots.rows) == Counter(
        [*((n, 0) for n in range(1, 61)), *((n, 100) for n in range(101, 112))]
    )
