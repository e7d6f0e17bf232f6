from collections import Counter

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
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.fm_index import FMIndex, WaveletTree, suffix_array

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"
SEQUENCE_STRATEGY = st.lists(st.integers(1, 3), min_size=1, max_size=150)


@settings(deadline=None, derandomize=True)
@given(SEQUENCE_STRATEGY, st.integers(1, 4))
def test_fm_index_locates_all_occurrences(symbols, repeats):
    symbols = symbols * repeats
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FMIndex(np.array(symbols), sample_step=5)
    pattern = symbols[-3:]
    [first], [count] = index.search(np.array([pattern]))
    expected_positions = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected_positions


@settings(deadline=None, derandomize=True)
@given(SEQUENCE_STRATEGY)
def test_wavelet_tree_rank_counts_occurrences_in_prefix(symbols):
    positions = np.arange(len(symbols) + 1)
    ranks = WaveletTree(np.array(symbols)).rank(
        np.full(len(positions), symbols[0]), positions
    )
    assert ranks.tolist() == [symbols[:end].count(symbols[0]) for end in positions]


def brute_force(text, items):
    ids_by_ngram = {}
    for item_id, item_text in items:
        item_words = split_words(item_text, WORD_PATTERN)
        for start in range(max(len(item_words) - 9, 1) if item_words else 0):
            ids_by_ngram.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for width in {len(ngram) for ngram in ids_by_ngram}:
        for start in range(len(words) - width + 1):
            if item_ids := ids_by_ngram.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids - {None}
    return len(words), len(hit_positions), ",".join(sorted(map(str, matched_ids)))


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 300, "benchmark_bytes": 400}])
def test_hits_match_brute_force_regardless_of_sharding(spark, options):
    passage_words = random_text(1, 25).split()
    other_text = random_text(2, 12)
    items = [
        (10, " ".join(passage_words)),
        (9, " ".join(passage_words[10:])),
        (2, other_text),
        (2, other_text),
    ]
    items += [(3, "Short Item"), (4, None), (5, "?!"), (None, "ONE"), (6, "漢字 🙂")]
    rows = [
        *edge_case_rows(),
        (1, "Before, " + "; ".join(passage_words).replace("a", "A") + " after"),
        (2, " ".join(passage_words[:9])),
        (3, " ".join(passage_words[9:18])),
        (4, f"{other_text} {other_text} short-item"),
        (5, long_text() + " " + other_text),
    ]
    result_df = find_contamination(
        create_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA), **options
    )
    assert row_multiset(
        result_df, "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"
    ) == Counter((doc_id, *brute_force(text, items)) for doc_id, text in rows)


def test_overlapping_and_adjacent_hits_are_removed_as_one_span(spark):
    docs_df = create_df(spark, [(1, "é a b, c d e. x a b"), (2, "a b")])
    items_df = create_df(spark, [(1, "a b c"), (2, "d e")], ITEMS_SCHEMA)
    result_df = find_contamination(docs_df.coalesce(1), items_df, window=2)
    assert row_multiset(result_df, "CAST(spans AS string)", "clean_text") == Counter(
        [("[{3, 13}, {17, 20}]", "é . x "), ("[{0, 3}]", "")]
    )


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        create_df(spark, [(1, "a b"), (2, None)]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert row_multiset(result_df, "n_words", "n_hit", "clean_text") == {
        (2, 0, "a b"): 1,
        (0, 0, ""): 1,
    }
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
