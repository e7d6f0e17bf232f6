import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    row_multiset,
    create_df,
    edge_case_rows,
    random_text,
    string_array,
)
from tidemark.llm import substring_dedup
from tidemark.llm.anchors import AnchoredTexts, MatchWindow
from tidemark.llm.arrays import lengths_to_offsets
from tidemark.llm.frequencies import HashBuckets
from tidemark.llm.shards import Shard, ShardedCorpus
from tidemark.llm.substring_dedup import remove_duplicate_substrings
from tidemark.llm.suffix_sort import sort_suffixes
from tidemark.llm.texts import TextBatch

GROUPS_STRATEGY = st.lists(
    st.lists(st.text("ab", min_size=6, max_size=6), min_size=1, max_size=20), min_size=1
)


@settings(deadline=None, derandomize=True)
@given(GROUPS_STRATEGY, st.sampled_from([(), (0, 1)]))
def test_suffix_sort_handles_hash_collisions(groups, bases):
    # Hash bases 0 and 1 force collisions between strings with the same last character
    # and between anagrams, respectively.
    texts = [text for group in groups for text in group]
    matrix = np.frombuffer("".join(texts).encode(), np.uint8).reshape(-1, 6)
    result = sort_suffixes(
        matrix, lengths_to_offsets([len(group) for group in groups]), bases
    )
    sorted_groups = [sorted(group) for group in groups]
    assert [texts[row] for row in result.order] == [
        text for group in sorted_groups for text in group
    ]
    assert result.common.tolist() == [
        len(os.path.commonprefix(group[i - 1 : i + 1])) if i else -1
        for group in sorted_groups
        for i in range(len(group))
    ]


def brute_force(rows, length):
    texts = [(math.inf if i is None else i, (text or "").encode()) for i, text in rows]
    min_rank_by_substring = {}
    for rank, text in sorted(texts):
        for start in range(len(text) - length + 1):
            min_rank_by_substring.setdefault(text[start : start + length], rank)
    expected = Counter()
    for (doc_id, _), (rank, text) in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_rank_by_substring[text[start : start + length]] < rank:
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        expected[
            doc_id,
            len(text),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            kept_bytes,
        ] += 1
    return expected


def collect_removal_stats(spark, rows, **options):
    deduped_df = remove_duplicate_substrings(create_df(spark, rows), **options)
    return row_multiset(
        deduped_df, "doc_id", "n_bytes", "n_removed", "size(spans)", "kept_bytes"
    )


def test_dedup_handles_edge_cases_and_length_boundaries(spark):
    unique_chars = "".join(chr(40 + n) for n in range(80))
    long_text = random_text(1, 120_000)
    rows = [
        *edge_case_rows(),
        (1, unique_chars),
        (2, unique_chars[:49]),
        (3, unique_chars[30:]),
        (4, f"é{unique_chars[5:56]}é"),
    ]
    rows += [
        (5, "x" * 25),
        (6, "x" * 25),
        (7, "x" * 300),
        (8, "y" + "x" * 60),
        (9, random_text(2, 20) * 3),
    ]
    rows += [
        (11, long_text),
        (10, long_text[200_000:300_000]),
        (12, long_text[::-1][:99] + long_text[-70:]),
    ]
    assert collect_removal_stats(spark, rows) == brute_force(rows, 50)


@pytest.mark.parametrize(
    ("length", "hot_documents"), [(1, 100), (9, 100), (9, 4), (17, 2), (50, 1)]
)
def test_sharded_dedup_of_repetitive_corpus_matches_brute_force(
    spark, length, hot_documents
):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("abé\0", k=rng.randint(1, length))) for _ in range(6)
    ]
    rows = [
        (rng.randrange(60), "".join(rng.choices(fragments, k=rng.randrange(9))))
        for _ in range(70)
    ]
    actual = collect_removal_stats(
        spark, rows, length=length, hot_documents=hot_documents, shard_bytes=2_500
    )
    assert actual == brute_force(rows, length)


def test_dedup_handles_empty_input(spark):
    assert not collect_removal_stats(spark, [])


def test_visiting_shards_does_not_shuffle_corpus(spark):
    corpus = ShardedCorpus.write(
        create_df(spark, [(n, "x" * 68) for n in range(20)]), shard_bytes=500
    )
    sizes_df = corpus.visit(lambda shard: [[len(shard.texts)]], "n long")
    assert (
        sum(row.n for row in sizes_df.collect()) == 20
        and sizes_df.filter("n > 5").isEmpty()
    )
    plan = (
        sizes_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert "Bucketed: true" in plan and plan.count("Exchange") <= 1
    assert not spark.catalog.listTables(pattern="tidemark_shards*")


@pytest.mark.parametrize("bases", [(), (0, 1)])
@pytest.mark.parametrize("depth", [9, 26, 50, 64])
def test_suffix_sort_handles_hash_collisions_in_long_suffixes(depth, bases):
    rng = random.Random(depth)
    texts = [
        "".join(rng.choices(["aaaabbbb", "bbbbaaaa"], k=8))[:depth] for _ in range(300)
    ]
    matrix = np.frombuffer("".join(texts).encode(), np.uint8).reshape(-1, depth)
    result = sort_suffixes(matrix, lengths_to_offsets([300]), bases)
    sorted_texts = sorted(texts)
    assert result.order.tolist() == sorted(range(300), key=texts.__getitem__)
    lcp_lengths = [
        len(os.path.commonprefix(sorted_texts[i : i + 2])) for i in range(299)
    ]
    assert result.common.tolist() == [-1, *lcp_lengths]


@pytest.mark.parametrize("hot_documents", [5, 1_000])
def test_shard_emits_repeated_passage_once(monkeypatch, hot_documents):
    monkeypatch.setattr(substring_dedup, "_SUFFIXES_AT_ONCE", 100)
    window, buckets = MatchWindow(50), HashBuckets(4)

    def measure_payload_bytes(n_docs):
        texts = string_array([random_text(1, 100)] * n_docs)
        anchor_hashes = [
            hashes
            for _, _, hashes in AnchoredTexts(TextBatch.of(texts), window).strides()
        ]
        slots = np.unique(buckets.slots(np.concatenate(anchor_hashes)))
        doc_frequencies = np.full(len(slots), n_docs)
        side_input = pa.table(
            {"slots": [slots.tobytes()], "counts": [doc_frequencies.tobytes()]}
        )
        shard = Shard(
            0, pa.array(range(n_docs)), texts, np.zeros(n_docs, bool), side_input
        )
        payloads = substring_dedup._build_bucket_payloads(
            shard, window, buckets, hot_documents
        )
        _, _, suffixes, _, positions, _ = payloads
        return suffixes.nbytes + positions.nbytes

    assert 0 < measure_payload_bytes(100) == measure_payload_bytes(10)


def test_hot_anchors_need_no_extra_corpus_scan(spark, monkeypatch):
    visit_calls = []
    original_visit = ShardedCorpus.visit

    def visit_spy(corpus, *args):
        visit_calls.append(args)
        return original_visit(corpus, *args)

    monkeypatch.setattr(ShardedCorpus, "visit", visit_spy)
    rows = [
        (
            n,
            f"{random_text(n, n % 4)}{random_text(99, 12)}{random_text(n % 20, n % 15)}",
        )
        for n in range(60)
    ]
    assert collect_removal_stats(
        spark, rows, hot_documents=10, shard_bytes=2_500
    ) == brute_force(rows, 50)
    assert len(visit_calls) == 2
