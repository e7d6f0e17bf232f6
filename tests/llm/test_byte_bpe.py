import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    row_multiset,
    create_df,
    long_text,
    edge_case_rows,
    random_text,
    string_array,
)
from tidemark.llm import byte_bpe
from tidemark.llm.byte_bpe import SPLIT_PATTERN, Tokenizer, decode, encode, read_ranks
from tidemark.llm.pre_tokens import split

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARS = " \n\t\0'sterdlm19é漢🙂▁<>|.\x1c\x85\xa0"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return Tokenizer(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.text(EDGE_CASE_CHARS, max_size=40) | st.text(max_size=20).filter(str.isprintable)
)
def test_encode_matches_tiktoken_and_round_trips(tokenizer, expected, text):
    ids = tokenizer.encode(string_array([text]))
    assert ids.to_pylist() == [expected(text)]
    assert tokenizer.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize(
    "text", ["a" * 5001, " " * 999 + "x", "ab" * 700, "<unk><|endoftext|>"]
)
def test_encode_handles_merge_ties_long_runs_and_special_token_text(
    tokenizer, expected, text
):
    assert tokenizer.encode(string_array([text])).to_pylist() == [expected(text)]


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    [matches] = split(regex.compile(pattern), string_array([text]))
    assert not set("".join(matches)) ^ set(
        bytes(encoding.encode_ordinary(text)).decode()
    )


@pytest.mark.parametrize("newer", ["\u0558", "\ua7ce", "\U00011de0", "\U000323b0"])
def test_encode_handles_characters_newer_than_unicode_16(tokenizer, expected, newer):
    text = f"a{newer}'s 1{newer}'t {newer}. {newer}"
    assert tokenizer.encode(string_array([text, None])).to_pylist() == [
        expected(text),
        [],
    ]


def test_capture_groups_in_split_pattern_do_not_drop_text():
    ids = Tokenizer(BYTE_RANKS, r"'(s|t)|.").encode(string_array(["it's"]))
    assert ids.to_pylist() == [list(b"it's")]


def test_sentencepiece_scores_are_negated_ranks():
    model = Tokenizer({**BYTE_RANKS, b"ab": 300}).model
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert processor.get_score([0, 255, 256]) == [0, -255, -300]


def test_in_vocabulary_pre_token_needs_no_intermediate_merges():
    ids = Tokenizer({**BYTE_RANKS, b"abc": 256}).encode(string_array(["abc", "abcd"]))
    assert ids.to_pylist() == [[256], list(b"abcd")]


def test_rejects_incomplete_vocabulary_and_unknown_token_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        Tokenizer({**BYTE_RANKS, b"ab": 300}).decode(pa.array([[299]]))


def test_edge_case_rows_round_trip(spark, tokenizer, expected):
    rows = [*edge_case_rows(), (1, long_text())]
    encoded_df = encode(create_df(spark, rows), tokenizer, keep=["doc_id", "n_tokens"])
    decoded_df = decode(encoded_df, tokenizer, keep=["doc_id", "n_tokens"])
    assert row_multiset(decoded_df) == Counter(
        (i, len(expected(t or "")), (t or "").encode()) for i, t in rows
    )


def test_handles_null_token_ids_and_empty_input(spark, tokenizer):
    null_tokens_df = create_df(spark, [(1, None)], "doc_id long, token_ids array<int>")
    assert row_multiset(decode(null_tokens_df, tokenizer)) == {(1, b""): 1}
    assert encode(create_df(spark, []), tokenizer).count() == 0


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(" \n\u2003'strevld1é", max_size=8) | st.text(EDGE_CASE_CHARS),
        max_size=8,
    )
)
def test_pre_tokens_do_not_cross_document_boundaries(tokenizer, expected, texts):
    assert tokenizer.encode(string_array(texts)).to_pylist() == list(
        map(expected, texts)
    )


def test_uncached_words_are_encoded_in_batches(monkeypatch, ranks, expected):
    calls = []
    original_encode = sentencepiece.SentencePieceProcessor.encode

    def spy_encode(processor, text):
        calls.append(text)
        return original_encode(processor, text)

    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "encode", spy_encode)
    text = " ".join(str(10**9 + number) for number in range(2_000))
    assert Tokenizer(ranks).encode(string_array([text])).to_pylist() == [expected(text)]
    assert 0 < len(calls) < 100


def test_full_cache_does_not_change_token_ids(monkeypatch, ranks, expected):
    monkeypatch.setattr(byte_bpe, "_CACHE_BYTES", 0)
    tokenizer = Tokenizer(ranks)
    for text in (random_text(seed, 200) for seed in (1, 2, 1)):
        assert tokenizer.encode(string_array([text])).to_pylist() == [expected(text)]


def test_empty_split_pattern_matches_produce_no_tokens():
    ids = Tokenizer(BYTE_RANKS, r"\w*|\W+").encode(string_array(["ab, cd", "", None]))
    assert ids.to_pylist() == [list(b"ab, cd"), [], []]
