import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_df, random_text, string_array, split_words
from tidemark.llm.shards import ShardedCorpus
from tidemark.llm.texts import TextBatch, WordBatch

# Synthetic words of every length up to 40 bytes that differ at one position or only in length.
SIMILAR_WORDS_TEXT = " ".join(
    filler * prefix_len + middle + filler * (padding_len - prefix_len)
    for filler in "a\0"
    for middle in (filler, "b")
    for padding_len in range(40)
    for prefix_len in range(padding_len + 1)
)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text("aAZ[é\0 \n"), max_size=8))
@example([SIMILAR_WORDS_TEXT, random_text(1, 40_000), SIMILAR_WORDS_TEXT.upper()])
def test_word_ids_and_hashes_match_iff_words_are_equal(texts):
    batch = TextBatch.of(string_array(texts))
    expected = [split_words(text) for text in texts]
    words = WordBatch.of(batch)
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.vocabulary.to_pylist() == list(dict.fromkeys(flat_words))
    assert words.vocabulary.take(words.ids).to_pylist() == flat_words
    hashes = batch.lower().hashes(words.starts, words.ends)
    vocab_batch = TextBatch.of(words.vocabulary)
    assert (
        hashes
        == vocab_batch.hashes(vocab_batch.bounds[:-1], vocab_batch.bounds[1:])[
            words.ids
        ]
    ).all()
    assert len(np.unique(hashes)) == len(words.vocabulary)


def test_many_shards_are_grouped_into_fewer_partitions(spark):
    n_shards = 32 * spark.sparkContext.defaultParallelism
    docs_df = create_df(spark, [(doc_id, "x" * 68) for doc_id in range(n_shards)])
    corpus = ShardedCorpus.write(docs_df, shard_bytes=100)
    assert corpus.rows.groupBy("shard").count().rdd.getNumPartitions() == n_shards // 4
