import hashlib
import html
import re
import zlib

import pytest

from tests.llm.corpus import row_multiset
from tests.llm.test_substring_dedup import brute_force
from tests.support.oracle import assert_same_table, run_sql
from tests.support.session import sample_data_dir
from tidemark.llm import queries, queries_sql


@pytest.mark.parametrize("name", ["jaccard_join", "decontamination"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(getattr(queries_sql, name.upper()), sample_dir))


def test_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = queries.load_quality_labels(spark, sample_dir)
    rows = (
        queries.quality_classifier(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.label for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_quality_rules_agree_with_labels(spark, sample_dir):
    labels_df = queries.load_quality_labels(spark, sample_dir)
    result_df = queries.quality_rules(spark, sample_dir).filter("NOT base_failed")
    counts = row_multiset(result_df.join(labels_df, "doc_id"), "label", "kept")
    assert (
        counts[1, False] < 0.02 * counts[1, True]
        and counts[0, True] < 0.2 * counts[0, False]
    )


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.hmm_scores(spark, sample_dir).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )


def test_html_main_text_extracts_article_content(spark, sample_dir):
    expected = {}
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page.page_id] = "\n".join(filter(None, lines))
    assert (
        dict(queries.html_main_text(spark, sample_dir)["page_id", "text"].collect())
        == expected
    )


def test_substring_dedup_matches_brute_force(spark):
    data_dir = sample_data_dir("sf0.001")
    rows = queries.read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    expected = {
        (*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in brute_force(rows, 50)
    }
    assert set(row_multiset(queries.substring_dedup(spark, data_dir))) == expected


def test_bpe_and_warc_round_trips_are_lossless(spark, sample_dir):
    docs_df, pages_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "pages")
    )
    decoded = row_multiset(
        queries.bpe_round_trip(spark, sample_dir), "doc_id", "decoded_sha256"
    )
    assert decoded == row_multiset(docs_df, "doc_id", "sha2(text, 256)")
    archived = row_multiset(
        queries.warc_round_trip(spark, sample_dir), "page_id", "payload_digest"
    )
    assert archived == row_multiset(pages_df, "page_id", "sha1(html)")


def test_pii_is_replaced_and_documents_without_pii_are_unchanged(spark, sample_dir):
    original_texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    pii_pattern = re.compile(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}"
    )
    for row in queries.pii_surrogates(spark, sample_dir).collect():
        original = original_texts.pop(row.doc_id)
        assert not any(value in row.text for value in pii_pattern.findall(original))
        assert row.text == original or re.search(r"\d", original)
    assert not original_texts
