"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymise and tokenize.

Each stage consumes the previous stage's output and ignores any extra columns. Null text is treated
as empty but remains null, nulls in other columns are passed through, and empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tidemark.llm.queries as production
from tidemark.files.scratch import materialize
from tidemark.llm.byte_bpe import encode
from tidemark.llm.classifier import classify
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.jaccard_join import drop_near_duplicates
from tidemark.llm.pii import replace_entities

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    If there are no labels, all documents are kept.
    """
    model = production.train_quality_classifier(docs, sf_dir)
    scored_df = classify(
        docs, model, threshold=production.QUALITY_THRESHOLD, keep=COLUMNS
    )
    return scored_df.filter("predicted = 1").select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Documents with no words are never treated as duplicates, so they are all kept.
    """
    return drop_near_duplicates(docs, keep=COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that contain a benchmark passage, since the answer may appear nearby."""
    benchmark_df = production.read_table(spark, sf_dir, "benchmark")
    return (
        find_contamination(docs, benchmark_df, keep=COLUMNS)
        .filter("n_hit = 0")
        .select(*COLUMNS)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for the modified documents."""
    pseudonymised_df = replace_entities(
        docs, production.get_surrogate_key(spark), keep=COLUMNS
    )
    n_chars_expr = "if(size(entities) > 0, char_length(text), n_chars) AS n_chars"
    return pseudonymised_df.selectExpr("doc_id", "text", "lang", "source", n_chars_expr)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``token_ids``, with the token count in ``n_tokens``."""
    return encode(
        docs,
        production.load_multilingual_tokenizer(),
        keep=("doc_id", "lang", "source"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii_surrogates", replace_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = production.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
