"""Queries that run each corpus operator with production settings on ``<table>.parquet`` inputs."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files.scratch import create_scratch_dir
from tidemark.llm import byte_bpe, classifier, language_model, warc
from tidemark.llm.capture_index import index_captures
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.jaccard_join import near_duplicate_groups
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.pii import replace_entities
from tidemark.llm.quality_rules import apply_rules
from tidemark.llm.substring_dedup import remove_duplicate_substrings

QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# The pages have no fetch timestamp, so they are all archived with the same date.
CRAWL_DATE = "2026-03-10T00:00:00Z"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.tidemark.surrogateSecret"
_PUBLIC_KEY = "for trials only"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return a predicate for one of five deterministic folds. A null ``doc_id`` is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def load_quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load ``doc_id`` and ``label`` (1 for high quality, 0 for low quality)."""
    return read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def train_quality_classifier(docs: DataFrame, sf_dir: str) -> classifier.Classifier:
    """Train a quality classifier on the labelled documents, holding out fold 0."""
    labels = load_quality_labels(docs.sparkSession, sf_dir).filter(~in_fold(0))
    return classifier.train(docs, labels)


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> byte_bpe.Tokenizer:
    """Load the multilingual byte-level BPE tokenizer, by default from ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    return byte_bpe.Tokenizer(byte_bpe.read_ranks(path))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate key. If unset, warn and fall back to a publicly known key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reproduce the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (key or _PUBLIC_KEY).encode()


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_quality_classifier(docs, sf_dir)
    scored = classifier.classify(docs, model, threshold=QUALITY_THRESHOLD)
    return scored.select("doc_id", in_fold(0).alias("held_out"), "score", "predicted")


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each document's text, entity count and kinds."""
    pseudonymized = replace_entities(
        read_table(spark, sf_dir, "documents"), get_surrogate_key(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        F.array_join(F.array_sort(F.array_distinct("entities.kind")), ",").alias(
            "kinds"
        ),
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 over five-word shingles."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC archives and read them back with their positions in the merged index."""
    archive_dir = str(create_scratch_dir(spark, "warc"))
    warc.write_archives(
        read_table(spark, sf_dir, "pages"), archive_dir, F.lit(CRAWL_DATE)
    )
    index = index_captures(warc.read_archives(spark, archive_dir))
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_cols, "url_key", "capture_number", "position")


def hmm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a word-count model and a hidden Markov model.

    Both models are trained on all documents outside fold 1.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = language_model.train(docs.filter(~in_fold(1)))
    return language_model.score(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule metrics and its threshold and isolation forest results."""
    evaluated = apply_rules(
        read_table(spark, sf_dir, "documents"), load_quality_labels(spark, sf_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings across documents; return removal counts and output digests."""
    return remove_duplicate_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_bpe.encode(docs, load_multilingual_tokenizer(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
