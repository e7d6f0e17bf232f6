"""Command-line interface for the corpus operators.

Commands never overwrite an existing directory. Those that transform or filter documents pass all
other columns through, so they can be chained.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.cli.options import command, optional, required
from tidemark.functions.columns import quoted
from tidemark.llm import byte_bpe, classifier, jaccard_join, language_model, warc
from tidemark.llm.capture_index import index_captures
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.pii import replace_entities
from tidemark.llm.quality_rules import apply_rules
from tidemark.llm.substring_dedup import remove_duplicate_substrings
from tidemark.session import build_session

_DOCS = required("--docs", "Parquet documents with doc_id and text")
_PAGES = required("--pages", "Parquet pages with page_id, url and html")
_ARCHIVES = required("--archives", "folder of .warc.gz files")
_MODEL = required("--model", "folder of the trained model")
_RANKS = required(
    "--ranks", "local .tiktoken file of the vocabulary", type=byte_bpe.read_ranks
)
_OUTPUT = required("--output", "new folder for the result")
_LABELS = (
    required("--labels", "Parquet labels by doc_id"),
    optional(
        "--label-column", "the column with 1 for good and 0 for bad", default="label"
    ),
)


@command(
    "archive",
    _PAGES,
    optional(
        "--time-column", "the column with the time of each fetch", default="captured_at"
    ),
    _ARCHIVES,
)
def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append pages to a directory of WARC archives, deduplicating their payloads."""
    pages = spark.read.parquet(args.pages)
    warc.write_archives(pages, args.archives, F.col(quoted(args.time_column)))


@command("unarchive", _ARCHIVES, _OUTPUT)
def unarchive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export pages from WARC archives to Parquet, including revisit records."""
    warc.read_pages(spark, args.archives).write.parquet(args.output)


@command("index", _ARCHIVES, _OUTPUT)
def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build an index of all archived captures, numbered by URL key and timestamp."""
    index_captures(warc.read_archives(spark, args.archives)).write.parquet(args.output)


@command("extract", _PAGES, _OUTPUT)
def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the main text of each page as a document, using page_id as doc_id."""
    articles = extract_main_text(spark.read.parquet(args.pages))
    articles.withColumnRenamed("page_id", "doc_id").write.parquet(args.output)


@command("rules", _DOCS, *_LABELS, _OUTPUT)
def rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute each document's quality rule statistics, anomaly score and pass/fail result."""
    apply_rules(spark.read.parquet(args.docs), _read_labels(spark, args)).write.parquet(
        args.output
    )


@command("train-classifier", _DOCS, *_LABELS, _OUTPUT)
def train_classifier(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the quality classifier on labelled documents."""
    classifier.train(spark.read.parquet(args.docs), _read_labels(spark, args)).save(
        spark, args.output
    )


@command(
    "classify",
    _DOCS,
    _MODEL,
    optional(
        "--threshold", "the least score to keep; 0 keeps all", type=float, default=0.5
    ),
    _OUTPUT,
)
def classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score documents for quality and keep those at or above the threshold."""
    docs = spark.read.parquet(args.docs)
    model = classifier.Classifier.load(spark, args.model)
    scored = classifier.classify(
        docs, model, threshold=args.threshold, keep=docs.columns
    )
    scored.filter("predicted = 1").drop("predicted").write.parquet(args.output)


@command("train-lm", _DOCS, _OUTPUT)
def train_lm(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the hidden Markov language model on all documents."""
    language_model.train(spark.read.parquet(args.docs)).save(args.output)


@command("score", _DOCS, _MODEL, _OUTPUT)
def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute each document's log10 probability under a language model."""
    model = language_model.LanguageModel.load(spark, args.model)
    language_model.score(spark.read.parquet(args.docs), model).write.parquet(
        args.output
    )


@command(
    "deduplicate",
    _DOCS,
    optional("--width", "words in a shingle", type=int, default=5),
    optional(
        "--threshold", "the least Jaccard index of a link", type=Fraction, default="0.8"
    ),
    _OUTPUT,
)
def deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    docs = spark.read.parquet(args.docs)
    similarity = jaccard_join.Similarity(args.width, args.threshold)
    jaccard_join.drop_near_duplicates(docs, similarity).write.parquet(args.output)


@command(
    "cut-repeats",
    _DOCS,
    optional("--length", "bytes in the shortest repeat", type=int, default=50),
    _OUTPUT,
)
def cut_repeats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove substrings found in an earlier document. Partial UTF-8 characters become U+FFFD."""
    docs = spark.read.parquet(args.docs)
    deduped = remove_duplicate_substrings(
        docs, length=args.length, keep=docs.drop("text").columns
    )
    text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    deduped.withColumn("text", text).drop("kept_bytes").write.parquet(args.output)


@command(
    "decontaminate",
    _DOCS,
    required("--benchmark", "Parquet test items with item_id and text"),
    optional("--window", "words in the shortest leak", type=int, default=10),
    optional(
        "--cut", "cut the leaks out and keep their documents", action="store_true"
    ),
    _OUTPUT,
)
def decontaminate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop documents that contain benchmark passages, or with --cut remove only the passages."""
    docs = spark.read.parquet(args.docs)
    benchmark = spark.read.parquet(args.benchmark)
    result = find_contamination(docs, benchmark, window=args.window, keep=docs.columns)
    clean = (
        result.withColumn("text", F.col("clean_text"))
        if args.cut
        else result.filter("n_hit = 0")
    )
    clean.drop("clean_text").write.parquet(args.output)


@command(
    "pseudonymise",
    _DOCS,
    required("--key-file", "local file with the secret key", type=Path),
    _OUTPUT,
)
def pseudonymise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace PII with surrogate values derived from a secret key."""
    docs = spark.read.parquet(args.docs)
    key = args.key_file.read_bytes().strip()
    replace_entities(docs, key, keep=docs.columns).write.parquet(args.output)


@command("encode", _DOCS, _RANKS, _OUTPUT)
def encode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode documents, replacing the text column with token_ids."""
    docs = spark.read.parquet(args.docs)
    tokenizer = byte_bpe.Tokenizer(args.ranks)
    byte_bpe.encode(docs, tokenizer, keep=docs.drop("text").columns).write.parquet(
        args.output
    )


@command("decode", required("--tokens", "Parquet rows with token_ids"), _RANKS, _OUTPUT)
def decode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode token_ids back to text. Invalid UTF-8 bytes become U+FFFD."""
    tokens = spark.read.parquet(args.tokens)
    tokenizer = byte_bpe.Tokenizer(args.ranks)
    decoded = byte_bpe.decode(tokens, tokenizer, keep=tokens.drop("token_ids").columns)
    text = F.make_valid_utf8(F.col("decoded").cast("string"))
    decoded.withColumn("text", text).drop("decoded").write.parquet(args.output)


COMMANDS = (
    archive,
    unarchive,
    index,
    extract,
    rules,
    train_classifier,
    classify,
    train_lm,
    score,
    deduplicate,
    cut_repeats,
    decontaminate,
    pseudonymise,
    encode,
    decode,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Arguments are parsed before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="tidemark.llm", description="Prepare text for training a language model."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for subcommand in COMMANDS:
        subcommand.add_to(subparsers)
    args = parser.parse_args(argv)
    args.run(spark or build_session("tidemark-llm"), args)


def _read_labels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    label = F.col(quoted(args.label_column)).alias("label")
    return spark.read.parquet(args.labels).select("doc_id", label)
