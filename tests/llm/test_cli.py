import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.corpus import row_multiset, create_df, random_text
from tidemark.llm import language_model
from tidemark.llm.cli import main

PASSAGE = random_text(999, 15)
# Dummy email address and key.
ADDRESS = "jo.doe@example.com"
KEY = "key for tests"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that writes to ``tmp_path / command`` and returns that path."""

    def run_command(command, *options):
        main([command, *map(str, options), "--output", str(tmp_path / command)], spark)
        return str(tmp_path / command)

    return run_command


@pytest.fixture
def table(tmp_path):
    def write_table(name, df):
        df.write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


def test_archive_index_and_extract_end_to_end(spark, tmp_path, run, table):
    rows = [
        (n, "http://example.org/", f"<nav>Home</nav><p>{random_text(1, 300)}")
        for n in range(3)
    ]
    pages = create_df(spark, rows, "page_id long, url string, html string")
    pages = table(
        "pages", pages.withColumn("captured_at", F.timestamp_seconds(-F.col("page_id")))
    )
    archives_dir = str(tmp_path / "archives")
    main(["archive", "--pages", pages, "--archives", archives_dir], spark)
    index_df = spark.read.parquet(run("index", "--archives", archives_dir))
    assert row_multiset(index_df, "page_id", "capture_number") == Counter(
        [(0, 3), (1, 2), (2, 1)]
    )
    docs_df = spark.read.parquet(
        run("extract", "--pages", run("unarchive", "--archives", archives_dir))
    )
    assert row_multiset(docs_df, "doc_id", "text") == Counter(
        (n, random_text(1, 300)) for n in range(3)
    )


def test_cleaning_commands_chain_and_do_not_overwrite_output(
    spark, tmp_path, run, table
):
    first_text = random_text(1, 60)
    third_text = random_text(3, 60)
    texts = [
        first_text,
        f"{first_text} more",
        f"{random_text(2, 60)} {PASSAGE}",
        f"{third_text}|{first_text}",
        ADDRESS,
    ]
    benchmark_path = table(
        "benchmark", create_df(spark, [(1, PASSAGE)], "item_id long, text string")
    )
    ranks_path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken"
    (tmp_path / "key").write_text(KEY)

    docs_path = run(
        "deduplicate", "--docs", table("docs", create_df(spark, enumerate(texts)))
    )
    docs_path = run("decontaminate", "--docs", docs_path, "--benchmark", benchmark_path)
    docs_path = run("cut-repeats", "--docs", docs_path)
    docs_path = run("pseudonymise", "--docs", docs_path, "--key-file", tmp_path / "key")
    tokens_path = run("encode", "--docs", docs_path, "--ranks", ranks_path)
    decoded_df = spark.read.parquet(
        run("decode", "--tokens", tokens_path, "--ranks", ranks_path)
    )
    text_by_id = dict(decoded_df.select("doc_id", "text").collect())
    surrogate = text_by_id.pop(4)
    assert "@" in surrogate and surrogate != ADDRESS
    assert text_by_id == {0: first_text, 3: f"{third_text}|"}
    with pytest.raises(AnalysisException, match="already exists"):
        run("encode", "--docs", docs_path, "--ranks", ranks_path)


def test_saved_models_score_unseen_documents(spark, run, table):
    # Every fourth text is deliberately corrupted.
    rows = [
        (n, random_text(n, 60).replace(" ", " " if n % 4 else "$$$ "))
        for n in range(60)
    ]
    train_path = table("known", create_df(spark, rows[:40]))
    test_path = table("new", create_df(spark, rows[40:]))
    labels_df = create_df(
        spark, [(n, int(n % 4 > 0)) for n in range(40)], "doc_id long, quality int"
    )
    train_args = [
        "--docs",
        train_path,
        "--labels",
        table("labels", labels_df),
        "--label-column",
        "quality",
    ]

    filtered_path = run(
        "classify", "--docs", test_path, "--model", run("train-classifier", *train_args)
    )
    assert row_multiset(spark.read.parquet(filtered_path), "doc_id") == Counter(
        (n,) for n in range(40, 60) if n % 4
    )
    assert (
        spark.read.parquet(run("rules", *train_args)).filter("kept IS NOT NULL").count()
        == 40
    )

    model_path = run("train-lm", "--docs", train_path)
    scored_df = spark.read.parquet(
        run("score", "--docs", test_path, "--model", model_path)
    )
    retrained_model = language_model.train(spark.read.parquet(train_path))
    expected_df = language_model.score(spark.read.parquet(test_path), retrained_model)
    for actual, expected in zip(
        sorted(scored_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert tuple(actual) == pytest.approx(tuple(expected))
