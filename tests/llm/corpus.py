"""Small synthetic corpora and reference helpers for computing expected operator results."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names used by the operators themselves.
CONFLICTING_COLUMNS = """_0 kept_0 shard row_id row size tokens token score label spans digest key value kind
    count word position range url_key n_words n_tokens n_hit entities predicted""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an be ci do er fa gu hi ön la mé no".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate text of ``n_words`` random words, each with one to three syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank text, duplicates, id conflicts and unusual characters."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\r\v\f"),
        (None, None),
        (None, random_text(900, 60)),
        (900, random_text(900, 60)),
        (901, random_text(901, 70)),
        (901, random_text(901, 70)),
        (901, random_text(902, 55)),
        (903, "one"),
        (904, "ÉCOLE École\N{NO-BREAK SPACE}a\0b 漢字 🙂 İ \x1c x\N{LINE SEPARATOR}y"),
    ]


@cache
def long_text() -> str:
    """Return text that exceeds the block size."""
    return random_text(7, 230_000)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = [
        F.lit("unrelated").alias(name)
        for name in CONFLICTING_COLUMNS
        if f"{name} " not in schema
    ]
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(2)
        .select("*", *extra_columns)
    )


def string_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(texts, pa.string())


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(tuple(row) for row in df.selectExpr(*(columns or "*")).collect())


def split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", fold: bool = True
) -> list[str]:
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE) if fold else text or ""
    )
