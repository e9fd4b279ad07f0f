"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()

# Column names that the operators use themselves, plus some that require quoting.
CLASHING_NAMES = """
    document key digest row node root bucket content range run kept keep_id size turn block target position spans
    mentions term words ticket bytes Shard slot order ids score lang_pred toxic_probability n_chars _input_0 passes
    a.b a`b
""".split()


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate ``count`` random words of two or three syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(
    rng: random.Random, word_count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a text of ``word_count`` random words separated by spaces."""
    return " ".join(words(rng, word_count, syllables))


def table(
    spark: SparkSession, texts: Iterable[str | None], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of the texts with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), f"{id_column} bigint, text string"
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and a duplicate ID."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \n\t\xa0", "en", None),
        (4, duplicate_text, "en", "web"),
        (4, duplicate_text, "en", "web"),
        (4, generate_text(rng, 40), "de", "books"),
        (None, generate_text(rng, 30), "de", "books"),
        (None, None, None, None),
        (-5, "\ufeff😀 É 中文\x00 <|endoftext|> 42", "de", "books"),
        (2**62, generate_text(rng, 60_000), "en", "web"),
        (7, "x" * 200_000, "en", "news"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CLASHING_NAMES``, with the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))
