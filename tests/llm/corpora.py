"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords \n",
    "ÄÖÜ straße ΟΔΟΣ 漢字 🙂🙂 é no break \x00 \x1f",
    "line\nline\n\n \n \nline\r\n# $5 <b>",
    "x" * 3_000,
    "la " * 200,
]

# Names that the operators use for output or internal columns.
CONFLICTING_COLUMN_NAMES = [
    *"_scratch _key _verdicts _stretches _hot _salt original other key row word count rare score kept".split(),
    *"fingerprint root n_rows n_words start ids task lot place bucket part payload dotted.name".split(),
]


def split_words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace, as a pure-Python reference implementation."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def generate_text(
    n_words: int, seed: int, syllables: str = "ta ne ro mi sul ka ven do pri lu"
) -> str:
    """Generate words from random syllables. The result compresses about as well as natural text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that an operator handles column name collisions."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
