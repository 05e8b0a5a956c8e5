"""Synthetic texts and DataFrame helpers for the LLM tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Names that the operators use for temporary columns, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "key",
        "_key",
        "_record",
        "_found",
        "_place",
        "_share",
        "_tokens",
        "_id",
        "_label",
        "_copy",
    ),
    *(
        "_address",
        "_winner",
        "_digest",
        "words",
        "item",
        "count",
        "label",
        "weight",
        "odd.`name",
    ),
    *("_parts", "_salt", "digest", "parts", "mark", "start"),
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_STOP_WORDS = "the of and to in a is it".split()


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate deterministic text of about one-third stop words and two-thirds pseudowords."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "É\u00a0é İ ß 😀 \x00 \x1c\x85 a\u2028b",
    "a a a a\na a a a\n\n\n a a a a\r\n#*$%&|<>",
    "x" * 100_000,
    generate_text(30_000, seed=99),
]


def documents(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame with extra columns, each set to its own name, to detect name collisions."""
    return make_df(spark, schema, rows).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES}
    )


def collect(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that the extra columns are unchanged and dropping them."""
    records = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        record.pop(name) == name
        for record in records
        for name in COLLIDING_COLUMN_NAMES
    )
    return records
