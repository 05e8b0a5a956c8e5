"""Tokenization, hashing and shingling helpers for operators that process text in Python workers."""

import re
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from meterlake.llm.expressions import text_or_empty

WORD_PATTERN = re.compile(r"[^\W_]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    function: Callable[..., Any], result_type: str, text: str, *extra_columns: Column
) -> Column:
    """Apply `function` to each row's text and any extra columns using an Arrow UDF.

    Null text is passed as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            function(
                text_bytes.as_py().decode(errors="replace"),
                *(value.as_py() for value in values)
            )
            for text_bytes, *values in zip(*columns)
        ]
        return pa.array(results, arrow_type)

    return process_batch(text_or_empty(text).cast("binary"), *extra_columns)


def tokenize_whitespace(text: str) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded tokens."""
    return text.encode().split()


def tokenize_casefolded(text: str) -> list[str]:
    """Return the case-folded alphanumeric tokens matched by WORD_PATTERN."""
    return " ".join(WORD_PATTERN.findall(text)).casefold().split()


def hash_words(words: Sequence[str | bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of `shingle_size` words. Return an empty array if there are fewer words."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        shingles = (
            shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
        )
    return shingles
