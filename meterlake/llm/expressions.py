"""Column expressions over texts and arrays, all of built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    transform,
    when,
    zip_with,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_BLOCK_SIZE = 256


def text_or_empty(text: str) -> Column:
    return coalesce(col(text), lit(""))


def word_count(text: str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return regexp_count(text_or_empty(text), lit(f"[^{_WHITESPACE_CHARS}]+")).cast(
        "long"
    )


def truncate_words(text: str, count: Column) -> Column:
    """The text up to the end of its `count`-th word, with the spacing that it had."""
    words = split(text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])")
    return array_join(F.slice(words, 1, count.cast("int")), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once per row, where an array function would do so for every element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """The array 0 to count - 1, which is empty for a count below 1."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running results over integers: element i combines the first i values, starting from 0.

    Appending copies an array, so the values are taken in blocks to keep the copies short.
    `combine` must be associative, with 0 as its neutral value.
    """

    def running(block: Column, start: Column) -> Column:
        return aggregate(
            block,
            F.array(start).cast("array<int>"),
            lambda done, value: array_append(
                done, combine(element_at(done, -1), value)
            ),
        )

    def cut(array: Column) -> Column:
        count = ceil(size(array) / _BLOCK_SIZE).cast("int")
        return transform(
            indices(count), lambda i: F.slice(array, i * _BLOCK_SIZE + 1, _BLOCK_SIZE)
        )

    def join(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        starts = F.slice(running(totals, lit(0)), 1, size(blocks))
        parts = zip_with(
            blocks, starts, lambda b, start: F.slice(running(b, start), 2, _BLOCK_SIZE)
        )
        return array_prepend(flatten(parts), 0)

    return let(let(values, cut), join)
