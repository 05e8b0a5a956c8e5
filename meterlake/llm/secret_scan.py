"""Detect and redact credentials: known patterns and long random-looking tokens.

A scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from meterlake.llm.expressions import indices, let, scan, text_or_empty
from meterlake.llm.randomness import RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# A token must be about 3,000 times more likely under the random model than the identifier model.
MIN_LOG_RATIO = 8.0

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_HEX_KEY_PATTERN = r"[0-9a-f]{32,}"
_LONG_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) spans sorted by start, then in KINDS order.

    - assign: a keyword such as password or token, together with a value of 8 or more characters;
    - access: an access key ID, AKIA followed by 12 or more uppercase letters or digits;
    - hex: 32 or more lowercase hexadecimal digits;
    - random: a token of 16 or more characters that the model scores at `min_log_ratio` or above.

    Offsets are zero-based and in code points, with an exclusive end. Spans of different kinds may
    overlap. Null or empty text yields an empty array.

    Duplicate rows and other columns are preserved. Empty input produces empty output.
    """
    return docs.withColumn(
        "secrets", _secret_spans(text_or_empty(text), model, min_log_ratio)
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace find_secrets spans with `placeholder`, merging overlaps. Null text stays null."""

    def redact(spans: Column) -> Column:
        redacted = array_join(_segments_outside_spans(col(text), spans), placeholder)
        return when(size(spans) > 0, redacted).otherwise(col(text))

    spans = _secret_spans(text_or_empty(text), model, min_log_ratio)
    return docs.withColumn(text, let(spans, redact))


def _secret_spans(text: Column, model: RandomnessModel, min_log_ratio: float) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def looks_random(match: Column) -> Column:
        return model.score(match) >= min_log_ratio

    spans = concat(
        _match_spans(text, "assign", _ASSIGNMENT_PATTERN, has_long_value),
        _match_spans(text, "access", _ACCESS_KEY_PATTERN, lambda match: lit(True)),
        _match_spans(text, "hex", _HEX_KEY_PATTERN, lambda match: lit(True)),
        _match_spans(text, "random", _LONG_TOKEN_PATTERN, looks_random),
    )
    return transform(
        sort_array(spans),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )


def _match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the regex matches that satisfy `predicate`.

    Offsets are computed as a cumulative sum of gap and match lengths.
    """

    def locate_matches(matches: Column, accepted_indices: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def build_spans(end_offsets: Column) -> Column:
            return transform(
                accepted_indices,
                lambda i: struct(
                    (end_offsets[i + 1] - F.length(matches[i])).alias("start"),
                    lit(KINDS.index(kind)).alias("rank"),
                    end_offsets[i + 1].alias("end"),
                    lit(kind).alias("kind"),
                ),
            )

        spans = let(scan(lengths, lambda acc, length: acc + length), build_spans)
        return when(size(accepted_indices) > 0, spans).otherwise(array())

    def filter_and_locate(matches: Column) -> Column:
        accepted_indices = F.filter(
            indices(size(matches)), lambda i: predicate(matches[i])
        )
        return let(accepted_indices, lambda accepted: locate_matches(matches, accepted))

    return let(regexp_extract_all(text, lit(pattern), 0), filter_and_locate)


def _segments_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the spans, which must be sorted."""

    def extract_segments(max_ends: Column, utf32: Column) -> Column:
        def extract_segment(i: Column) -> Column:
            end_byte = coalesce(get(spans, i)["start"] * 4, F.length(utf32))
            segment = substring(utf32, max_ends[i] * 4 + 1, end_byte - max_ends[i] * 4)
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            decoded = decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")
            return when(end_byte >= max_ends[i] * 4, decoded)

        return transform(indices(size(spans) + 1), extract_segment)

    max_ends = scan(spans["end"], lambda acc, end: greatest(acc, end))
    # UTF-32 uses four bytes per code point, so slicing does not need to scan the preceding text.
    utf32 = encode(text, "UTF-32")
    return let(
        max_ends,
        lambda ends: let(utf32, lambda encoded: extract_segments(ends, encoded)),
    )
