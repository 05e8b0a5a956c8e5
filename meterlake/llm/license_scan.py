"""Detect license notices anywhere in a document using MinHash LSH and an exact containment check.

Templates are grouped by length. For each group, the text is split into windows with 50% overlap, so
that any template-length span fits entirely within one window. This gives a lower bound on the
Jaccard similarity between a window and a template it contains. The number of bands is derived from
that bound and the allowed false negative rate. The index is shipped with the tasks, so no shuffle
is needed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from meterlake.llm.license_notices import NOTICES
from meterlake.llm.words import (
    WORD_PATTERN,
    tokenize_casefolded,
    hash_shingles,
    hash_words,
    map_texts,
)

_MATCH_LAYOUT = "ARRAY<STRUCT<license STRING, containment DOUBLE, start INT, end INT>>"
_ROWS_PER_BAND = 2


class _Template(NamedTuple):
    license: str
    shingles: frozenset[tuple[str, ...]]
    hashes: np.ndarray


class _Match(NamedTuple):
    license: str
    containment: float
    first_word: int
    end_word: int


class BandTable:
    """A MinHash LSH table for templates with at most `stride` shingles of `width` words."""

    def __init__(
        self,
        templates: list[_Template],
        width: int,
        stride: int,
        min_containment: float,
        max_miss_chance: float,
    ):
        self.width, self.stride = width, stride
        self._templates = templates
        self._min_containment = min_containment
        min_shingles = min(len(template.shingles) for template in templates)
        min_overlap = min_containment * min_shingles
        collision_prob = (
            min_overlap / (2 * stride + min_shingles - min_overlap)
        ) ** _ROWS_PER_BAND
        self.n_bands = math.ceil(
            math.log(max_miss_chance) / math.log1p(-collision_prob)
        )
        rng = np.random.default_rng(0)
        shape = (2, self.n_bands * _ROWS_PER_BAND)
        self._factors, self._offsets = (
            rng.integers(2**64, size=shape, dtype=np.uint64) | 1
        )
        keys = np.concatenate(
            [self._band_keys(template.hashes) for template in templates]
        )
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], order // self.n_bands

    def retrieve(self, window: np.ndarray) -> list[_Template]:
        """Return the templates that share at least one band with the window's MinHash signature."""
        keys = self._band_keys(window)
        starts = np.searchsorted(self._keys, keys)
        ends = np.searchsorted(self._keys, keys, "right")
        hits = np.flatnonzero(starts < ends)
        template_indices = {
            i for hit in hits for i in self._owners[starts[hit] : ends[hit]]
        }
        return [self._templates[i] for i in template_indices]

    def matches(
        self, words: list[str], hashes: np.ndarray, hit_positions: np.ndarray
    ) -> Iterator[_Match]:
        """Yield verified matches from each window that covers a shingle in `hit_positions`."""
        window_indices = hit_positions // self.stride
        for start in (
            np.union1d(np.maximum(window_indices - 1, 0), window_indices) * self.stride
        ):
            window = hashes[start : start + 2 * self.stride]
            shingles = {
                i: tuple(words[i : i + self.width])
                for i in start + np.arange(len(window))
            }
            for template in self.retrieve(window):
                positions = [
                    i for i, shingle in shingles.items() if shingle in template.shingles
                ]
                containment = len({shingles[i] for i in positions}) / len(
                    template.shingles
                )
                if containment >= self._min_containment:
                    yield _Match(
                        template.license,
                        containment,
                        positions[0],
                        positions[-1] + self.width,
                    )

    def _band_keys(self, hashes: np.ndarray) -> np.ndarray:
        signature = (hashes[:, None] * self._factors + self._offsets).min(axis=0)
        return signature.reshape(self.n_bands, _ROWS_PER_BAND).sum(axis=1)


class LicenseIndex:
    """A search index over (license id, notice text) pairs.

    A match requires one window to contain at least `min_containment` of a notice's shingles of
    `shingle_words` words. The false negative probability is at most `max_miss_chance`. A notice
    shorter than a shingle must match in full, and a notice with no words never matches.
    """

    def __init__(
        self,
        notices: Sequence[tuple[str, str]] = NOTICES,
        shingle_words: int = 5,
        min_containment: float = 0.8,
        max_miss_chance: float = 1e-4,
    ):
        template_groups = defaultdict(list)
        hashes_by_width = defaultdict(list)
        for license_id, notice_text in notices:
            if words := tokenize_casefolded(notice_text):
                width = min(shingle_words, len(words))
                hashes = hash_shingles(hash_words(words), width)
                shingles = frozenset(zip(*(words[offset:] for offset in range(width))))
                stride = 1 << (len(hashes) - 1).bit_length()
                template_groups[width, stride].append(
                    _Template(license_id, shingles, hashes)
                )
                hashes_by_width[width].append(hashes)
        self.tables = [
            BandTable(templates, width, stride, min_containment, max_miss_chance)
            for (width, stride), templates in template_groups.items()
        ]
        self._known = {
            width: np.unique(np.concatenate(arrays))
            for width, arrays in hashes_by_width.items()
        }

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        words = tokenize_casefolded(text)
        word_hashes, matches = hash_words(words), set()
        for width, known_hashes in self._known.items():
            # Skip signatures for windows with no template shingles, since they cannot collide.
            hashes = hash_shingles(word_hashes, width)
            hit_positions = np.flatnonzero(
                known_hashes.take(known_hashes.searchsorted(hashes), mode="clip")
                == hashes
            )
            for table in self.tables if len(hit_positions) else ():
                if table.width == width:
                    matches.update(table.matches(words, hashes, hit_positions))
        spans = [word.span() for word in WORD_PATTERN.finditer(text)] if matches else []
        return [
            (m.license, m.containment, spans[m.first_word][0], spans[m.end_word - 1][1])
            for m in _suppress_overlapping_matches(matches, len(words))
        ]


def scan_licenses(
    docs: DataFrame, index: LicenseIndex | None = None, text_column: str = "text"
) -> DataFrame:
    """Add `licenses` (sorted and distinct) and `license_matches` (in order of appearance).

    Each match has a license, a containment score, and start and exclusive end offsets in code
    points. When similar notices match the same words, they are ranked by highest containment, then
    longest span, then license name. Both arrays are empty for null or empty text.

    Duplicate rows each get a result, other columns pass through, and empty input gives no rows.
    """
    matches = map_texts((index or LicenseIndex()).scan, _MATCH_LAYOUT, text_column)
    licenses = sort_array(array_distinct("license_matches.license"))
    return docs.withColumn("license_matches", matches).withColumn("licenses", licenses)


def _suppress_overlapping_matches(matches: set[_Match], n_words: int) -> list[_Match]:
    """Greedily select matches, best first, dropping any that are already more than half covered."""
    covered, selected = np.zeros(n_words, bool), []
    for match in sorted(
        matches, key=lambda m: (-m.containment, m.first_word - m.end_word, m)
    ):
        span_covered = covered[match.first_word : match.end_word]
        if span_covered.mean() <= 0.5:
            span_covered[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
