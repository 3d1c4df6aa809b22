"""Detection of license texts and notices in documents, with the coverage and span of each match.

An inverted index holds the winnowed fingerprints of the templates. Every word trigram of a document is looked up in it,
so any six consecutive words of a template, or all of a shorter one, are guaranteed to make it a candidate. Each hit
implies a start position for the template, and a banded alignment around that position scores the match. No shuffle is
required.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from spendloom.llm.alignment import MAX_PATTERN_WORDS, banded_smith_waterman
from spendloom.llm.arrays import apply_text_udf, ranges, run_offsets
from spendloom.llm.license_templates import TEMPLATES, LicenseTemplate
from spendloom.llm.tables import sanitize_text
from spendloom.llm.words import (
    Words,
    to_code_points,
    ngram_hashes,
    is_digit,
    is_letter,
    lowercase_code_points,
)

GRAM, WINDOW = 3, 4

# Maximum number of words an alignment may drift from its fingerprint's position through insertions and deletions.
BAND_REACH = 16

_MATCHES_TYPE = "array<struct<license string, coverage double, matched_words long, start long, end long>>"

_FILTER_CELLS = 1 << 18
_PORTION_BYTES = 1 << 20


def _tokenize_words(texts: pa.Array) -> Words:
    codes, offsets = to_code_points(texts)
    return Words.of(
        lowercase_code_points(codes), offsets, is_letter(codes) | is_digit(codes)
    )


def _winnow_positions(ngrams: np.ndarray) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(ngrams, min(WINDOW, len(ngrams)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


class LicenseIndex:
    """Tokenized templates and a sorted inverted index from fingerprint to template and word position."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        words = _tokenize_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._patterns = [
            words.hashes[start:stop] for start, stop in pairwise(words.offsets)
        ]
        self._lengths = np.diff(words.offsets)
        if (
            not templates
            or self._lengths.min() < GRAM
            or self._lengths.max() > MAX_PATTERN_WORDS
        ):
            raise ValueError(
                f"There must be templates, each of {GRAM} to {MAX_PATTERN_WORDS} words"
            )
        self._names = pa.array([template.license for template in templates])
        self._min_coverage = np.array([template.min_coverage for template in templates])
        ngrams = ngram_hashes(words.hashes, words.remaining(), GRAM)
        spans = pairwise(words.offsets)
        positions = np.concatenate(
            [
                start + _winnow_positions(ngrams[start : stop - GRAM + 1])
                for start, stop in spans
            ]
        )
        positions = positions[np.argsort(ngrams[positions], kind="stable")]
        self._fingerprints = ngrams[positions]
        self._templates = words.texts_of(positions)
        self._places = positions - words.offsets[self._templates]
        self._filter = np.zeros(_FILTER_CELLS, bool)
        self._filter[self._fingerprints % _FILTER_CELLS] = True

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches ordered by position. Where matches overlap, only the highest-scoring is kept."""
        words = _tokenize_words(texts)
        alignments = np.concatenate([np.zeros((0, 5), np.int64), *self._aligned(words)])
        template_ids, _, matched_words, start, stop = _remove_overlapping_matches(
            alignments, self._lengths, len(words.hashes)
        ).T
        columns = {
            "license": self._names.take(template_ids),
            "coverage": matched_words / self._lengths[template_ids],
            "matched_words": matched_words,
            "start": words.starts[start] - words.text_starts[words.texts_of(start)],
            "end": words.ends[stop - 1] - words.text_starts[words.texts_of(start)],
        }
        matches = pa.record_batch(columns).to_struct_array()
        return pa.ListArray.from_arrays(np.searchsorted(start, words.offsets), matches)

    def _candidates(self, words: Words) -> np.ndarray:
        """Return distinct (template, text, implied start word) rows, sorted by template."""
        ngrams = ngram_hashes(words.hashes, words.remaining(), GRAM)
        positions = np.flatnonzero(
            self._filter[(ngrams & _FILTER_CELLS - 1).view(np.int64)]
        )
        lo, hi = (
            np.searchsorted(self._fingerprints, ngrams[positions], side)
            for side in ("left", "right")
        )
        postings, positions = ranges(lo, hi - lo), np.repeat(positions, hi - lo)
        hits = (
            self._templates[postings],
            words.texts_of(positions),
            positions - self._places[postings],
        )
        return np.unique(np.stack(hits, axis=1), axis=0)

    def _aligned(self, words: Words) -> list[np.ndarray]:
        """Return (template, score, matched words, start, stop) rows for candidates that meet the minimum coverage."""
        template_ids, text_ids, diagonals = self._candidates(words).T
        alignments = []
        for lo, hi in pairwise(run_offsets(template_ids).tolist()):
            template_id = template_ids[lo]
            hit_text_ids = text_ids[lo:hi]
            pattern = self._patterns[template_id]
            min_coverage = self._min_coverage[template_id]
            # Notices that require full coverage must also be contiguous, with no inserted words.
            band_radius = BAND_REACH if min_coverage < 1 else 0
            aligned = banded_smith_waterman(
                pattern,
                words.hashes,
                diagonals[lo:hi],
                words.offsets[hit_text_ids],
                words.offsets[hit_text_ids + 1],
                band_radius,
            )
            alignments.append(
                np.stack((template_ids[lo:hi], *aligned), axis=1)[
                    aligned.matches >= min_coverage * len(pattern)
                ]
            )
        return alignments


def _remove_overlapping_matches(
    alignments: np.ndarray, template_lengths: np.ndarray, word_count: int
) -> np.ndarray:
    """Greedily select non-overlapping matches by descending score, breaking ties by shorter, then earlier template."""
    template_ids, score, _, start, stop = alignments.T
    covered, selected = np.zeros(word_count, bool), []
    for match in np.lexsort(
        (start, template_ids, template_lengths[template_ids], -score)
    ).tolist():
        if not covered[start[match] : stop[match]].any():
            covered[start[match] : stop[match]] = True
            selected.append(match)
    return alignments[sorted(selected, key=start.__getitem__)]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add the sorted `licenses` detected in each row's text and the underlying `license_matches`.

    Each match has its `license`, the template's `matched_words` count and `coverage`, and its `[start, end)` span in
    code points. Case, punctuation and line breaks are ignored. Null or empty texts have no matches, and each row is
    scanned independently of its id. A match shows that the wording is present, not that the license applies.
    """
    matches = apply_text_udf(
        LicenseIndex(templates).matches, _MATCHES_TYPE, sanitize_text(), _PORTION_BYTES
    )
    scanned = docs.withColumn("license_matches", matches)
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(col("license_matches")["license"]))
    )
