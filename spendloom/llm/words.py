"""Vectorized NumPy operations on the characters, words and word n-grams of a batch of texts."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.arrays import lengths_to_offsets, parent_indices, ranges, splitmix64

# Lookup tables for the Basic Multilingual Plane. Higher code points are clipped to the last entry and count as symbols.
_BMP_CHARS = [chr(code) for code in range(0x10000)]
_IS_LETTER = np.array(
    [unicodedata.category(character)[0] in "LM" for character in _BMP_CHARS]
)
_CASE_SHIFT = np.array(
    [ord(character.lower()[0]) - ord(character) for character in _BMP_CHARS], np.int32
)


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters or combining marks."""
    return _IS_LETTER.take(code_points, mode="clip")


def is_digit(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are ASCII digits."""
    return (code_points >= ord("0")) & (code_points <= ord("9"))


def lowercase_code_points(code_points: np.ndarray) -> np.ndarray:
    """Convert code points to lowercase."""
    return code_points + _CASE_SHIFT.take(code_points, mode="clip")


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets, with a newline separator after each text."""
    joined = "\n".join([*texts.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy() + 1
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts as 64-bit hashes and code point spans, with per-text word and code point offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls,
        code_points: np.ndarray,
        offsets: np.ndarray,
        is_word_char: np.ndarray,
        splits: np.ndarray | None = None,
    ) -> "Words":
        """Extract each run of `is_word_char` characters as a word, also starting a new word wherever `splits` is set."""
        is_continuation = is_word_char & np.roll(is_word_char, 1)
        if splits is not None:
            is_continuation &= ~splits
        starts = np.flatnonzero(is_word_char & ~is_continuation)
        ends = np.flatnonzero(is_word_char & ~np.roll(is_continuation, -1)) + 1
        lengths = ends - starts
        positional_codes = (
            ranges(np.ones_like(starts), lengths) << 21 | code_points[is_word_char]
        )
        hashes = np.add.reduceat(
            splitmix64(positional_codes.view(np.uint64)),
            lengths_to_offsets(lengths)[:-1],
        )
        return cls(
            splitmix64(hashes), starts, ends, np.searchsorted(starts, offsets), offsets
        )

    def remaining(self) -> np.ndarray:
        """Count the words from each word to the end of its text, inclusive."""
        return self.offsets[1:][parent_indices(self.offsets)] - np.arange(
            len(self.hashes)
        )

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1


def ngram_hashes(
    word_hashes: np.ndarray, remaining: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating it at the end of its text."""
    ngrams = word_hashes.copy()
    for step in range(1, min(ngram_size, len(word_hashes))):
        np.copyto(
            ngrams[:-step],
            ngrams[:-step] * 0x9E3779B97F4A7C15 + word_hashes[step:],
            where=remaining[:-step] > step,
        )
    return splitmix64(ngrams)
