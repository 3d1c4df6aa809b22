"""Normalize texts into canonical templates by replacing numbers, names and units with typed placeholders.

"Mia drives 12 km" and "Omar drives 7.5 miles" both become `<name> drives <number> <unit>`. Case and punctuation are
dropped. Capitalized words are treated as names unless they appear in one of the word lists.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import lengths_to_offsets
from spendloom.llm.words import (
    Words,
    to_code_points,
    ngram_hashes,
    is_digit,
    is_letter,
    lowercase_code_points,
)

WORD, NUMBER, UNIT, NAME = range(4)

# Minimum number of non-placeholder words per window. Without it, any two numeric tables or name lists would match.
# Windows below the minimum match only on their literal values.
MIN_FIXED_WORDS = 4

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"""

UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters inch inches
    ft foot feet yard yards mile miles mph mg g kg gram grams kilogram kilograms ton tons lb lbs pound pounds oz ounce
    ounces ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days
    week weeks month months year years dollar dollars cent cents euro euros yen usd eur percent degree degrees"""

# Words that often start a sentence and should not be mistaken for names.
COMMON_WORDS = """
    an the this that these those each every all some no if when while after before then there he she it they we you his
    her its their our my how what which who why where in on at for from to of by with as and but or so is are was were
    do does did can find calculate compute solve suppose given let"""


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Split texts into words: runs of letters, or numbers including their decimal and thousands separators."""
    codes, offsets = to_code_points(texts)
    letter, digit = is_letter(codes), is_digit(codes)
    separator = (
        ((codes == ord(".")) | (codes == ord(",")))
        & np.roll(digit, 1)
        & np.roll(digit, -1)
    )
    return codes, Words.of(
        lowercase_code_points(codes),
        offsets,
        letter | digit | separator,
        splits=letter != np.roll(letter, 1),
    )


def _build_word_kind_lookup() -> tuple[np.ndarray, np.ndarray]:
    words = _tokenize_words(pa.array([COMMON_WORDS, NUMBER_WORDS, UNIT_WORDS]))[1]
    order = np.argsort(words.hashes)
    return (
        words.hashes[order],
        np.repeat([WORD, NUMBER, UNIT], np.diff(words.offsets))[order],
    )


_LISTED, _LISTED_KINDS = _build_word_kind_lookup()


@dataclass(frozen=True)
class Templates:
    """The words in a batch of texts, each tagged with its kind."""

    words: Words
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        """Tokenize the texts and classify each word."""
        codes, words = _tokenize_words(texts)
        first = codes[words.starts]
        second = codes[words.starts + 1]
        is_capitalized = (
            (first != lowercase_code_points(first))
            & is_letter(second)
            & (second == lowercase_code_points(second))
        )
        kinds = (NAME * is_capitalized + NUMBER * is_digit(first)).astype(np.uint8)
        # Prefilter on the low 16 bits of the hash so that nearly all words skip the binary search.
        candidates = np.flatnonzero(
            np.isin(
                words.hashes.astype(np.uint16), _LISTED.astype(np.uint16), kind="table"
            )
        )
        positions = np.searchsorted(_LISTED[:-1], words.hashes[candidates])
        is_listed = _LISTED[positions] == words.hashes[candidates]
        kinds[candidates[is_listed]] = _LISTED_KINDS[positions[is_listed]]
        return cls(words, kinds)

    def windows(
        self, widths: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (width, start word indices, hashes) for the eligible windows of each width.

        Name detection relies on capitalization, which a copy may not preserve, so windows that contain names are
        emitted again with the names treated as plain words. Windows that still have too few fixed words are emitted
        with their literal numbers and units, so a verbatim copy matches at every word.
        """
        remaining = self.words.remaining()
        for width in widths:
            starts = np.flatnonzero(remaining >= width)
            min_fixed = MIN_FIXED_WORDS
            for is_fixed in (
                self.kinds == WORD,
                (self.kinds == WORD) | (self.kinds == NAME),
            ):
                n_fixed = (prefix_sums := lengths_to_offsets(is_fixed))[
                    starts + width
                ] - prefix_sums[starts]
                eligible_starts = starts[n_fixed >= min_fixed]
                template = np.where(is_fixed, self.words.hashes, self.kinds)
                yield width, eligible_starts, ngram_hashes(template, remaining, width)[
                    eligible_starts
                ]
                min_fixed = np.maximum(n_fixed + 1, MIN_FIXED_WORDS)
            literal_starts = starts[n_fixed < MIN_FIXED_WORDS]
            if len(literal_starts):
                yield width, literal_starts, ngram_hashes(
                    self.words.hashes, remaining, width
                )[literal_starts]
