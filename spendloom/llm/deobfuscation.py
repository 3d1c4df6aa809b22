"""Text deobfuscation with a noisy-channel model.

The input is modeled as plain text that a channel has obfuscated with homoglyphs (`1d10t`), spacing (`i d i o t`) or
repetition (`idiooot`). Each observed character has a few candidate decodings, each with a channel cost, and together
they form a lattice. Viterbi decoding finds the minimum-cost path under the channel and a character 4-gram model of the
corpus. All costs are negative log probabilities (natural log).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendloom.llm.arrays import (
    bytes_to_texts,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    texts_to_bytes,
)
from spendloom.llm.tables import select_document_texts, aggregate_cell_counts
from spendloom.llm.words import (
    to_code_points,
    is_digit,
    is_letter,
    lowercase_code_points,
)

# Candidate letters for each symbol: leetspeak, masked vowels, and Cyrillic and Greek homoglyphs of Latin letters.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "!": "i",
        "|": "il",
        "+": "t",
        "(": "c",
        "€": "e",
        "*": "aeiou",
    },
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ο": "o",
    },
}
SEPARATORS = " .-_*/"
INVISIBLE_CHARS = "­​‌‍⁠﻿"

# The model has 32 symbols: the word boundary, a to z, and five buckets for all other letters.
_ORDER, _BITS, _GAP = 4, 5, 0
_NUM_STATES = 1 << _BITS * (_ORDER - 1)
_DROPPED = -1
_LOOK_ALIKE, _SEPARATOR, _INVISIBLE = 1, 2, 4

# Longer runs of non-whitespace characters are decoded in segments of this length.
_SEGMENT_LENGTH = 96

# Number of lattice arcs decoded per batch. Bounds the memory needed for backtracking.
_ARCS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class NoisyChannelCosts:
    """Channel cost of each way to decode an observed character."""

    look_alike: float = 1.5
    look_alike_at_edge: float = 5.0
    symbol_inside_word: float = 6.0
    doubled_letter: float = 4.0
    stretched_letter: float = 0.1
    spacing: float = 0.2
    separator_inside_word: float = 7.0


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the model symbol and character class flags for the Basic Multilingual Plane."""
    codes = np.arange(0x10000)
    lower = lowercase_code_points(codes)
    symbols = np.where(
        lower <= ord("z"), lower - ord("a") + 1, 27 + lower % 5
    ) * is_letter(codes)
    chars_by_flag = {
        _LOOK_ALIKE: HOMOGLYPHS,
        _SEPARATOR: SEPARATORS,
        _INVISIBLE: INVISIBLE_CHARS,
    }
    flags = sum(
        flag * np.isin(lower, list(map(ord, characters)))
        for flag, characters in chars_by_flag.items()
    )
    return symbols.astype(np.int32), flags.astype(np.uint8)


_SYMBOLS, _FLAGS = _build_character_tables()


def _ngram_indices(texts: pa.Array) -> np.ndarray:
    """Return the index of the 4-gram ending at each letter and word end. Context resets at word boundaries."""
    symbols = _SYMBOLS.take(to_code_points(texts)[0], mode="clip")
    indices = symbols.copy()
    in_word = symbols[:-1] != _GAP
    for _ in range(1, _ORDER):
        indices[1:] = indices[:-1] * in_word << _BITS | symbols[1:]
    return indices[indices != 0]


def _may_be_obfuscated(words: pa.Array) -> np.ndarray:
    """Return a mask of words with a repeated letter or an ambiguous symbol. Other words have only one lattice path."""
    codes, offsets = to_code_points(words)
    flags = _FLAGS.take(codes, mode="clip")
    symbols = _SYMBOLS.take(codes, mode="clip")
    before_letter = (symbols[1:] != _GAP) & (
        (symbols[1:] == symbols[:-1]) | (flags[:-1] != 0)
    )
    return np.logical_or.reduceat(
        before_letter | (flags[:-1] & (_LOOK_ALIKE | _INVISIBLE) != 0), offsets[:-1]
    )


@dataclass(frozen=True)
class Restorer:
    """Decoder combining a character 4-gram model (the cost of each symbol given the previous three) and a channel."""

    costs: np.ndarray
    channel: NoisyChannelCosts = NoisyChannelCosts()

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Restorer":
        """Build a model from 4-gram counts, smoothed by Witten-Bell interpolation with lower-order n-grams."""
        vocab_size = 1 << _BITS
        probs = np.full((1, vocab_size), 1 / vocab_size)
        for context_length in range(_ORDER):
            ngram_counts = counts.reshape(
                -1, vocab_size**context_length, vocab_size
            ).sum(axis=0)
            num_types = np.maximum((ngram_counts > 0).sum(axis=1, keepdims=True), 1)
            backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
            probs = (ngram_counts + num_types * backoff_probs) / (
                ngram_counts.sum(axis=1, keepdims=True) + num_types
            )
        costs = -np.log(probs.ravel()).astype(np.float32)
        costs[_GAP] = 0
        return cls(costs)

    def restored_words(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's most likely decoding in `split_words` format. Each distinct token is decoded once."""
        tokens = split_words(texts)
        vocab = tokens.values.dictionary
        needs_decoding = pa.array(_may_be_obfuscated(vocab))
        decoded = pc.replace_with_mask(
            vocab, needs_decoding, self._decode(vocab.filter(needs_decoding))
        )
        return pa.ListArray.from_arrays(
            tokens.offsets,
            pa.DictionaryArray.from_arrays(tokens.values.indices, decoded),
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text. Unobfuscated words are unchanged."""
        words = self.restored_words(texts)
        data, offsets = texts_to_bytes(words.values.dictionary_decode())
        return bytes_to_texts(data, offsets[words.offsets])

    def _decode(self, words: pa.Array) -> pa.Array:
        codes, offsets = to_code_points(words)
        positions, output_codes, cost = self._lattice(codes)
        arc_offsets = lengths_to_offsets(np.bincount(positions, minlength=len(codes)))
        word_idx = parent_indices(offsets)
        bounds = np.append(
            np.flatnonzero(
                (np.arange(len(codes)) - offsets[word_idx]) % _SEGMENT_LENGTH == 0
            ),
            len(codes),
        )
        is_ambiguous = np.diff(arc_offsets[bounds]) > np.diff(bounds)
        starts = bounds[:-1][is_ambiguous]
        stops = bounds[1:][is_ambiguous]
        result = codes.copy()
        for lo, hi in pairwise(
            run_offsets(arc_offsets[starts] // _ARCS_PER_BATCH).tolist()
        ):
            arcs = self._viterbi(
                starts[lo:hi], stops[lo:hi], arc_offsets, output_codes, cost
            )
            result[positions[arcs]] = output_codes[arcs]
        keep_mask = result != _DROPPED
        joined = result[keep_mask].tobytes().decode("utf-32-le")
        spans = pairwise(lengths_to_offsets(keep_mask)[offsets].tolist())
        return pa.array(
            [joined[start : stop - 1] for start, stop in spans], pa.large_string()
        )

    def _lattice(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lattice arcs in text order: position, output code point (or `_DROPPED`) and channel cost."""
        channel = self.channel
        lower = lowercase_code_points(codes)
        letter = is_letter(codes)
        digit = is_digit(codes)
        flags = _FLAGS.take(codes, mode="clip")
        homoglyph, separator, invisible = (
            flags & flag != 0 for flag in (_LOOK_ALIKE, _SEPARATOR, _INVISIBLE)
        )
        wordlike = letter | homoglyph
        prev_wordlike = np.roll(wordlike, 1)
        next_wordlike = np.roll(wordlike, -1)
        word_char = wordlike & ~separator
        isolated = word_char & ~np.roll(word_char, 1) & ~np.roll(letter | digit, -1)
        spacing = separator & np.roll(isolated, 1) & np.roll(isolated, -1)
        # Only decode symbols as letters in words that contain a real letter, so numbers and prices are preserved.
        word_offsets = run_offsets(wordlike | spacing)
        letters_before = lengths_to_offsets(letter)
        word_idx = parent_indices(word_offsets)
        has_letter_before = (
            letters_before[:-1] > letters_before[word_offsets[:-1]][word_idx]
        )
        has_letter_after = (
            letters_before[1:] < letters_before[word_offsets[1:]][word_idx]
        )
        is_candidate = homoglyph & (has_letter_before | has_letter_after)
        in_word = is_candidate & (digit | has_letter_after & (codes != ord("(")))
        repeat = letter & (lower == np.roll(lower, 1))
        stretched = repeat & (np.roll(repeat, 1) | np.roll(repeat, -1))
        rules = [
            (~in_word | letter, codes, 0.0),
            (in_word & ~letter, codes, channel.symbol_inside_word),
            (repeat & ~stretched, _DROPPED, channel.doubled_letter),
            (
                stretched | in_word & ~letter & (codes == np.roll(codes, 1)),
                _DROPPED,
                channel.stretched_letter,
            ),
            (spacing, _DROPPED, channel.spacing),
            (
                separator
                & prev_wordlike
                & next_wordlike
                & ~spacing
                & (codes != ord(" ")),
                _DROPPED,
                channel.separator_inside_word,
            ),
            (invisible & prev_wordlike, _DROPPED, 0.0),
        ]
        arcs = [
            (np.flatnonzero(mask), np.broadcast_to(code, mask.shape)[mask], cost)
            for mask, code, cost in rules
        ]
        candidates = np.flatnonzero(is_candidate)
        for symbol, letters in HOMOGLYPHS.items():
            symbol_positions = candidates[lower[candidates] == ord(symbol)]
            cost = np.where(
                in_word[symbol_positions],
                channel.look_alike,
                channel.look_alike_at_edge,
            )
            arcs.extend(
                (symbol_positions, ord(replacement), cost) for replacement in letters
            )
        positions, output_codes, cost = map(
            np.concatenate,
            zip(*(np.broadcast_arrays(*arc) for arc in arcs), strict=True),
        )
        order = np.argsort(positions, kind="stable")
        return positions[order], output_codes[order], cost[order]

    def _viterbi(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        arc_offsets: np.ndarray,
        output_codes: np.ndarray,
        arc_costs: np.ndarray,
    ) -> np.ndarray:
        """Return the arcs on each segment's minimum-cost path. Each step advances all segments by one character."""
        segment = np.arange(len(starts))
        state, cost, backpointer = (
            np.zeros_like(segment),
            np.zeros(len(segment)),
            segment,
        )
        steps = []
        while len(segment):
            position = starts[segment] + len(steps)
            fan_out = arc_offsets[position + 1] - arc_offsets[position]
            arc = ranges(arc_offsets[position], fan_out)
            segment, state, cost, backpointer = (
                np.repeat(values, fan_out)
                for values in (segment, state, cost, backpointer)
            )
            symbol = _SYMBOLS.take(output_codes[arc], mode="clip")
            dropped = output_codes[arc] == _DROPPED
            ngram = state << _BITS | symbol
            cost = cost + arc_costs[arc] + np.where(dropped, 0, self.costs[ngram])
            state = np.where(
                dropped, state, np.where(symbol == _GAP, 0, ngram % _NUM_STATES)
            )
            ended = starts[segment] + len(steps) + 1 == stops[segment]
            # Keep only the minimum-cost path per (segment, state), or per segment once it has ended.
            best = _argmin_by_key(
                segment * _NUM_STATES + np.where(ended, 0, state), cost
            )
            steps.append((arc[best], backpointer[best], np.flatnonzero(ended[best])))
            backpointer = np.flatnonzero(~ended[best])
            segment, state, cost = (
                values[best[backpointer]] for values in (segment, state, cost)
            )
        best_arcs = [path := np.zeros(0, np.int64)]
        for arc, backpointer, path_ends in reversed(steps):
            path = np.concatenate((path, path_ends))
            best_arcs.append(arc[path])
            path = backpointer[path]
        return np.concatenate(best_arcs)


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, breaking ties by first occurrence."""
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    minima = np.flatnonzero(
        costs[order]
        == np.repeat(np.minimum.reduceat(costs[order], offsets[:-1]), np.diff(offsets))
    )
    return order[minima[np.searchsorted(minima, offsets[:-1])]]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text after whitespace into a list of dictionary-encoded tokens.

    A run of single characters may be a spaced-out word, so there is no split within it or immediately after it.
    """
    data, text_offsets = texts_to_bytes(texts)
    is_boundary = np.concatenate(([False], data <= ord(" ")))
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    single_char = (pc.utf8_length(bytes_to_texts(data, offsets)).to_numpy() == 2) & (
        data[offsets[1:] - 1] == ord(" ")
    )
    single_char[np.searchsorted(offsets, text_offsets[text_offsets > 0]) - 1] = False
    is_boundary[
        offsets[1:][single_char & (np.roll(single_char, 1) | np.roll(single_char, -1))]
    ] = False
    offsets = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_offsets),
        bytes_to_texts(data, offsets).dictionary_encode(),
    )


def fit_restorer(docs: DataFrame) -> Restorer:
    """Fit the character model on all document texts. An empty corpus gives a uniform distribution over symbols."""
    return Restorer.from_counts(
        aggregate_cell_counts(
            select_document_texts(docs), _ngram_indices, _NUM_STATES << _BITS
        )
    )
