"""Encode texts as token ids using a vocabulary file from the `tokenizers` library.

Most tokenizers never merge across word boundaries. For those, texts are split into segments at word boundaries and
the results are cached, so each distinct segment is encoded once per task. This gives the same ids several times faster.
"""

import os
import re
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spendloom.llm.arrays import (
    bytes_to_texts,
    lengths_to_offsets,
    iter_batch_slices,
    ranges,
    texts_to_bytes,
)

ID_TYPE = np.dtype("<u4")

# The encoder's batch size in bytes, and the segment and id counts above which its cache is cleared.
_PORTION_BYTES = 1 << 20
_MEMORY_PIECES = 1_000_000
_MAX_CACHED_IDS = 8_000_000

# Splitting is disabled unless the tokenizer encodes this text identically with and without it.
_PROBE_TEXT = "It's  one, two...\n\nÉté 12,345.6!? (a) b:\tc;\r\n  d\u00a0 e \n f.g\nThe größte жук\nend.\n"


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_LETTER_MASK = _build_byte_mask(string.ascii_letters)
_VISIBLE_MASK = _build_byte_mask(
    string.ascii_letters + string.digits + string.punctuation
)
_WHITESPACE_MASK = _build_byte_mask(" \n")
_DELIMITER_MASK = _build_byte_mask(" \n.,;:!?")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file. Its content is serialized with the tasks, so executors do not need the file."""
    return Path(path).read_text("utf-8")


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find segment boundaries: between texts, before a delimiter that ends a word, and after a single newline."""
    positions = np.flatnonzero(_DELIMITER_MASK.take(data[2:-1])) + 2
    prev_bytes = data[positions - 1]
    # Two-byte UTF-8 characters with a lead byte from C3 to DF are never whitespace.
    follows_visible = _VISIBLE_MASK[prev_bytes] | (
        (data[positions - 2] >= 0xC3) & (data[positions - 2] <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = _LETTER_MASK[prev_bytes] | (
        follows_visible & _WHITESPACE_MASK[data[positions]]
    )
    newlines = positions[is_boundary[positions] & (data[positions] == ord("\n"))]
    is_boundary[newlines[_LETTER_MASK[data[newlines + 1]]] + 1] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class TokenEncoder:
    """Encodes texts as token ids within one task. Special token strings in the input are encoded as ordinary text."""

    def __init__(self, vocabulary: str, end_id: int) -> None:
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._model_spelling()
        self._plain_word = re.compile(
            f" ?[{''.join(map(chr, self._spelling)).replace(' ', '')}a]+"
        )
        self._may_cut = True
        self._forget()
        self._may_cut = self.encode(pa.array([_PROBE_TEXT]))[0][
            :-1
        ].tolist() == self._whole(_PROBE_TEXT)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, with `end_id` appended to each text."""
        ids, lengths = zip(
            *(
                self._encode(texts[batch])
                for batch in iter_batch_slices(texts, _PORTION_BYTES)
            ),
            strict=True,
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = texts_to_bytes(texts)
        boundaries = (
            _piece_offsets(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        segments = bytes_to_texts(data, boundaries).dictionary_encode()
        starts, lengths = self._remembered(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        starts = starts[segments.indices]
        lengths = lengths[segments.indices]
        ids = np.frombuffer(self._ids, np.uint32)[ranges(starts, lengths)].astype(
            ID_TYPE, copy=False
        )
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _forget(self) -> None:
        self._ids = array("I")
        self._spans: dict[str, int] = {}

    def _remembered(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode and cache any new segments, then return each segment's start and length in the id cache."""
        if len(self._spans) > _MEMORY_PIECES or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        spans = np.array(
            [self._spans.get(segment, -1) for segment in segments], np.int64
        )
        cache_misses = [segments[index] for index in np.flatnonzero(spans < 0).tolist()]
        new_spans = []
        for ids in self._each(cache_misses):
            new_spans.append(len(self._ids) << 32 | len(ids))
            self._ids.fromlist(ids)
        self._spans.update(zip(cache_misses, new_spans, strict=True))
        spans[spans < 0] = new_spans
        return spans >> 32, spans & 0xFFFFFFFF

    def _each(self, segments: list[str]) -> Iterator[list[int]]:
        """Yield each segment's ids. Plain words skip normalization and pre-tokenization, which dominate the runtime."""
        tokenize = self._tokenizer.model.tokenize
        for segment in segments:
            if self._may_cut and self._plain_word.fullmatch(segment):
                yield [
                    token.id for token in tokenize(segment.translate(self._spelling))
                ]
            else:
                yield self._whole(segment)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _model_spelling(self) -> dict[int, str]:
        """Map a leading space and each non-splitting Latin, Greek or Cyrillic letter to its pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        letters = {
            code: preprocess(f"a{chr(code)}a")
            for code in range(0x500)
            if chr(code).isalpha()
        }
        return {
            code: words[0][1:-1] for code, words in letters.items() if len(words) == 1
        } | {32: preprocess(" a")[0][:-1]}
