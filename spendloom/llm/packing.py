"""Pack documents into training sequences in order, choosing minimum-cost cut points.

The cost of a sequence is its padding, plus a penalty if it ends mid-document or a higher penalty if it ends
mid-sentence. Dynamic programming finds the optimal cuts for each block of consecutive documents.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from spendloom.llm.arrays import to_binary_array, ranges
from spendloom.llm.slices import Block, map_blocks
from spendloom.llm.tokenizing import ID_TYPE, TokenEncoder, read_vocabulary

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_SENTENCE_END_PATTERN = re.compile(r"""(?:[.!?…。！？]["'”’)\]]* ?|\n)\Z""")


@dataclass(frozen=True)
class PackingCosts:
    """Sequence length and cut penalties, measured in padding tokens.

    A sentence that would cost more to pad for than to truncate may be cut every `truncation_step` tokens.
    """

    window: int = 2048
    split_penalty: int = 8
    truncation_penalty: int = 48
    truncation_step: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.window, self.truncation_step) < 1
            or min(self.split_penalty, self.truncation_penalty) < 0
        ):
            raise ValueError(
                "The window and the step must be positive, and no penalty negative"
            )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cuts, from 0 to the last position, that minimize total padding plus penalties.

    `positions` must be ascending, with adjacent positions at most `window` apart.

    Cutting at p after q costs cost(q) + window - (p - q) + penalty(p), so the best q is the one within a window of p
    that minimizes cost(q) + q. A monotonic queue tracks this sliding-window minimum in amortized constant time per
    step. Ties are broken in favor of the latest q.
    """
    queue = deque([(0, 0)])
    predecessors = {}
    for position, penalty in zip(positions, penalties, strict=True):
        while position - queue[0][1] > window:
            queue.popleft()
        min_value, predecessors[position] = queue[0]
        value = min_value + window + penalty
        while queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position))
    cuts = [positions[-1]]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def find_candidate_cuts(
    document_ends: np.ndarray, sentence_ends: np.ndarray, costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a sequence may end, in ascending order, and the penalty for each."""
    penalties = np.full(document_ends[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = costs.split_penalty
    penalties[document_ends] = 0
    ends = np.flatnonzero(penalties >= 0)
    lengths = np.diff(ends, prepend=0)
    step = min(costs.truncation_step, costs.window)
    n_cuts = np.where(
        lengths > min(costs.truncation_penalty, costs.window), (lengths - 1) // step, 0
    )
    penalties[
        np.repeat(ends - lengths, n_cuts) + step * ranges(np.ones_like(n_cuts), n_cuts)
    ] = costs.truncation_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


@dataclass(frozen=True)
class _Sentences:
    """Lookup tables for sentence boundary detection, indexed by token id."""

    closes: np.ndarray
    ends_with_gap: np.ndarray
    begins_with_gap: np.ndarray

    @classmethod
    def of(cls, vocabulary: str) -> "_Sentences":
        tokenizer = Tokenizer.from_str(vocabulary)
        texts = [
            tokenizer.decode([token]).replace("</w>", " ")
            for token in range(tokenizer.get_vocab_size())
        ]
        return cls(
            np.array([bool(_SENTENCE_END_PATTERN.search(text)) for text in texts]),
            np.array([text.endswith(tuple(" \n。！？")) for text in texts]),
            np.array([text.startswith(" ") for text in texts]),
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions after a line break, or after terminal punctuation followed by whitespace."""
        terminators = np.flatnonzero(self.closes.take(ids[:-1], mode="clip"))
        is_boundary = self.ends_with_gap.take(ids[terminators], mode="clip")
        is_boundary |= self.begins_with_gap.take(ids[terminators + 1], mode="clip")
        return terminators[is_boundary] + 1


def _build_piece_batch(
    block_id: int,
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    cuts: np.ndarray,
) -> pa.RecordBatch:
    bounds = np.union1d(offsets, cuts)
    starts = bounds[:-1]
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": (block_id << 32) + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": to_binary_array(ids, bounds),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    costs: PackingCosts = PackingCosts(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each document ends with `end_id`, and no tokens are dropped. A piece has its `doc_id`, its `start` within that
    document's `doc_tokens`, its `length`, its `offset` in sequence `sequence_id`, and its `ids` as little-endian 32-bit
    integers. Sequence ids increase with `doc_id` but are not consecutive.

    Each block of `block_bytes` of text is packed independently, which costs at most one partially filled sequence per
    block. Empty or null text is encoded as a single end id. Null doc ids sort first, ties on `doc_id` are broken by a
    hash of the text, and duplicate rows are kept.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    sentence_detector = _Sentences.of(vocabulary)

    def pack_blocks(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(vocabulary, end_id)
        for block_id, batch in blocks:
            ids, offsets = encoder.encode(batch["text"])
            positions, penalties = find_candidate_cuts(
                offsets[1:], sentence_detector.ends(ids), costs
            )
            cuts = find_optimal_cuts(
                positions.tolist(), penalties.tolist(), costs.window
            )
            yield _build_piece_batch(
                block_id, batch["doc_id"], ids, offsets, np.array(cuts)
            )

    return map_blocks(docs, pack_blocks, _PIECE_SCHEMA, block_bytes)


def build_padded_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate each sequence's pieces, returning its `ids` padded to `window` and the `lengths` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        window * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )
