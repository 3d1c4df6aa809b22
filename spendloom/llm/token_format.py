"""Bit-packed token file format that uses the minimum bit width for the vocabulary. All numbers are little-endian.

    header            magic bytes, bits per id, ids per block, document count and block count
    doc ids           int64 per document, then a null mask with one byte per document (1 = null)
    document offsets  int64: the token offset of each document, then the total token count
    block offsets     int64: the byte offset of each block relative to the first, then the end of the last block
    checksums         uint32: the CRC-32 of each block
    blocks            token ids, least significant bit first; the last block is zero-padded to a multiple of 64 ids

The offsets let a reader fetch and unpack only the blocks that contain a requested range of ids.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import lengths_to_offsets
from spendloom.llm.tokenizing import ID_TYPE

BLOCK_IDS = 1 << 16

_MAGIC = b"PACKIDS1"
_HEADER_FORMAT = "<8sIIQQ"

# A group of 64 ids fills exactly `bits` 64-bit words, so each lane has the same shift in every group.
_LANES = 64


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id below `vocabulary_size`."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into `bits` bits each, zero-padding to a multiple of 64 ids."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit into {bits} bits")
    groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    words = np.zeros((len(groups), bits), "<u8")
    for lane in range(_LANES):
        word_index, shift = divmod(lane * bits, 64)
        words[:, word_index] |= groups[:, lane] << shift
        if shift + bits > 64:
            words[:, word_index + 1] |= groups[:, lane] >> (64 - shift)
    return words.tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the output of `pack_bits` into ids, including the padding."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    word_indices, shifts = np.divmod(np.arange(_LANES, dtype=np.uint64) * bits, 64)
    groups = words.take(word_indices.astype(np.intp), axis=1) >> shifts
    split_lanes = np.flatnonzero(shifts + bits > 64)
    groups[:, split_lanes] |= words[:, word_indices[split_lanes] + 1] << (
        64 - shifts[split_lanes]
    )
    return (groups & ((1 << bits) - 1)).astype(ID_TYPE).ravel()


def write_token_file(
    sink: pa.NativeFile,
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    bits: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write documents to `sink` as a token file. `offsets` marks the document boundaries in `ids`."""
    blocks = [
        pack_bits(ids[start : start + block_ids], bits)
        for start in range(0, len(ids), block_ids)
    ]
    sink.write(
        struct.pack(_HEADER_FORMAT, _MAGIC, bits, block_ids, len(doc_ids), len(blocks))
    )
    sink.write(np.asarray(doc_ids.fill_null(0), "<i8").tobytes())
    sink.write(np.asarray(doc_ids.is_null(), "u1").tobytes())
    sink.write(offsets.astype("<i8").tobytes())
    sink.write(
        lengths_to_offsets([len(block) for block in blocks]).astype("<i8").tobytes()
    )
    sink.write(np.array([zlib.crc32(block) for block in blocks], "<u4").tobytes())
    sink.writelines(blocks)


class TokenFile:
    """Random-access reader for an open token file, such as `pyarrow.memory_map(path)`. Requires no Spark session."""

    def __init__(self, source: pa.NativeFile) -> None:
        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                source.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        header = source.read(struct.calcsize(_HEADER_FORMAT))
        magic, self.bits, self._block_ids, num_docs, num_blocks = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token file")
        self.doc_ids = pa.array(
            read_array(num_docs, "<i8"), mask=read_array(num_docs, "?")
        )
        self.offsets = read_array(num_docs + 1, "<i8")
        block_offsets = read_array(num_blocks + 1, "<i8")
        self._checksums = read_array(num_blocks, "<u4")
        self._block_offsets = (block_offsets + source.tell()).tolist()
        self._source = source

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions `[start, stop)`."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"The file has no ids from {start} up to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(index)
            for index in range(first_block, -(-stop // self._block_ids))
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *blocks])[
            offset : offset + stop - start
        ]

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at the given zero-based index."""
        return self.ids(self.offsets[index], self.offsets[index + 1])

    def _block(self, index: int) -> np.ndarray:
        start, end = self._block_offsets[index : index + 2]
        packed = self._source.read_at(end - start, start)
        if zlib.crc32(packed) != self._checksums[index]:
            raise ValueError(f"Block {index} of the token file is damaged")
        return unpack_bits(packed, self.bits)[: self._block_ids]
