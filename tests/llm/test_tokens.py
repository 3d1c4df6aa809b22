"""Test tokenization, packing and token files against the tokenizers library and brute-force results."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from spendloom.llm.arrays import lengths_to_offsets
from spendloom.llm.packing import (
    PackingCosts,
    find_candidate_cuts,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from spendloom.llm.queries import packed_sequences, stored_tokens
from spendloom.llm.token_files import read_token_files, write_token_files
from spendloom.llm.token_format import (
    TokenFile,
    required_bit_width,
    pack_bits,
    unpack_bits,
    write_token_file,
)
from spendloom.llm.tokenizing import TokenEncoder, read_vocabulary, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

EDGE_CASE_FRAGMENTS = [
    *"ab Z.,!'s \n\n\t\r09éßжΣİ=",
    "́",
    "̸",
    " ",
    " ",
    "\x85",
    "東",
    "😀",
    "<|endoftext|>",
    "'ll",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_reference(
    tokenizer: Tokenizer, text: str | None, end_id: int
) -> tuple[int, ...]:
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)


def unpack_token_ids(token_bytes: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(token_bytes, "<u4").tolist())


def encode_texts(encoder: TokenEncoder, texts: list[str]) -> list[tuple[int, ...]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [
        tuple(ids[start:stop].tolist()) for start, stop in itertools.pairwise(offsets)
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("spendloom.llm.tokenizing._PORTION_BYTES", 2000)
    monkeypatch.setattr("spendloom.llm.tokenizing._MEMORY_PIECES", 500)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 25)))
        for _ in range(5000)
    ] + [prose(1, 500)]
    tokenizer = load_reference_tokenizer(name)
    encoder = TokenEncoder(read_vocabulary(tokenizer_path(name)), end_id=7)
    assert encode_texts(encoder, texts) == [
        encode_with_reference(tokenizer, text, 7) for text in texts
    ]


def test_context_dependent_tokenizer_encodes_full_texts():
    tokenizer = load_reference_tokenizer(BYTE_LEVEL)
    tokenizer.normalizer = normalizers.Prepend("start ")
    texts = ["one two, three", "", prose(1, 50)]
    assert encode_texts(TokenEncoder(tokenizer.to_str(), 0), texts) == [
        encode_with_reference(tokenizer, text, 0) for text in texts
    ]


@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(segments):
    positions = list(itertools.accumulate(length for length, _ in segments))
    penalties = dict(zip(positions, (penalty for _, penalty in segments), strict=True))

    def compute_cost(cuts) -> float:
        return sum(
            6 - (b - a) + penalties[b] if b - a <= 6 else float("inf")
            for a, b in itertools.pairwise(cuts)
        )

    candidates = (
        inner_cuts
        for size in range(len(positions))
        for inner_cuts in itertools.combinations(positions[:-1], size)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), 6)
    ) == min(compute_cost([0, *c, positions[-1]]) for c in candidates)


def test_only_long_sentences_may_be_truncated():
    costs = PackingCosts(
        window=100, split_penalty=3, truncation_penalty=10, truncation_step=8
    )
    positions, penalties = find_candidate_cuts(
        np.array([10, 40]), np.array([4, 10, 30]), costs
    )
    assert dict(zip(positions, penalties, strict=True)) == {
        4: 3,
        10: 0,
        18: 10,
        26: 10,
        30: 3,
        40: 0,
    }


def test_packing_emits_each_token_once_in_order(spark):
    def collect_segments(num_partitions: int):
        docs_df = documents(
            spark,
            EDGE_CASE_ROWS[::-1] if num_partitions == 1 else EDGE_CASE_ROWS,
            num_partitions,
        )
        segments_df = pack_documents(
            docs_df,
            tokenizer_path(BYTE_LEVEL),
            1,
            PackingCosts(window=128),
            block_bytes=700,
        )
        return sorted(
            segments_df.collect(),
            key=lambda segment: (segment.sequence_id, segment.offset),
        )

    segments = collect_segments(3)
    tokenizer = load_reference_tokenizer(BYTE_LEVEL)
    rebuilt_docs = []
    sequence_lengths = defaultdict(int)
    for segment in segments:
        if segment.start == 0:
            rebuilt_docs.append([segment.doc_id, (), segment.doc_tokens])
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][1]),
        )
        assert segment.offset == sequence_lengths[
            segment.sequence_id
        ] and segment.length == len(unpack_token_ids(segment.ids))
        rebuilt_docs[-1][1] += unpack_token_ids(segment.ids)
        sequence_lengths[segment.sequence_id] += segment.length
    expected = [
        (doc_id, ids := encode_with_reference(tokenizer, text, 1), len(ids))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, rebuilt_docs)) == Counter(expected)
    assert [doc_id for doc_id, _, _ in rebuilt_docs] == [
        None,
        None,
        -(2**63),
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        2**63 - 1,
    ]
    assert max(sequence_lengths.values()) <= 128
    assert collect_segments(1) == segments


def test_sequences_end_at_sentence_boundaries_and_are_padded(spark):
    text = "The cat sat on the mat. It weighed 3.5 kilos in all. " * 12
    segments_df = pack_documents(
        documents(spark, [(1, text.strip())]),
        tokenizer_path(BYTE_LEVEL),
        50256,
        PackingCosts(28),
    )
    sequences = (
        build_padded_sequences(segments_df, window=28, pad_id=300)
        .orderBy("sequence_id")
        .collect()
    )
    decoded = [
        load_reference_tokenizer(BYTE_LEVEL).decode(
            unpack_token_ids(row.ids)[: sum(row.lengths)]
        )
        for row in sequences
    ]
    assert "".join(decoded) == text.strip() and all(
        part.endswith(("mat.", "all.")) for part in decoded
    )
    assert all(
        unpack_token_ids(row.ids)[sum(row.lengths) :]
        == (300,) * (28 - sum(row.lengths))
        for row in sequences
    )


@settings(deadline=None)
@given(st.integers(1, 32), st.integers(0, 200), st.integers(0, 99))
def test_bit_packing_is_lsb_first_and_round_trips(bits, count, seed):
    ids = np.random.default_rng(seed).integers(0, 2**bits, count, np.uint32)
    packed = pack_bits(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(token) << bits * position for position, token in enumerate(ids)
    )
    assert len(packed) == -(-count // 64) * 8 * bits
    assert unpack_bits(packed, bits)[:count].tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [
        required_bit_width(size) for size in (1, 2, 3, 32_000, 32_768, 32_769, 100_000)
    ] == [1, 1, 2, 15, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_range_read_uses_only_overlapping_blocks():
    ids = np.arange(1000, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    write_token_file(
        sink,
        pa.array([5, None, 9]),
        ids,
        lengths_to_offsets([1, 299, 700]),
        bits=11,
        block_ids=128,
    )
    # Deliberately corrupt the last block.
    token_file = TokenFile(pa.BufferReader(sink.getvalue().to_pybytes()[:-1] + b"\xff"))
    assert token_file.doc_ids.to_pylist() == [5, None, 9] and token_file.document(
        1
    ).tolist() == list(range(1, 300))
    assert (
        token_file.ids(127, 896).tolist() == list(range(127, 896))
        and len(token_file.ids(256, 256)) == 0
    )
    with pytest.raises(ValueError, match="Block 7"):
        token_file.document(2)
    with pytest.raises(IndexError):
        token_file.ids(990, 1001)


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    output_dir = str(tmp_path / "token files")
    tokenizer = load_reference_tokenizer(WORD_LEVEL)
    manifest_df = write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        output_dir,
        tokenizer_path(WORD_LEVEL),
        2,
        file_bytes=600,
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert manifest_df.count() == len(list(tmp_path.glob("token files/*.bin*"))) > 3
    assert Counter((row.doc_id, unpack_token_ids(row.ids)) for row in rows) == Counter(
        (doc_id, encode_with_reference(tokenizer, text, 2))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.start for row in rows] == lengths_to_offsets(
        [row.n_tokens for row in rows]
    )[:-1].tolist()
    assert [row.doc_id for row in rows[2:]] == sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, EDGE_CASE_ROWS), output_dir, tokenizer_path(WORD_LEVEL), 2
        )


def test_read_token_files_requires_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(BYTE_LEVEL), 1).collect()
        == []
    )
    write_token_files(
        documents(spark, []), str(tmp_path / "out"), tokenizer_path(WORD_LEVEL), 2
    )
    assert read_token_files(spark, str(tmp_path / "out")).collect() == []


def test_sample_corpus_packs_efficiently_and_checksums_match(spark, samples):
    data_dir = str(samples / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )

    def compute_checksum(ids) -> int:
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    segments, tokenizer = packed_sequences(
        spark, data_dir
    ).collect(), load_reference_tokenizer(BYTE_LEVEL)
    for segment in segments:
        assert segment.ids_crc32 == compute_checksum(
            encode_with_reference(tokenizer, texts[segment.doc_id], 1)[segment.start :][
                : segment.length
            ]
        )
    assert sum(segment.length for segment in segments) > 0.98 * 2048 * len(
        {segment.sequence_id for segment in segments}
    )
    tokenizer = load_reference_tokenizer(WORD_LEVEL)
    stored_checksums = {
        row.doc_id: row.ids_crc32 for row in stored_tokens(spark, data_dir).collect()
    }
    assert stored_checksums == {
        doc_id: compute_checksum(encode_with_reference(tokenizer, text, 2))
        for doc_id, text in texts.items()
    }
