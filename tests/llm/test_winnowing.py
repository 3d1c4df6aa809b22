"""Test winnowing fingerprints against a sequential reference implementation."""

import random
import re

import pytest
import xxhash

from spendloom.llm.winnowing import (
    fingerprint,
    build_fingerprint_index,
    fingerprint_similarity,
    format_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan, prose


def compute_reference_fingerprints(
    text: str, gram: int, window: int
) -> list[tuple[int, int]]:
    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 64 - bits) % 2**64

    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), seed=42)
        for word in re.findall(r"\w+", text.lower())
    ]
    word_hashes += [0] * (gram - len(word_hashes)) * bool(word_hashes)
    ngram_hashes, rolling_hash = [], 0
    for position, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (
                rotate_left(word_hashes[position - gram], gram)
                if position >= gram
                else 0
            )
        )
        if position >= gram - 1:
            ngram_hashes.append(rolling_hash - 2**64 * (rolling_hash >= 2**63))
    starts = range(max(len(ngram_hashes) - window + 1, bool(ngram_hashes)))
    windows = (range(start, min(start + window, len(ngram_hashes))) for start in starts)
    selected_positions = {
        min(positions, key=lambda position: (ngram_hashes[position], -position))
        for positions in windows
    }
    return [
        (position, ngram_hashes[position]) for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (1, 1), (2, 5), (3, 3)])
def test_fingerprints_match_rolling_hash_reference(spark, gram, window):
    rng = random.Random(gram)
    texts_with_hash_ties = [
        " ".join(rng.choices("ab", k=length)) for length in range(40)
    ]
    texts = [
        *texts_with_hash_ties,
        "same " * 30,
        *(prose(seed, 3 * seed) for seed in range(30)),
    ]
    rows = (
        documents(spark, enumerate(texts))
        .select("text", fingerprint("text", gram, window))
        .collect()
    )
    for text, entries in rows:
        assert list(map(tuple, entries)) == compute_reference_fingerprints(
            text, gram, window
        )


def test_shared_twelve_word_passage_matches_at_expected_offset(spark):
    rows = []
    for n in range(1, 40):
        passage = prose(1000 + n, 12)
        rows += [
            (n, f"{prose(n, n)} {passage} {prose(50 + n, 20)}"),
            (-n, f"{prose(99 + n, 7)}, {passage.upper()}"),
        ]
    positions = {
        (row.doc_id, row.hash): row.position
        for row in build_fingerprint_index(documents(spark, rows)).collect()
    }
    for n in range(1, 40):
        shared_hashes = [
            ngram_hash
            for doc_id, ngram_hash in positions
            if doc_id == n and (-n, ngram_hash) in positions
        ]
        offsets = {
            positions[n, ngram_hash] - positions[-n, ngram_hash]
            for ngram_hash in shared_hashes
        }
        assert offsets == {n - 7}


def test_similarity_reflects_text_overlap(spark):
    text, other_text = prose(1, 900), prose(2, 900)
    pairs = [
        (text, text.upper()),
        (text, text[:3000] + other_text[3000:]),
        (text, other_text),
        (None, ""),
        (None, "a"),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, ("東京都に住む", "東京 都に 住む")], "a string, b string"
    )
    similarities = pairs_df.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    ).collect()
    full_overlap, partial_overlap, unrelated, both_empty, one_empty, unspaced = (
        row[0] for row in similarities
    )
    assert (full_overlap, unrelated, both_empty, one_empty, unspaced) == (
        1,
        0,
        1,
        0,
        1,
    ) and 0.35 < partial_overlap < 0.6


def test_fingerprints_edge_cases_without_python_udfs_or_shuffle(spark):
    fingerprints_df = documents(spark, EDGE_CASE_ROWS).select(
        "doc_id", format_fingerprint(fingerprint("text")).alias("written")
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas|Exchange", get_physical_plan(fingerprints_df)
    )
    rows = fingerprints_df.collect()
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and rows[0] == rows[1]
        and {row.written for row in rows[4:7]} == {""}
    )
    assert int(rows[9].written.split()[-1].split(":")[0]) >= 30_000 - 12
    assert build_fingerprint_index(documents(spark, [])).collect() == []
