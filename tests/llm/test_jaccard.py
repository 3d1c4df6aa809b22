"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from spendloom.llm.arrays import lengths_to_offsets
from spendloom.llm.count_tree import CountTree, TokenSets
from spendloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spendloom.llm.queries import jaccard_groups
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents, prose


def brute_force_groups(rows, config: SimilarityConfig = SimilarityConfig()) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - config.words + 1, bool(words)))
        return {tuple(words[start : start + config.words]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    link_counts = Counter()
    groups = [{i} for i in range(len(rows))]
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= config.percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            link_counts.update((a, b))
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged

    def get_min_doc_id(group: set[int]) -> int | None:
        return min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )

    return Counter(
        (doc_id, len(shingle_sets[n]), get_min_doc_id(groups[n]), link_counts[n])
        for n, (doc_id, _) in enumerate(rows)
    )


def generate_near_duplicates(
    seed: int, families: int, members: int
) -> list[tuple[int, str]]:
    """Generate groups of texts with widely varying similarity by applying up to two word edits to earlier variants."""
    rng, texts = random.Random(seed), []
    for group_index in range(families):
        variants = [prose(seed + group_index, rng.randint(30, 120)).split()]
        while len(variants) < members:
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 1)] = [
                    f"w{rng.random()}"
                ] * rng.randint(0, 1)
            variants.append(words)
        texts += [
            " ".join(words) + " this line stands under every single one of the texts"
            for words in variants
        ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def collect_duplicate_groups(spark, rows, *args) -> Counter:
    return Counter(
        map(tuple, find_near_duplicate_groups(documents(spark, rows), *args).collect())
    )


def test_groups_and_link_counts_match_brute_force(spark):
    eleven_words = "a b c d e f g h i j k"
    edge_cases = [
        (20, f"{eleven_words} l"),
        (21, "a b c d e f g h i j"),
        (22, "A  B\tC d e f g h i"),
        (23, "Too short"),
        (24, "too SHORT\n"),
        (25, "Ärger im Büro"),
        (26, "ärger im büro"),
    ]
    rows = (
        EDGE_CASE_ROWS
        + edge_cases
        + generate_near_duplicates(1, families=12, members=15)
    )
    assert collect_duplicate_groups(spark, rows) == brute_force_groups(rows)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (3, "p q r s t u v"),
        (4, "p q r s t u"),
    ]
    assert collect_duplicate_groups(spark, rows) == Counter(
        [(1, 4, 1, 1), (2, 3, 1, 1), (3, 3, 3, 0), (4, 2, 4, 0)]
    )


def test_group_spanning_many_tiles_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr("spendloom.llm.jaccard.TILE_TEXTS", 16)
    rows = generate_near_duplicates(2, families=2, members=120) + [
        (n, prose(9, 50)) for n in range(1000, 1100)
    ]
    config = SimilarityConfig(words=3, percent=80)
    expected = brute_force_groups(rows, config)
    assert collect_duplicate_groups(spark, rows, config) == expected
    without_counts_df = find_near_duplicate_groups(
        documents(spark, rows), config, count_links=False
    )
    assert sorted(without_counts_df.collect()) == sorted(row[:3] for row in expected)


def test_text_with_many_exact_duplicates_still_matches_its_near_duplicate(spark):
    duplicate_counts = [20, 50, 200, 1000] * 6
    texts = [
        prose(700 + group_index, 200) + suffix
        for group_index in range(len(duplicate_counts))
        for suffix in ("", " more")
    ]
    distinct_rows = list(enumerate(texts))
    # The text with the lower hash is the representative. Cover both cases: the repeated text and its near-duplicate.
    hashes = dict(
        documents(spark, distinct_rows).selectExpr("doc_id", "xxhash64(text)").collect()
    )
    assert {hashes[n] < hashes[n + 1] for n in range(0, len(texts), 2)} == {True, False}
    rows, expected = [], Counter()
    for n, n_shingles, component_id, n_links in brute_force_groups(distinct_rows):
        assert (component_id, n_links) == (n - n % 2, 1)
        ids = [
            n + len(texts) * copy_index
            for copy_index in range(1 if n % 2 else duplicate_counts[n // 2])
        ]
        rows += [(doc_id, texts[n]) for doc_id in ids]
        expected.update(
            (doc_id, n_shingles, component_id, duplicate_counts[n // 2])
            for doc_id in ids
        )
    assert collect_duplicate_groups(spark, rows) == expected
    assert (
        sorted(
            row[:2] for row in drop_near_duplicates(documents(spark, rows)).collect()
        )
        == distinct_rows[::2]
    )


def test_count_tree_finds_all_similar_pairs_with_few_false_positives():
    rng = np.random.default_rng(0)
    base_arrays = [
        rng.integers(0, 2**63, size, np.uint64) for size in rng.integers(20, 400, 150)
    ]
    variants = [
        base[rng.random(len(base)) < rng.uniform(0.7, 1)]
        for base in base_arrays
        for _ in range(4)
    ]
    token_sets = TokenSets(
        np.concatenate(variants),
        lengths_to_offsets([len(variant) for variant in variants]),
    )
    cells = np.arange(len(variants)) % 2
    candidates = Counter(
        map(
            frozenset,
            zip(*CountTree(token_sets, cells).candidate_pairs(75), strict=True),
        )
    )
    python_sets = [set(variant.tolist()) for variant in variants]
    pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(python_sets)), 2)
        if cells[a] == cells[b]
    ]
    similar_pairs = {
        frozenset((a, b))
        for a, b in pairs
        if 4 * len(python_sets[a] & python_sets[b])
        >= 3 * len(python_sets[a] | python_sets[b])
    }
    assert (
        similar_pairs
        and similar_pairs <= set(candidates)
        and set(candidates.values()) == {1}
    )
    assert len(candidates) < len(pairs) / 100


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(11, 200)
    deduplicated_rows = drop_near_duplicates(
        documents(
            spark, [*EDGE_CASE_ROWS, (30, text + " more"), (31, text), (32, text)]
        )
    ).collect()
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        [*EDGE_CASE_ROWS[1:], (30, text + " more")]
    )
    assert {row[2:] for row in deduplicated_rows} == {CONFLICTING_COLUMN_NAMES}


def test_empty_corpus_has_no_groups(spark):
    assert collect_duplicate_groups(spark, []) == Counter()


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_sample_corpus_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(
        map(tuple, jaccard_groups(spark, data_dir).collect())
    ) == brute_force_groups(rows)
