"""Test license scanning and check banded alignment against full Smith-Waterman. Notices are synthetic or modified."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendloom.llm.alignment import GAP, MATCH, MISMATCH, banded_smith_waterman
from spendloom.llm.license_templates import TEMPLATES, LicenseTemplate
from spendloom.llm.licenses import LicenseIndex, scan_licenses
from spendloom.llm.queries import document_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan, prose

LICENSE_GRANTS = {
    template.license: template.text.strip()
    for template in TEMPLATES
    if template.min_coverage < 1
}


def matches(text: str) -> list[dict]:
    return (
        LicenseIndex(TEMPLATES)
        .matches(pa.array(["all rights", text, "reserved"]))
        .to_pylist()[1]
    )


def best_local_alignment_score(pattern: list[int], words: list[int]) -> int:
    score_matrix = np.zeros((len(pattern) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(pattern), len(words)):
        diagonal_score = score_matrix[i, j] + (
            MATCH if pattern[i] == words[j] else MISMATCH
        )
        score_matrix[i + 1, j + 1] = max(
            0,
            diagonal_score,
            score_matrix[i, j + 1] + GAP,
            score_matrix[i + 1, j] + GAP,
        )
    return score_matrix.max()


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=12)] * 2)
def test_wide_band_finds_optimal_local_alignment(pattern, words):
    zero, end = np.array([0]), np.array([len(words)])
    score, _, start, stop = np.ravel(
        banded_smith_waterman(
            np.array(pattern), np.array(words), zero, zero, end, reach=12
        )
    )
    assert score == best_local_alignment_score(pattern, words)
    assert score == 0 or (
        0 <= start < stop <= len(words)
        and score == best_local_alignment_score(pattern, words[start:stop])
    )


def test_each_template_matches_with_correct_license_and_span():
    prefix = f"😀 {prose(1, 40)}\n"
    license_texts = [template.text.strip().rstrip(".") for template in TEMPLATES]
    results = LicenseIndex(TEMPLATES).matches(
        pa.array([f"{prefix}{text}. {prose(2, 9)}" for text in license_texts])
    )
    for template, text, (match,) in zip(
        TEMPLATES, license_texts, results.to_pylist(), strict=True
    ):
        assert (match["license"], match["coverage"]) == (template.license, 1.0)
        assert (match["start"], match["end"]) == (len(prefix), len(prefix) + len(text))


def test_modified_grant_reports_partial_coverage():
    modified_text = (
        LICENSE_GRANTS["MIT"]
        .replace("free of charge, ", "")
        .replace("any person", "any nice and friendly customer")
    )
    (match,) = matches(modified_text.upper().replace("\n", "\n # "))
    assert (
        match["license"] == "MIT"
        and match["matched_words"]
        == matches(LICENSE_GRANTS["MIT"])[0]["matched_words"] - 4
    )
    assert 0.9 < match["coverage"] < 1 and matches(LICENSE_GRANTS["MIT"][:250]) == []


def test_multiple_licenses_are_returned_in_document_order():
    text = f"CC BY-NC-SA 4.0. {LICENSE_GRANTS['BSD-3-Clause']} {prose(3, 20_000)} All rights reserved; all rights reserved"
    expected = [
        "CC-BY-NC-SA-4.0",
        "BSD-3-Clause",
        *["LicenseRef-All-Rights-Reserved"] * 2,
    ]
    assert [match["license"] for match in matches(text)] == expected


@pytest.mark.parametrize(
    "text",
    ["Under the XYZ License.", "the MIT driving license", "reserved", "all rights", ""],
)
def test_near_misses_do_not_match(text):
    assert matches(text) == []


def test_scan_handles_edge_case_rows_and_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("House-1.0", "for use within this house only", 1.0)
    ]
    scanned_df = scan_licenses(
        documents(spark, [*EDGE_CASE_ROWS, (None, "For use within this house only.")]),
        custom_templates,
    )
    assert [row.licenses for row in scanned_df.collect()] == [[]] * len(
        EDGE_CASE_ROWS
    ) + [["House-1.0"]]
    assert (
        "Exchange" not in get_physical_plan(scanned_df)
        and scan_licenses(documents(spark, [])).collect() == []
    )
    with pytest.raises(ValueError):
        LicenseIndex([LicenseTemplate("Short", "two words", 1.0)])


def test_sample_corpus_matches_naive_substring_search(spark, samples):
    data_dir = str(samples / "sf0.01")
    license_phrases = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "mit license",
    }
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in document_licenses(spark, data_dir).collect():
        assert row.licenses == [
            license_id
            for license_id, phrase in license_phrases.items()
            if phrase in texts[row.doc_id].lower()
        ]
