"""Test detection of leaked benchmark items, verbatim or with substituted parameters. The questions are synthetic."""

import re
from collections import Counter

import pytest

from spendloom.llm import decontamination
from spendloom.llm.decontamination import (
    find_benchmark_leaks,
    build_contamination_report,
    drop_contaminated,
)
from spendloom.llm.queries import benchmark_contamination
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

QUESTION = (
    "{0} walks {1} {2} to the market with {3}. On the way back {4} carries {5} baskets and {6} carries none. "
    "How far has {7} walked when {8} gets home?"
)
ORIGINAL = QUESTION.format("Mia", 12, "km", "Omar", "Mia", 3, "Omar", "Mia", "Omar")
LONG_BENCHMARK_ITEM = prose(500, 60)

BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, LONG_BENCHMARK_ITEM),
    (3, "Who wrote the silent harbour?"),
    (4, "1 2 3 4 5 6 7 8 9 10 km"),
    (5, None),
    (6, ""),
    (None, prose(501, 20)),
]

CONTAMINATED_DOCS = {
    101: f"{prose(1, 5000)} {ORIGINAL}",
    102: QUESTION.format(
        "Lena", "7.5", "miles", "Kofi", "Lena", "four", "Kofi", "Lena", "Kofi"
    ),
    103: re.sub(r"[.?]", "", ORIGINAL.lower()),
    104: ORIGINAL.upper().replace(" ", "\n"),
    105: f"{prose(2, 30)} {' '.join(LONG_BENCHMARK_ITEM.split()[20:33])} {prose(3, 30)}",
    106: "Quiz: who wrote The Silent Harbour",
    107: ORIGINAL.replace("On the way back", "On the long way back"),
    108: prose(501, 20),
}
CLEAN_DOCS = {
    201: QUESTION.format("Ana", 12, "km", "Ben", "Cleo", 3, "Dev", "Eli", "Fay"),
    202: " ".join(LONG_BENCHMARK_ITEM.split()[20:32]),
    203: "Mia walks 12 km to school. How far has Omar walked?",
    204: "9 8 7 6 5 4 3 2 1 0 miles",
}


@pytest.fixture(scope="module")
def items(spark):
    rows = [(*item, "x") for item in BENCHMARK_ITEMS]
    return spark.createDataFrame(
        rows, "item_id long, text string, doc_id string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            *CONTAMINATED_DOCS.items(),
            *CLEAN_DOCS.items(),
            *EDGE_CASE_ROWS,
            (2, ORIGINAL),
            (None, ORIGINAL),
        ],
    )


def test_reports_leaks_with_item_id_and_coverage(docs, items):
    leaks = {row.doc_id: row[1:] for row in find_benchmark_leaks(docs, items).collect()}
    verbatim_match = (1, 30, False, 1.0)
    assert leaks == {
        **dict.fromkeys((101, 103, 104, 107, 2, None), verbatim_match),
        102: (1, 30, True, 1.0),
        105: (2, 13, False, 13 / 60),
        106: (3, 5, False, 1.0),
        108: (None, 20, False, 1.0),
    }


def test_contamination_is_evaluated_per_row(spark, docs, items, monkeypatch):
    # A filter this small yields false positives for most windows, which must not change the result.
    monkeypatch.setattr("spendloom.llm.decontamination._MAX_FILTER_BITS", 64)
    clean_rows = documents(spark, [*CLEAN_DOCS.items(), *EDGE_CASE_ROWS]).collect()
    assert Counter(drop_contaminated(docs, items).collect()) == Counter(clean_rows)
    report = build_contamination_report(docs, items).collect()
    assert Counter(row[1:] for row in report if not row.contaminated) == {
        (False, 0, 0.0): len(clean_rows)
    }


def test_boilerplate_generates_no_candidate_pairs_but_counts_towards_leaks(
    spark, monkeypatch
):
    boilerplate = "read the passage below and pick the best answer"
    bodies = [prose(600 + i, 30).lower().split() for i in range(40)]
    questions = [
        (i, f"{boilerplate} {' '.join(body)}") for i, body in enumerate(bodies)
    ]
    benchmark_df = spark.createDataFrame(
        [*questions, (99, f"{boilerplate} now")], "item_id long, text string"
    ).coalesce(2)
    boilerplate_rows = [(100 + i, f"{boilerplate} quickly") for i in range(20)]
    corpus_df = documents(
        spark, [(1, f"{boilerplate} {' '.join(bodies[7][:4])}"), *boilerplate_rows]
    )
    original_matching_windows = decontamination._matching_windows
    match_counts = []

    def record_match_count(*args):
        matches_df = original_matching_windows(*args)
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(decontamination, "_matching_windows", record_match_count)
    leaks = sorted(find_benchmark_leaks(corpus_df, benchmark_df).collect())
    assert [leak[:3] for leak in leaks] == [
        (1, 7, 13),
        (1, 99, 9),
        *((doc_id, 99, 9) for doc_id, _ in boilerplate_rows),
    ]
    monkeypatch.setattr(decontamination, "STOCK_PHRASE_USES", 1000)
    assert sorted(find_benchmark_leaks(corpus_df, benchmark_df).collect()) == leaks
    assert match_counts[0] < match_counts[1] / 20


def test_mostly_numeric_items_match_only_with_identical_numbers(spark):
    mean_question = (
        "Find the mean of 12, 15, 18, 22, 25, 31, 34, 40, 41, 47, 52 and 58."
    )
    race_question = "Mia 12 km, Omar 7 km, 3 hours, 40 minutes: who won?"
    questions = [
        (1, mean_question),
        (2, race_question),
        (3, "What is 17 * 23?"),
        (4, "2 3 5 7 11 13 17 19 23 29"),
    ]
    benchmark_df = spark.createDataFrame(
        questions, "item_id long, text string"
    ).coalesce(2)
    contaminated_rows = [
        (item_id, f"{prose(1, 30)} {text} {prose(2, 30)}")
        for item_id, text in questions
    ]
    clean_rows = [
        (21, "Find the mean of 3, 9, 14, 16, 27, 30, 33, 45, 49, 50, 61 and 77."),
        (22, "Lena 5 km, Kofi 9 km, 2 hours, 15 minutes: who won?"),
        (23, "What is 19 * 21?"),
        (24, "1 4 9 16 25 36 49 64 81 100"),
    ]
    corpus_df = documents(
        spark,
        [
            *contaminated_rows,
            (11, mean_question.upper()),
            (12, race_question.lower()),
            *clean_rows,
        ],
    )
    expected_leaks = [
        (1, 1, 17),
        (2, 2, 12),
        (3, 3, 4),
        (4, 4, 10),
        (11, 1, 17),
        (12, 2, 12),
    ]
    assert sorted(find_benchmark_leaks(corpus_df, benchmark_df).collect()) == [
        (*leak, False, 1.0) for leak in expected_leaks
    ]
    assert (
        sorted(row[:2] for row in drop_contaminated(corpus_df, benchmark_df).collect())
        == clean_rows
    )


def test_detects_parameter_substitution_when_some_numbers_are_unchanged(spark):
    question = "A jar holds {} red and {} blue and {} green and {} white beads so pick the total from this list: "
    choices = "90, 80, 70, 60, 3, 4, 5, 6"
    benchmark_df = spark.createDataFrame(
        [(1, question.format(3, 4, 5, 6) + choices)], "item_id long, text string"
    )
    corpus_df = documents(spark, [(1, question.format(21, 22, 23, 24) + choices)])
    assert find_benchmark_leaks(corpus_df, benchmark_df.coalesce(1)).collect() == [
        (1, 1, 30, True, 1.0)
    ]


def test_empty_inputs_have_no_leaks(spark, docs, items):
    assert build_contamination_report(documents(spark, []), items).collect() == []
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_sample_corpus_matches_naive_ngram_search(spark, samples):
    data_dir = str(samples / "sf0.01")

    def load_ngrams(table: str) -> dict[int, set]:
        rows = spark.read.parquet(f"{data_dir}/{table}").collect()
        words_by_id = {row[0]: re.findall(r"\w+", row.text.lower()) for row in rows}
        return {
            key: {tuple(words[n : n + 13]) for n in range(len(words) - 12)}
            for key, words in words_by_id.items()
        }

    benchmark_ngrams = set().union(*load_ngrams("benchmark.parquet").values())
    expected = {
        doc_id: bool(doc_ngrams & benchmark_ngrams)
        for doc_id, doc_ngrams in load_ngrams("documents.parquet").items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, data_dir).collect()
    } == expected
