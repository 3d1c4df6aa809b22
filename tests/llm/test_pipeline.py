"""Stage-by-stage tests for the corpus pipeline. Toxic text, PII and benchmark data are synthetic."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from spendloom.llm.tokenizing import tokenizer_path
from spendloom.primitives.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, prose

DOCUMENT_DDL = (
    "doc_id long, text string, lang string, source string, n_chars long, key string"
)

CARD_NUMBER = "4111111111111111"
CLEAN_DOCS = [(n, prose(n, 120)) for n in range(100, 200)] + [
    (200, f"{prose(200, 40)} {CARD_NUMBER} on 1 May 2020")
]
TOXIC_DOCS = [(n, f"{prose(n, 60)} idiot {prose(-n, 60)}") for n in range(300, 320)] + [
    (320, f"{prose(320, 900)} 1d10t")
]
DUPLICATE_DOCS = [
    (400, prose(100, 120)),
    (401, prose(101, 120) + " and so on"),
    EDGE_CASE_ROWS[0],
]
CONTAMINATED_DOCS = [(500, f"{prose(500, 200)} {prose(999, 25)}")]


def write_input_tables(spark, data_dir, rows, labels, benchmark_items) -> str:
    docs = [
        (doc_id, text, None, "web", text and len(text) or None, "x")
        for doc_id, text in rows
    ]
    tables = {
        "documents": (docs, DOCUMENT_DDL),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark_items, "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        spark.createDataFrame(table_rows, schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS[1:]
    )
    labels = (
        [(n, None, 0) for n, _ in CLEAN_DOCS]
        + [(n, None, 1) for n, _ in TOXIC_DOCS[:15]]
        + [(None, 1, 1), (3, 1, None)]
    )
    data_dir = write_input_tables(
        spark, tmp_path, rows, labels, [(1, prose(999, 25)), (None, None)]
    )
    docs_df, expected_rows = spark.read.parquet(
        f"{data_dir}/documents.parquet"
    ), Counter(rows)
    stages = iter(stage_fn for _, stage_fn in corpus_pipeline.STAGES)
    schema = docs_df.schema
    for removed_rows in (TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS):
        docs_df = stage(next(stages)(spark, docs_df, data_dir))
        expected_rows -= Counter(removed_rows)
        assert (
            docs_df.schema == schema
            and Counter(row[:2] for row in docs_df.collect()) == expected_rows
        )

    docs_df = stage(next(stages)(spark, docs_df, data_dir))
    (redacted_row,) = (row for row in docs_df.collect() if row[:2] not in expected_rows)
    assert docs_df.schema == schema and docs_df.count() == expected_rows.total()
    assert (
        redacted_row.doc_id == 200
        and CARD_NUMBER not in redacted_row.text
        and redacted_row.n_chars == len(redacted_row.text)
    )

    segments = next(stages)(spark, docs_df, data_dir).collect()
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(doc_id for doc_id, _ in expected_rows)
    ids = np.frombuffer(
        b"".join(segment.ids for segment in segments if segment.doc_id == 200), "<u4"
    )
    assert (
        Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).decode(ids[:-1])
        == redacted_row.text
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
