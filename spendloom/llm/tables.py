"""Helpers for reading corpus tables and documents, shared across operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    xxhash64,
)

from spendloom.functions.text import ColumnOrName, as_column, null_to_empty
from spendloom.llm.arrays import to_binary_array, rebatch_by_bytes

# Number of counters packed into each shuffled row.
_COUNTER_BLOCK_SIZE = 1 << 12


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `conversations` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Convert the text to valid UTF-8 and replace null with an empty string."""
    return null_to_empty(make_valid_utf8(as_column(text).cast("string")))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized, non-null `text`."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key() -> Column:
    """Build a non-null sort key that orders by `doc_id`, nulls first, with a hash of the text as a tiebreaker."""

    def to_sortable_hex(number: Column) -> Column:
        return lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")

    doc_id = coalesce(to_sortable_hex(col("doc_id").cast("bigint")), lit("-"))
    return concat(doc_id, to_sortable_hex(xxhash64(sanitize_text())))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_examples` labelled ids, sampled by a hash of the id.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1, null ids and ids with conflicting labels are ignored.
    """
    valid = (
        labels.select(col("doc_id").cast("bigint"), col("label").cast("int"))
        .where("label IN (0, 1)")
        .dropna()
    )
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sampled = (
        label_ranges.where("label = highest")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return select_document_texts(docs).join(
        broadcast(sampled.drop("highest")), "doc_id"
    )


def aggregate_cell_counts(
    texts: DataFrame, get_cell_indices: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Count how often `get_cell_indices` returns each of `size` cells across all texts.

    `size` must be a multiple of 4,096. Each task computes partial counts, which are merged after a shuffle so that
    the driver collects only one count table.
    """

    def to_batch(block_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "run": block_ids,
                "counts": to_binary_array(
                    counts, np.arange(len(block_ids) + 1) * _COUNTER_BLOCK_SIZE
                ),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in rebatch_by_bytes(batches):
            np.add.at(counts, get_cell_indices(batch["text"]), 1)
        if counts.any():
            yield to_batch(np.arange(size // _COUNTER_BLOCK_SIZE), counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, counts in zip(
                batch["run"].to_pylist(), batch["counts"], strict=True
            ):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        yield from (
            to_batch(np.array([block_id]), counts) for block_id, counts in sums.items()
        )

    schema = "run long, counts binary"
    total_counts = np.zeros(
        (size // _COUNTER_BLOCK_SIZE, _COUNTER_BLOCK_SIZE), np.int64
    )
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    for block_id, counts in (
        partial_counts.repartition("run").mapInArrow(merge_counts, schema).collect()
    ):
        total_counts[block_id] = np.frombuffer(counts, np.int64)
    return total_counts.ravel()
