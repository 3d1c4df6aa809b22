"""Process a corpus in `doc_id` order, shuffling the text only once.

Spark's range partitioning picks its bounds from a random sample and balances row counts. Here the bounds come from
exact running totals of text size, so partitions (slices) are balanced by bytes and deterministic across runs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    octet_length,
    split,
    when,
)

from spendloom.llm.arrays import lengths_to_offsets, group_batches_by_key
from spendloom.llm.tables import select_document_texts, row_key
from spendloom.primitives.ordering import OrderedGroups
from spendloom.primitives.scratch import stage

# Cap the slice count so that the boundary keys embedded in the query plan stay within about 4 MB.
MAX_SLICES = 1 << 17

# Added to each row's text size so that rows with empty text also count toward the size of a slice.
ROW_OVERHEAD_BYTES = 64

Block = tuple[int, pa.RecordBatch]


@dataclass(frozen=True)
class SlicePlan:
    """Contiguous row key ranges, each with its inclusive upper bound and starting byte offset."""

    last_keys: list[str]
    bytes_before: list[int]

    def last_key(self, slice_id: Column) -> Column:
        """Return the last key of a slice, or null if the slice does not exist."""
        return get(split(lit(" ".join(self.last_keys)), " "), slice_id)

    def number_of(self, key: Column) -> Column:
        """Return the id of the slice that contains the key, using binary search."""
        steps = lit(
            [1 << bit for bit in reversed(range(len(self.last_keys).bit_length()))]
        )
        return aggregate(
            steps,
            lit(0),
            lambda low, step: when(
                self.last_key(low + step - 1) < key, low + step
            ).otherwise(low),
        )


def with_total_before(
    df: DataFrame, order_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add a running total of `weight_col` by `order_col`, excluding the current row. The input is evaluated once."""
    global_group = OrderedGroups.of(
        stage(df.withColumn("group", lit(0))), ["group"], [order_col]
    )
    return global_group.with_total_before(output_col, col(weight_col)).rows.drop(
        "group"
    )


def plan_slices(df: DataFrame, task_bytes: int, block_bytes: int = 1) -> SlicePlan:
    """Plan block-aligned slices of `task_bytes` over `key` and `text` rows, or smaller ones if cores would be idle."""
    sizes = df.groupBy("key").agg(
        F.sum(octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES).alias("bytes")
    )
    offsets = with_total_before(sizes, "key", "bytes", "before")
    total_bytes = offsets.agg(F.sum("bytes")).first()[0]
    if total_bytes is None:
        return SlicePlan([""], [0])
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_slices = min(math.ceil(total_bytes / task_bytes / n_cores) * n_cores, MAX_SLICES)
    slice_bytes = math.ceil(total_bytes / n_slices / block_bytes) * block_bytes
    bounds = sorted(
        offsets.groupBy(expr(f"before div {slice_bytes}"))
        .agg(F.max("key"), F.min("before"))
        .collect()
    )
    return SlicePlan([key for _, key, _ in bounds], [offset for _, _, offset in bounds])


def map_blocks(
    docs: DataFrame,
    func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
    schema: str,
    block_bytes: int,
    task_bytes: int = 96 << 20,
) -> DataFrame:
    """Apply `func` to each partition's blocks, streamed as pairs of block id and sorted `doc_id` and `text` rows.

    Block n holds the documents that start in the n-th `block_bytes` of the sorted corpus, regardless of cluster size.
    """
    keyed_docs = select_document_texts(docs).withColumn("key", row_key())
    slice_plan = plan_slices(keyed_docs, task_bytes, block_bytes)
    slice_offsets = slice_plan.bytes_before

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_read = 0
        for batch in batches:
            offsets = bytes_read + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
            )
            bytes_read = offsets[-1]
            starts = slice_offsets[batch["slice"][0].as_py()] + offsets[:-1]
            yield batch.append_column("block", pa.array(starts // block_bytes))

    def process_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = map(
            pa.concat_batches, group_batches_by_key(assign_block_ids(batches), "block")
        )
        return func((batch["block"][0].as_py(), batch) for batch in blocks)

    return (
        keyed_docs.withColumn("slice", slice_plan.number_of(col("key")))
        .repartitionById(len(slice_offsets), "slice")
        .sortWithinPartitions("key")
        .drop("key")
        .mapInArrow(process_slice, schema)
    )
