"""Test that ordered operators return the same results whether or not groups are split into slices."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from spendloom.primitives import ordering
from spendloom.primitives.ordering import OrderedGroups, with_row_number
from spendloom.primitives.picking import filter_min_tier, first_non_empty_or_blank
from tests.rows import values


@pytest.fixture(params=[False, True], ids=["whole", "sliced"])
def sliced(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 10)
    return request.param


def generate_skewed_rows(num_rows):
    """Generate rows where a third share one group key and about a third have a null name."""
    rng = random.Random(1)
    groups = ["hot" if i % 3 == 0 else str(rng.randrange(60)) for i in range(num_rows)]
    return [
        (group, rng.choice([None, "a", "B"]), i, rng.randrange(3))
        for i, group in enumerate(groups)
    ]


def test_running_total_row_number_lag_and_lead_match_python_reference(spark, sliced):
    rows = generate_skewed_rows(600)
    df = spark.createDataFrame(rows, "g string, name string, n int, weight int")
    groups = OrderedGroups.of(df, ["g"], ["name", -col("n")])
    assert groups.sliced == sliced
    result = (
        groups.with_total_before("before", col("weight"))
        .with_previous("previous", col("n"))
        .where(col("weight") == 0)
        .with_position("position")
        .with_next("next", col("n"))
    )

    expected = []
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] or "", -row[2]))
    for _, group_rows in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        _, _, row_ids, weights = zip(*group_rows, strict=True)
        filtered_indices = [
            index for index, weight in enumerate(weights) if weight == 0
        ]
        for position, index in enumerate(filtered_indices, start=1):
            next_id = (
                row_ids[filtered_indices[position]]
                if position < len(filtered_indices)
                else None
            )
            previous_id = row_ids[index - 1] if index else None
            expected.append(
                (row_ids[index], sum(weights[:index]), previous_id, position, next_id)
            )
    assert values(result.rows, "n", "before", "previous", "position", "next") == sorted(
        expected
    )


def test_skewed_group_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 1_000)
    df = spark.range(600_000).select(lit("hot").alias("g"), xxhash64("id").alias("key"))
    partition_stats = (
        with_row_number(df, ["g"], ["key"])
        .groupBy(spark_partition_id())
        .agg(count("position"), F.max("position"))
    )
    sizes, max_positions = zip(
        *(row[1:] for row in partition_stats.collect()), strict=True
    )
    assert max(sizes) < 300_000
    assert max(max_positions) == sum(sizes) == 600_000


def test_with_row_number_handles_empty_input(spark):
    assert (
        with_row_number(
            spark.createDataFrame([], "g string, n int"), ["g"], ["n"]
        ).collect()
        == []
    )


def test_filter_min_tier_keeps_all_lowest_tier_rows_per_key(spark):
    df = spark.createDataFrame(
        [("a", 2), ("a", 1), ("a", 1), ("b", 3)], "key string, tier int"
    )
    assert values(filter_min_tier(df, ["key"])) == [("a", 1), ("a", 1), ("b", 3)]


def test_first_non_empty_or_blank_falls_back_to_empty_string_then_null(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, ""),
        ("a", 3, "y"),
        ("a", 4, "x"),
        ("b", 1, None),
        ("b", 2, ""),
        ("c", 1, None),
    ]
    df = spark.createDataFrame(rows, "key string, n int, name string")
    assert values(df.groupBy("key").agg(first_non_empty_or_blank("name", "n"))) == [
        ("a", "y"),
        ("b", ""),
        ("c", None),
    ]
