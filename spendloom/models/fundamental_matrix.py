"""Compute the fundamental matrix N = (I - Q)^-1 of an absorbing Markov chain, in one task or across the cluster.

Both implementations use block Gauss-Jordan elimination, where each step allows paths through one more block of states.
Probabilities are only added and multiplied, so entries for unreachable states are exactly 0, with no rounding noise.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, sequence

from spendloom.primitives.ordering import with_row_number
from spendloom.primitives.picking import union_with_label, union_by_name
from spendloom.primitives.scratch import stage
from spendloom.primitives.tasks import runs_in_tasks


@runs_in_tasks
def expected_visits(chances: np.ndarray) -> np.ndarray:
    """Compute N from `chances`, the matrix Q of transition probabilities between transient states."""
    if len(chances) == 1:
        return 1 / (1 - chances)
    mid = len(chances) // 2
    pivot_inv = expected_visits(chances[:mid, :mid])
    outbound = pivot_inv @ chances[:mid, mid:]
    inbound = chances[mid:, :mid] @ pivot_inv
    schur_inv = expected_visits(chances[mid:, mid:] + chances[mid:, :mid] @ outbound)
    return np.block(
        [
            [pivot_inv + outbound @ schur_inv @ inbound, outbound @ schur_inv],
            [schur_inv @ inbound, schur_inv],
        ]
    )


def compute_expected_visits_blockwise(
    edges: DataFrame, scope: Sequence[str], size: int
) -> DataFrame:
    """Compute `visits` = N[target, origin] for each (`origin`, `target`, `chance`) edge, with one chain per `scope` key.

    The matrix is partitioned into `size` x `size` tiles. Each pass eliminates one row of tiles, and no task holds more
    than four tiles.
    """
    tile_key = [*scope, "row", "column"]
    states = edges.select(
        *scope, explode(array("origin", "target")).alias("state")
    ).distinct()
    state_indices = stage(
        with_row_number(states, scope, ["state"]).withColumn(
            "position", col("position") - 1
        )
    )
    for endpoint, axis in (("origin", "row"), ("target", "column")):
        index_exprs = (
            f"state AS {endpoint}",
            f"position div {size} AS `{axis}`",
            f"position % {size} AS {endpoint}_place",
        )
        edges = edges.join(
            state_indices.selectExpr(*scope, *index_exprs), [*scope, endpoint]
        )
    edges = stage(edges)
    extents = stage(
        state_indices.groupBy(*scope).agg(
            expr(f"max(position) div {size}").alias("last")
        )
    )
    tile_schema = edges.select(
        *tile_key, lit(0).cast("bigint").alias("last"), lit(b"").alias("values")
    ).schema

    def explode_tile_indices() -> Column:
        return explode(sequence(lit(0), "last"))

    def serialize_tile(rows: pa.Table, values: np.ndarray) -> pa.Table:
        return (
            rows.select([*tile_key, "last"])
            .drop_null()[:1]
            .append_column("values", pa.array([values.tobytes()]))
        )

    def deserialize_tile(values: pa.Scalar) -> np.ndarray:
        return np.frombuffer(values.as_buffer()).reshape(size, size)

    def build_tile(rows: pa.Table) -> pa.Table:
        values = np.zeros((size, size))
        entries = rows.select(["origin_place", "target_place", "chance"]).drop_null()
        values[entries[0].to_numpy(), entries[1].to_numpy()] = entries[2]
        return serialize_tile(rows, values)

    def apply_pivot(rows: pa.Table) -> pa.Table:
        blocks = dict(
            zip(
                rows["part"].to_pylist(),
                map(deserialize_tile, rows["values"]),
                strict=True,
            )
        )
        return serialize_tile(
            rows,
            blocks["own"]
            + blocks["enter"] @ expected_visits(blocks["stay"]) @ blocks["leave"],
        )

    def look_up_visits(tile: pa.Table, tile_edges: pa.Table) -> pa.Table:
        visits = deserialize_tile(tile["values"][0])[
            tile_edges["target_place"].to_numpy(), tile_edges["origin_place"].to_numpy()
        ]
        return tile_edges.select([*scope, "origin", "target"]).append_column(
            "visits", pa.array(visits)
        )

    grid = extents.withColumn("row", explode_tile_indices()).withColumn(
        "column", explode_tile_indices()
    )
    tiles = stage(
        union_by_name(grid, edges)
        .groupBy(tile_key)
        .applyInArrow(build_tile, tile_schema)
    )
    for pivot in range(extents.agg(F.max("last")).first()[0] + 1):
        is_active = col("last") >= pivot
        in_pivot_row = col("row") == pivot
        in_pivot_column = col("column") == pivot
        operands = {
            "own": tiles.where(is_active),
            "enter": tiles.where(in_pivot_column).withColumn(
                "column", explode_tile_indices()
            ),
            "leave": tiles.where(in_pivot_row).withColumn(
                "row", explode_tile_indices()
            ),
            "stay": tiles.where(in_pivot_row & in_pivot_column)
            .withColumn("row", explode_tile_indices())
            .withColumn("column", explode_tile_indices()),
        }
        updated_tiles = (
            union_with_label("part", operands)
            .groupBy(tile_key)
            .applyInArrow(apply_pivot, tile_schema)
        )
        tiles = stage(union_by_name(updated_tiles, tiles.where(~is_active)))
    # The tiles now count visits after one or more steps. Add the identity matrix to count the initial state too.
    result_schema = edges.select(
        *scope, "origin", "target", col("chance").alias("visits")
    ).schema
    edge_visits = (
        tiles.groupBy(tile_key)
        .cogroup(edges.groupBy(*scope, "column", "row"))
        .applyInArrow(look_up_visits, result_schema)
    )
    return edge_visits.withColumn(
        "visits", col("visits") + (col("origin") == col("target")).cast("int")
    )
