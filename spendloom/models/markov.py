"""Channel attribution by removal effect in a Markov chain of visitor journeys.

Let N be the chain's fundamental matrix: N[a, b] is the expected number of visits to b from a. Removing a channel c
loses exactly the conversions of the journeys that reach it, so its removal effect is

    transitions out of c * N[c, WIN] / (N[c, c] * converting journeys).

This is exact and requires one solve per property rather than one per channel. A property with few enough channels is
solved in a single task. For larger ones, low-degree channels are first eliminated using joins, and their entries of N
are recovered by back-substitution (the selected inversion of Takahashi, Fagan and Chen, 1973). If a large, densely
connected core remains, it is inverted blockwise across the cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from spendloom.functions.events import PROPERTY_KEY, VISITOR_KEY
from spendloom.models.fundamental_matrix import (
    expected_visits,
    compute_expected_visits_blockwise,
)
from spendloom.primitives.joins import join_summary
from spendloom.primitives.picking import union_by_name
from spendloom.primitives.scratch import stage
from spendloom.primitives.tasks import runs_in_tasks

MAX_TASK_STATES = 2_000

# Eliminating a channel connects all its neighbours (fill-in), so only low-degree channels are eliminated, and only
# while enough of them remain to justify another pass.
_MAX_ELIMINATION_DEGREE = 40
_MIN_ELIMINATION_FRACTION = 0.1

# Channel names are lowercase, so they cannot collide with these absorbing states.
WIN, LOSS = "WIN", "LOSS"

_EDGE_KEY = (*PROPERTY_KEY, "origin", "target")
_STATE_KEY = (*PROPERTY_KEY, "state")


def count_transitions(sessions: DataFrame) -> DataFrame:
    """Count each property's journey transitions from a channel to the next channel, WIN or LOSS.

    A journey is a visitor's sessions up to and including the first conversion.
    """
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("started_at")
    next_state = when(col("converted"), WIN).otherwise(
        lead("channel", default=LOSS).over(visitor_window)
    )
    prior_conversions = count_if("converted").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = sessions.withColumns(
        {
            "origin": col("channel"),
            "target": next_state,
            "earlier_wins": prior_conversions,
        }
    )
    return (
        transitions.where("earlier_wins = 0")
        .groupBy(*_EDGE_KEY)
        .agg(count("*").alias("steps"))
    )


def compute_removal_effects(steps: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and attributed conversions, omitting properties with no conversions."""
    steps = stage(steps)
    origin_key = [*PROPERTY_KEY, "origin"]
    outgoing_counts = steps.groupBy(origin_key).agg(F.sum("steps").alias("leaving"))
    conversions = (
        steps.where(col("target") == WIN)
        .groupBy(*PROPERTY_KEY)
        .agg(F.sum("steps").alias("wins"))
    )
    # Only N[target, origin] is computed for each edge, so add zero-probability edges to get N[c, c] and N[c, WIN].
    edges = _sum_edge_contributions(
        join_summary(steps, outgoing_counts, origin_key),
        "chance",
        ("origin", "target", col("steps") / col("leaving")),
        ("origin", "origin", lit(0.0)),
        (lit(WIN), "origin", lit(0.0)),
    )
    visits = col("visits")
    is_from_win = col("origin") == WIN
    effects = stage(
        _compute_expected_visits(edges.where(col("target") != LOSS))
        .where(
            (col("target") != WIN) & (is_from_win | (col("origin") == col("target")))
        )
        .groupBy(*PROPERTY_KEY, col("target").alias("origin"))
        .agg(
            (
                F.max(when(is_from_win, visits)) / F.max(when(~is_from_win, visits))
            ).alias("wins_per_step")
        )
        .join(outgoing_counts, origin_key)
        .transform(join_summary, conversions, PROPERTY_KEY)
        .withColumn(
            "removal_effect", least(expr("leaving * wins_per_step / wins"), lit(1.0))
        )
    )
    totals = effects.groupBy(*PROPERTY_KEY).agg(
        F.sum("removal_effect").alias("total_effect")
    )
    return join_summary(effects, totals, PROPERTY_KEY).select(
        *PROPERTY_KEY,
        col("origin").alias("channel"),
        "removal_effect",
        expr("wins * removal_effect / total_effect").alias("attributed_conversions"),
    )


def _sum_edge_contributions(
    rows: DataFrame, name: str, *edges: tuple[Column | str, str, Column]
) -> DataFrame:
    """Explode each row into the given (origin, target, value) contributions and sum them per edge as `name`."""
    contributions = array(
        *(
            struct(*edge).cast(f"struct<origin string, target string, {name} double>")
            for edge in edges
        )
    )
    return (
        rows.select(*PROPERTY_KEY, inline(contributions))
        .groupBy(*_EDGE_KEY)
        .agg(F.sum(name).alias(name))
    )


def _compute_expected_visits(edges: DataFrame) -> DataFrame:
    """Compute `visits` = N[target, origin] for every edge. Each channel must have a self-loop."""
    bypass_paths: list[DataFrame] = []
    while True:
        edges = stage(edges)
        large_properties = (
            edges.where("origin = target")
            .groupBy(*PROPERTY_KEY)
            .count()
            .where(col("count") > MAX_TASK_STATES)
        )
        (large_state_count,) = large_properties.agg(F.sum("count")).first()
        if not large_state_count:
            break
        eliminated = stage(
            _select_states_to_eliminate(
                join_summary(edges, large_properties, PROPERTY_KEY, "left_semi")
            )
        )
        if eliminated.count() < _MIN_ELIMINATION_FRACTION * large_state_count:
            break
        bypass_paths.append(stage(_build_bypass_paths(edges, eliminated)))
        for endpoint in ("origin", "target"):
            edges = edges.join(
                eliminated.withColumnRenamed("state", endpoint),
                [*PROPERTY_KEY, endpoint],
                "left_anti",
            )
        bypass_edges = bypass_paths[-1].withColumn(
            "chance", expr("enter * stays * leave")
        )
        edges = (
            union_by_name(edges, bypass_edges)
            .groupBy(*_EDGE_KEY)
            .agg(F.sum("chance").alias("chance"))
        )
    single_task_edges = (
        join_summary(edges, large_properties, PROPERTY_KEY, "left_anti")
        if large_state_count
        else edges
    )
    visits = single_task_edges.groupBy(*PROPERTY_KEY).applyInArrow(
        _compute_expected_visits_dense,
        edges.withColumnRenamed("chance", "visits").schema,
    )
    if large_state_count:
        core_edges = join_summary(edges, large_properties, PROPERTY_KEY, "left_semi")
        visits = union_by_name(
            visits,
            compute_expected_visits_blockwise(
                core_edges, PROPERTY_KEY, MAX_TASK_STATES // 2
            ),
        )
    for paths in reversed(bypass_paths):
        visits = stage(visits)
        recovered_visits = _sum_edge_contributions(
            paths.join(visits, list(_EDGE_KEY), "left").fillna({"visits": 0.0}),
            "visits",
            ("origin", "state", expr("stays * leave * visits")),
            ("state", "target", expr("visits * enter * stays")),
            ("state", "state", expr("stays * leave * visits * enter * stays")),
            (
                "state",
                "state",
                expr(f"IF(origin = '{WIN}' AND target = '{WIN}', stays, 0)"),
            ),
        )
        visits = union_by_name(visits, recovered_visits)
    return visits


def _select_states_to_eliminate(edges: DataFrame) -> DataFrame:
    """Select an independent set of low-degree channels, each with the minimum degree in its neighbourhood."""
    channel_edges = edges.where((col("origin") != WIN) & (col("target") != WIN))
    undirected_edges = union_by_name(
        channel_edges.withColumnsRenamed({"origin": "state", "target": "neighbour"}),
        channel_edges.withColumnsRenamed({"target": "state", "origin": "neighbour"}),
    )
    rank = struct(count("*").alias("links"), xxhash64("neighbour"), "neighbour")
    ranks = undirected_edges.groupBy(*PROPERTY_KEY, "neighbour").agg(rank.alias("rank"))
    ranked_edges = join_summary(undirected_edges, ranks, [*PROPERTY_KEY, "neighbour"])
    min_ranks = ranked_edges.groupBy(*_STATE_KEY).agg(F.min("rank").alias("lowest"))
    return min_ranks.where(
        f"lowest.neighbour = state AND lowest.links <= {_MAX_ELIMINATION_DEGREE}"
    ).select(*_STATE_KEY)


def _build_bypass_paths(edges: DataFrame, eliminated: DataFrame) -> DataFrame:
    """Build the paths through eliminated states, with `enter` and `leave` probabilities and expected consecutive `stays`.

    Every state gets an edge to WIN, with zero probability if needed, so each has exactly one path from WIN to WIN.
    """
    state_key = list(_STATE_KEY)
    self_loops = edges.where("origin = target").selectExpr(
        *PROPERTY_KEY, "origin AS state", "1 / (1 - chance) AS stays"
    )
    non_loop_edges = edges.where("origin != target")
    in_edges = non_loop_edges.selectExpr(
        *PROPERTY_KEY, "target AS state", "origin", "chance AS enter"
    )
    out_edges = union_by_name(
        non_loop_edges.withColumnRenamed("origin", "state").join(
            eliminated, state_key, "left_semi"
        ),
        eliminated.withColumns({"target": lit(WIN), "chance": lit(0.0)}),
    )
    out_edges = out_edges.groupBy(*state_key, "target").agg(
        F.sum("chance").alias("leave")
    )
    return out_edges.join(self_loops, state_key).join(in_edges, state_key)


@runs_in_tasks
def _compute_expected_visits_dense(edges: pa.Table) -> pa.Table:
    """Compute expected visits with a dense matrix for one property of at most `MAX_TASK_STATES` channels."""
    state_indices = {WIN: 0}
    origins, targets = (
        [
            state_indices.setdefault(state, len(state_indices))
            for state in edges[endpoint].to_pylist()
        ]
        for endpoint in ("origin", "target")
    )
    transition_matrix = np.zeros((len(state_indices), len(state_indices)))
    transition_matrix[origins, targets] = edges["chance"].to_pylist()
    return edges.drop_columns("chance").append_column(
        "visits", pa.array(expected_visits(transition_matrix)[targets, origins])
    )
