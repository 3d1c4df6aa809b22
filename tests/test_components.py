"""Test connected components against a brute-force search, with and without graph contraction."""

import random

import pytest

from spendloom.primitives import components
from tests.rows import values


def brute_force_components(edges):
    result = []
    for scope, member in {edge[:2] for edge in edges}:
        scope_edges = [
            (edge_member, link_key)
            for edge_scope, edge_member, link_key in edges
            if edge_scope == scope and link_key
        ]
        members, link_keys, previous_size = {member}, set(), 0
        while len(members) + len(link_keys) > previous_size:
            previous_size = len(members) + len(link_keys)
            link_keys |= {
                link_key
                for edge_member, link_key in scope_edges
                if edge_member in members
            }
            members |= {
                edge_member
                for edge_member, link_key in scope_edges
                if link_key in link_keys
            }
        result.append((scope, member, min(members), len(members), len(link_keys)))
    return sorted(result)


@pytest.mark.parametrize(
    "task_links", [components.MAX_TASK_LINKS, 12], ids=["in_tasks", "contracted_first"]
)
def test_assigns_components_for_chains_stars_and_isolated_nodes(
    spark, monkeypatch, task_links
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", task_links)
    rng = random.Random(2)
    edges = [
        *(("chain", f"m{i}", f"t{i + offset}") for i in range(90) for offset in (0, 1)),
        *(("shared_tie", f"m{i}", "t") for i in range(100)),
        *(("busy_member", "m", f"t{i}") for i in range(100)),
        *(
            ("random", str(rng.randrange(60)), str(rng.randrange(60)))
            for _ in range(80)
        ),
        *[
            ("small", "m1", None),
            ("small", "m2", None),
            ("small", "m2", "t1"),
            ("small", "m2", "t2"),
        ]
        * 2,
    ]
    edges_df = spark.createDataFrame(edges, "scope string, member string, tie string")
    assert values(
        components.assign_components(edges_df, ["scope"], "member", "tie")
    ) == brute_force_components(edges)
