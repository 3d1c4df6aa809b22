"""Connected components: group members that are transitively linked by shared identifiers (the `tie` column).

Edges never cross a scope, such as a web property. A scope known to have few edges is resolved in a single task, in
parallel with the others. A larger one is first reduced with joins, using the randomised contraction of Bögeholz, Brand
and Todor ("In-database connected component analysis", 2020), which removes a constant fraction of nodes per iteration.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from spendloom.primitives.joins import join_summary
from spendloom.primitives.picking import union_by_name
from spendloom.primitives.scratch import stage
from spendloom.primitives.tasks import runs_in_tasks

MAX_TASK_LINKS = 250_000


def assign_components(
    pairs: DataFrame, scope: Sequence[str], member: str, tie: str
) -> DataFrame:
    """Return each member with its component's smallest member (`first_member`) and `members` and `ties` counts.

    `tie` is the identifier column that links members; nulls create no edges. Each member is mapped to its smallest
    identifier, so only members with several identifiers add edges, and even a heavily skewed identifier is a single
    node. Members without an identifier bypass the graph and become singleton components.
    """
    non_null_pairs = stage(
        pairs.select(*scope, member, tie).dropna(subset=tie).distinct()
    )
    member_nodes = non_null_pairs.groupBy(*scope, member).agg(F.min(tie).alias("node"))
    links = non_null_pairs.join(member_nodes, [*scope, member]).select(
        *scope, col("node").alias("a"), col(tie).alias("b")
    )
    nodes = union_by_name(
        member_nodes, non_null_pairs.select(*scope, col(tie).alias("node")).distinct()
    )
    labelled_nodes = stage(
        _relabel_nodes(nodes, "node", find_connected_components(links, scope), scope)
    )
    component_stats = labelled_nodes.groupBy(*scope, "node").agg(
        F.min(member).alias("first_member"),
        count(member).alias("members"),
        count_if(isnull(member)).alias("ties"),
    )
    null_id_members = pairs.where(isnull(tie)).select(*scope, member).distinct()
    singletons = null_id_members.join(
        member_nodes, [*scope, member], "left_anti"
    ).withColumns({"first_member": col(member), "members": lit(1), "ties": lit(0)})
    linked_members = join_summary(
        labelled_nodes.dropna(subset=member), component_stats, [*scope, "node"]
    )
    return union_by_name(linked_members, singletons).select(
        *scope, member, "first_member", "members", "ties"
    )


def find_connected_components(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Given edges between string nodes `a` and `b`, map each linked `node` to its component's root node (`label`)."""
    scope = list(scope)
    mappings: list[DataFrame] = []
    small_scope_links: list[DataFrame] = []
    while True:
        links = stage(links.where("a != b").distinct())
        large_scopes = links.groupBy(scope).count().where(col("count") > MAX_TASK_LINKS)
        if large_scopes.isEmpty():
            break
        small_scope_links.append(join_summary(links, large_scopes, scope, "left_anti"))
        links = join_summary(links, large_scopes, scope, "left_semi")
        mappings.append(
            stage(_label_by_min_hash_neighbour(links, scope, seed=len(mappings)))
        )
        links = _relabel_nodes(
            _relabel_nodes(links, "a", mappings[-1], scope), "b", mappings[-1], scope
        )
        links = links.select(
            *scope, least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
    schema = links.toDF(*scope, "node", "label").schema
    labels = (
        union_by_name(links, *small_scope_links)
        .groupBy(scope)
        .applyInArrow(_label_with_union_find, schema)
    )
    for mapping in reversed(mappings):
        labels = stage(labels)
        labels = union_by_name(
            _relabel_nodes(mapping, "label", labels, scope),
            labels.join(mapping, [*scope, "node"], "left_anti"),
        )
    return labels


def _label_by_min_hash_neighbour(
    links: DataFrame, scope: list[str], seed: int
) -> DataFrame:
    """Label each node with the node that has the lowest hash among itself and its neighbours."""
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), column).alias("draw"), col(column).alias("label")
            )
            for column in "ab"
        )
    )
    endpoints = links.select(
        *scope, explode(array("a", "b")).alias("node"), min_endpoint.alias("drawn")
    )
    return endpoints.groupBy(*scope, "node").agg(F.min("drawn")["label"].alias("label"))


def _relabel_nodes(
    rows: DataFrame, column: str, labels: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        *scope, col("node").alias(column), col("label").alias("new_label")
    )
    joined = rows.join(lookup, [*scope, column], "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(rows.columns)


@runs_in_tasks
def _label_with_union_find(links: pa.Table) -> pa.Table:
    """Label the nodes of one scope using union-find. The input has at most `MAX_TASK_LINKS` edges."""
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist(), strict=True):
        parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    scope_table = links.drop_columns(["a", "b"]).take([0] * len(nodes))
    return scope_table.append_column("node", pa.array(nodes)).append_column(
        "label", pa.array(map(find_root, nodes))
    )
