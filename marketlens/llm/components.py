"""Connected components for graphs of any size, using iterative graph contraction."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tasks import map_rows
from marketlens.operators.joins import join_summary
from marketlens.storage.scratch import materialize

# Maximum number of edges to process with union-find in a single task.
EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with the minimum id in its ``component``.

    Each pass contracts every node into its leader: the first among itself and its neighbours in a
    new random order (Łącki, Mirrokni and Włodarczyk, 2018). Even long chains therefore collapse in
    a logarithmic number of passes. The first pass orders by id instead, because a duplicate cluster
    is a star around its minimum id, which a random order would only halve. Once at most
    ``task_links`` edges remain, a single task resolves them with union-find.
    """
    links = materialize(links.select("a", "b"))
    leader_maps = []
    while links.count() > task_links:
        leader_maps.append(materialize(_leaders(links, len(leader_maps))))
        links = materialize(_contract_edges(links, leader_maps[-1]))

    labels = materialize(
        map_rows(links.coalesce(1), _union_find, "node bigint, component bigint")
    )
    if not leader_maps:
        return labels
    for leaders in reversed(leader_maps):
        joined = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = materialize(
            joined.select("node", F.coalesce("component", "leader").alias("root"))
        )
    min_ids = labels.groupBy("root").agg(F.min("node").alias("component"))
    return materialize(
        join_summary(labels, min_ids, "root").select("node", "component")
    )


def _leaders(links: DataFrame, passes_done: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        priority = F.xxhash64(endpoint, F.lit(passes_done)) if passes_done else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(endpoint).alias("id"))

    min_key = F.least(sort_key("a"), sort_key("b")).alias("best")
    endpoints = links.select(F.explode(F.array("a", "b")).alias("node"), min_key)
    return endpoints.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = links.join(leaders.toDF("a", "x"), "a").join(
        leaders.toDF("b", "y"), "b"
    )
    normalized = relabelled.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()


def _union_find(links: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for edge in links:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)
