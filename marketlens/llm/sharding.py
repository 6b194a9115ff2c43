"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and the
child's name, with its weight as the rate, and the lowest score is selected. Children are therefore
chosen in proportion to their weights, and changing a weight only moves rows between that child and
its siblings.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import deterministic_uniform
from marketlens.operators.ranking import with_row_number

TREE_DEPTH = 3

# (region,), (region, rack) or (region, rack, shard number).
Path = tuple[str] | tuple[str, str] | tuple[str, str, int]


@dataclass(frozen=True)
class ShardTree:
    """Weights for each region, rack and shard. A weight of 0 drains the node's entire subtree."""

    weights: Mapping[Path, float]

    @classmethod
    def of(cls, shards: Mapping[tuple[str, str, int], float]) -> ShardTree:
        """Build a tree from shard weights, summing them to get rack and region weights."""
        if len({path[-1] for path in shards}) < len(shards):
            raise ValueError("Shard numbers must be unique.")
        weights: Counter = Counter()
        for path, weight in shards.items():
            weights.update({path[:depth]: weight for depth in range(1, TREE_DEPTH + 1)})
        return cls(dict(weights))

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Build a uniform tree with ``racks`` per region and ``shards`` per rack, numbered from 0."""
        positions = enumerate(product(range(regions), range(racks), range(shards)))
        return cls.of(
            {
                (f"region-{a}", f"rack-{b}", shard_id): 1.0
                for shard_id, (a, b, _) in positions
            }
        )

    def grown(self, region: str, rack: str, weight: float = 1.0) -> ShardTree:
        """Return a copy with one additional shard. Rows move only to the new shard.

        Existing racks and regions keep their weights. A shard in an existing rack therefore takes
        rows only from that rack, one in a new rack from its region, and one in a new region evenly
        from all shards.
        """
        path = (
            region,
            rack,
            1 + max(path[-1] for path in self.weights if len(path) == TREE_DEPTH),
        )
        return ShardTree(
            {path[:depth]: weight for depth in range(1, TREE_DEPTH + 1)} | self.weights
        )

    def reweighted(self, path: Path, weight: float) -> ShardTree:
        """Return a copy with a new weight for one region, rack or shard."""
        if path not in self.weights:
            raise KeyError(path)
        return ShardTree({**self.weights, path: weight})

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key, scoring only the children of nodes on its path."""
        key_str, node_index = key.cast("string"), F.lit(0)

        def score_child(child: Column) -> Column:
            score = (
                -F.log(deterministic_uniform(key_str, child["name"])) / child["weight"]
            )
            return F.struct(score, child["place"].alias("place"))

        for sibling_groups in self._levels():
            schema = "array<array<struct<name: string, weight: double, place: int>>>"
            children = F.get(
                F.from_json(F.lit(json.dumps(sibling_groups)), schema), node_index
            )
            node_index = F.array_min(F.transform(children, score_child))["place"]
        return node_index

    def _levels(self) -> list[list[list[dict]]]:
        """Return each level's nodes grouped by parent, omitting those with no active shard."""
        shards = [
            path
            for path in sorted(self.weights)
            if len(path) == TREE_DEPTH
            and all(self.weights[path[: n + 1]] > 0 for n in range(TREE_DEPTH))
        ]
        if not shards:
            raise ValueError("No shard has any weight.")
        levels = []
        for depth in range(1, TREE_DEPTH + 1):
            children_by_parent: dict[tuple, list[dict]] = {}
            for i, path in enumerate(dict.fromkeys(shard[:depth] for shard in shards)):
                node_index = path[-1] if depth == TREE_DEPTH else i
                child = {
                    "name": json.dumps(path),
                    "weight": self.weights[path],
                    "place": node_index,
                }
                children_by_parent.setdefault(path[:-1], []).append(child)
            levels.append(list(children_by_parent.values()))
        return levels


def with_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add ``shard``, determined by ``doc_id`` and the tree, and ``slot``, the row's index in it.

    Slots are contiguous from 0 and ordered by a hash of the id, so each shard is shuffled. Rows
    with the same id, including null, get adjacent slots in the same shard. No task needs to hold
    an entire shard.
    """
    string_columns = [
        F.col(_quote_identifier(name)).cast("string") for name in docs.columns
    ]
    keyed = docs.select(
        F.struct("*").alias("row"),
        tree.shard_of(F.col("doc_id")).alias("shard"),
        F.xxhash64("doc_id").alias("draw"),
        F.xxhash64(*string_columns).alias("content"),
        # Identical rows can be in any order. This tiebreaker lets large runs span multiple tasks.
        F.spark_partition_id().alias("origin"),
    )
    numbered = with_row_number(keyed, ["draw", "content", "origin"], within=["shard"])
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``with_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
