"""Sharding by hierarchical weighted rendezvous hashing, using only built-in Spark functions.

A key is routed from region to rack to shard. At each level, every child gets an exponentially
distributed score from a hash of its name and the key, with its weight as the rate, and the lowest
score wins (the "straw" buckets of Weil et al., "CRUSH", 2006). A child's score is independent of
its siblings, so changing weights only moves rows into or out of the reweighted subtrees.

An out-of-service shard keeps its position and weight in the tree, and its keys fall back to the
best-scoring in-service shard. Bringing it into service therefore moves rows only to that shard.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from haulmail.llm.blocks import column_named

_LEVELS = ("region", "rack", "number")
_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. In-service shards get rows in proportion to their weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


@dataclass(frozen=True)
class _Node:
    name: str
    shards: tuple[Shard, ...]
    children: tuple["_Node", ...]

    @property
    def weight(self) -> float:
        return math.fsum(shard.weight for shard in self.shards)

    @property
    def serving_children(self) -> list["_Node"]:
        return [
            node
            for node in self.children
            if any(shard.in_service for shard in node.shards)
        ]

    @property
    def is_complete(self) -> bool:
        return all(shard.in_service for shard in self.shards)


def build_uniform_layout(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[Shard]:
    """Lay out equal-weight shards rack by rack. Adding a shard moves rows only to the new shard."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            n,
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            in_service=n < n_shards,
        )
        for n in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for `key`. Keys are cast to string, and all nulls share one shard."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")
    if not all(0 < shard.weight < math.inf for shard in layout):
        raise ValueError("weights must be positive and finite")
    if not any(shard.in_service for shard in layout):
        raise ValueError("at least one shard must be in service")

    nodes, node_index = [_build_subtree((), layout)], lit(0)
    for _ in _LEVELS:
        nodes, node_index = _select_child(key.cast("string"), nodes, node_index)
    return _json_literal([node.shards[0].number for node in nodes], "array<int>")[
        node_index
    ]


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key_col: str = "doc_id",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``shard``, derived from `key_col`, and ``slot``, a contiguous 0-based index per shard.

    Slots are ordered by the hash of `id_col`, so each shard has a reproducible pseudorandom order.
    They are numbered per hash range, so no task sorts an entire shard or all rows of a hot key.

    Rows with the same id, including null, get consecutive slots ordered by a hash of their content.
    Existing ``shard`` and ``slot`` columns are overwritten. Empty input produces empty output.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (
        _RANGES_PER_PARTITION * n_partitions // max(len(layout), 1) + 1
    ).bit_length()
    sharded = df.select(
        struct(*map(column_named, df.drop("shard", "slot").columns)).alias("row"),
        # A non-nullable column keeps Spark from recomputing the scores in a pre-join null check.
        coalesce(shard_for_key(col(key_col), layout), lit(-1)).alias("shard"),
        shiftright(xxhash64(id_col), 64 - range_bits).alias("range"),
        xxhash64(id_col).alias("turn"),
    )
    shard_window = Window.partitionBy("shard").orderBy("range")
    range_offsets = (
        sharded.groupBy("shard", "range")
        .count()
        .select(
            "shard",
            "range",
            (F.sum("count").over(shard_window) - col("count")).alias("first"),
        )
    )
    range_window = Window.partitionBy("shard", "range").orderBy(
        "turn", xxhash64(to_json("row"))
    )
    slot = col("first") + row_number().over(range_window) - 1
    return sharded.join(range_offsets, ["shard", "range"]).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_subtree(path: tuple[str | int, ...], shards: Sequence[Shard]) -> _Node:
    branches: dict[str | int, list[Shard]] = {}
    if len(path) < len(_LEVELS):
        for shard in shards:
            branches.setdefault(getattr(shard, _LEVELS[len(path)]), []).append(shard)
    children = tuple(
        _build_subtree((*path, label), group) for label, group in branches.items()
    )
    return _Node(json.dumps(path), tuple(shards), children)


def _select_child(
    key: Column, parents: list[_Node], parent_index: Column
) -> tuple[list[_Node], Column]:
    """Return the next level's nodes and the index among them of the parent's selected child."""
    nodes = [child for node in parents for child in node.serving_children]
    index_by_name = {node.name: index for index, node in enumerate(nodes)}
    children_by_parent = [
        [
            {"place": index_by_name[c.name], "name": c.name, "weight": c.weight}
            for c in p.serving_children
        ]
        for p in parents
    ]

    def score_child(child: Column) -> Column:
        penalty = when(lit(False), 0.0)
        for node in nodes:
            if not node.is_complete:
                penalty = penalty.when(
                    child["place"] == index_by_name[node.name],
                    _active_score_gap(key, node),
                )
        score = _rendezvous_score(
            key, child["name"], child["weight"]
        ) + penalty.otherwise(0.0)
        return struct(score.alias("time"), child["place"].alias("place"))

    candidates = _json_literal(
        children_by_parent,
        "array<array<struct<place: int, name: string, weight: double>>>",
    )
    return nodes, array_min(transform(candidates[parent_index], score_child))["place"]


def _rendezvous_score(key: Column, name: Column, weight: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(name, key), 12) + 0.5) / float(1 << 52)
    return -log(uniform) / weight


def _active_score_gap(key: Column, node: _Node) -> Column:
    """Return the score gap between a node's best in-service shard and its best shard overall."""
    if node.is_complete:
        return lit(0.0)
    scores = {
        c.name: _rendezvous_score(key, lit(c.name), lit(c.weight))
        for c in node.children
    }
    active_scores = [
        scores[child.name] + _active_score_gap(key, child)
        for child in node.serving_children
    ]
    return array_min(array(*active_scores)) - array_min(array(*scores.values()))


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
