"""Weighted rendezvous hashing over a tree of regions, racks and shards, using only built-in Spark functions.

At each level, every child draws an exponential arrival time from a hash of the row key and its own name,
with a rate equal to its weight, and the earliest child is selected. Each shard therefore receives rows in
proportion to its weight. Draws are independent of other children, so changing a weight moves rows only
into, out of or within the subtrees that contain it.

A rack may also have vacant locations that reserve weight for future shards. A subtree with vacancies
uses the arrival time of its earliest occupied location. Filling a location changes no draws, so the new shard
takes its share from all existing shards and no rows move between them. Vacating the location reverses this.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    crc32,
    explode,
    from_json,
    length,
    lit,
    log,
    struct,
    transform,
    when,
)

from skyledger.llm.corpus import read_documents, text_or_empty
from skyledger.llm.expressions import unit_hash
from skyledger.llm.positions import with_positions
from skyledger.sources.scratch import materialize

SHARDS = 24

_LEVELS = 3
_NODE_FIELDS = "name: string, path: string, weight: double, shard: int, vacancies: boolean, vacant: boolean"
_TREE_SCHEMA = f"array<struct<{_NODE_FIELDS}, children: array<struct<{_NODE_FIELDS}, children: array<struct<{_NODE_FIELDS}>>>>>>"


class ShardLocation(NamedTuple):
    """A named location in a rack and its assigned ``shard``, which is None if the location is vacant."""

    region: str
    rack: str
    name: str
    shard: int | None
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[ShardLocation]:
    """Lay out equally weighted shards 0 to ``num_shards`` - 1, rack by rack. Adding a shard moves rows only into it."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        ShardLocation(
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            f"place-{n}",
            n if n < num_shards else None,
        )
        for n in range(num_shards + -num_shards % shards_per_region)
    ]


def locate_shard(key: Column | str, layout: Sequence[ShardLocation]) -> Column:
    """Return the ``region``, ``rack`` and ``shard`` for a key, hashed as a string. Null is a valid key."""
    shard_ids = [location.shard for location in layout if location.shard is not None]
    if (
        not shard_ids
        or len(set(shard_ids)) < len(shard_ids)
        or len({location[:_LEVELS] for location in layout}) < len(layout)
    ):
        raise ValueError(
            "A layout needs at least one shard, and no shard or place may be listed twice"
        )
    if not all(0 < location.weight < float("inf") for location in layout):
        raise ValueError("Weights must be positive")
    key = (col(key) if isinstance(key, str) else key).cast("string")

    def select_leaf(nodes: Column, ancestors: list[Column]) -> Column:
        level = len(ancestors) + 1
        times = transform(
            nodes,
            lambda node, index: struct(
                _first_arrival_time(key, node, level), index.alias("index")
            ),
        )
        selected = F.slice(nodes, array_min(times)["index"] + 1, 1)
        if level < _LEVELS:
            return transform(
                selected,
                lambda node: select_leaf(node["children"], [*ancestors, node["name"]]),
            )[0]
        return struct(
            ancestors[0].alias("region"),
            ancestors[1].alias("rack"),
            selected[0]["shard"].alias("shard"),
        )

    return select_leaf(
        from_json(lit(json.dumps(_build_subtrees(sorted(layout), 1))), _TREE_SCHEMA), []
    )


def _build_subtrees(locations: list[ShardLocation], level: int) -> list[dict]:
    nodes = []
    for path, group in groupby(locations, lambda location: location[:level]):
        leaves = list(group)
        vacant_flags = [location.shard is None for location in leaves]
        node = {
            "name": path[-1],
            "path": json.dumps(path),
            "vacancies": any(vacant_flags),
            "vacant": all(vacant_flags),
        }
        content = (
            {"children": _build_subtrees(leaves, level + 1)}
            if level < _LEVELS
            else {"shard": leaves[0].shard}
        )
        nodes.append(
            node | content | {"weight": sum(location.weight for location in leaves)}
        )
    return nodes


def _exponential_draw(key: Column, node: Column) -> Column:
    return -log(unit_hash(key, node["path"])) / node["weight"]


def _first_arrival_time(key: Column, node: Column, level: int) -> Column:
    """Return the earliest arrival time among the occupied locations under a node.

    The node's draw is the arrival time of its earliest location, vacant or not. The exponential distribution is
    memoryless, so the children's draws give the additional delay until the earliest occupied location.
    """
    arrival_time = _exponential_draw(key, node)
    if level < _LEVELS:
        min_occupied_time = array_min(
            transform(
                node["children"],
                lambda child: _first_arrival_time(key, child, level + 1),
            )
        )
        min_time = array_min(
            transform(node["children"], lambda child: _exponential_draw(key, child))
        )
        arrival_time += when(node["vacancies"], min_occupied_time - min_time).otherwise(
            0.0
        )
    return when(node["vacant"], float("inf")).otherwise(arrival_time)


def assign_shards(
    df: DataFrame,
    layout: Sequence[ShardLocation],
    key_col: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a consecutive row number in the shard's pseudorandom order.

    Existing columns with these names are replaced; all others are preserved. Rows with the same key, including
    null, share a shard but get distinct slots. They are numbered across multiple tasks, with the ``ties`` columns
    as tie-breakers. The input is read twice.
    """
    row = col("row")
    for level in ("region", "rack", "shard"):
        row = row.withField(level, col("location")[level])
    located_df = df.select(
        struct("*").alias("row"),
        explode(array(locate_shard(key_col, layout))).alias("location"),
    )
    return with_positions(
        located_df.select(row.alias("row")).select("row.*"),
        "shard",
        [key_col, *ties],
        "slot",
    )


def write_shards(
    df: DataFrame, layout: Sequence[ShardLocation], path: str, key_col: str = "doc_id"
) -> None:
    """Write Parquet partitioned by shard. Multiple tasks can write a shard; file name order matches slot order."""
    assigned_df = assign_shards(df, layout, key_col)
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def query_shard_manifest(
    spark: SparkSession, root: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard, slot and length-prefixed record size, and its shard after scaling out by one."""
    content = text_or_empty().cast("binary")
    size = (length(content).cast("long") + 8).alias("size")
    checksum = crc32(content).alias("text_crc32")
    records_df = materialize(
        read_documents(spark, root).select("doc_id", size, checksum)
    )
    return assign_shards(
        records_df, build_uniform_layout(num_shards), ties=["text_crc32", "size"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        locate_shard("doc_id", build_uniform_layout(num_shards + 1))["shard"].alias(
            "grown_shard"
        ),
        "region",
        "rack",
    )
