"""Near-duplicate detection with SimHash fingerprints.

Exact duplicates share a fingerprint, so the search runs on distinct fingerprints only. Fingerprints are
bucketed by Golay key (see :mod:`~skyledger.llm.golay`), and Hamming distances are verified within each bucket.
Each bucket emits only enough edges to preserve connectivity rather than all pairs, and the edges from all
buckets are merged into connected components. No matches are lost at any scale.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    format_string,
    inline,
    isnull,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from skyledger.llm import golay
from skyledger.llm.corpus import (
    select_one_row_per_key,
    read_documents,
    row_key,
    text_or_empty,
)
from skyledger.llm.workers import apply_batch_udf, apply_row_udf
from skyledger.operators.graph import connected_components
from skyledger.sources.scratch import materialize

SHINGLE_WORDS = 3
BLOCK_SIZE = 1024

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
_EDGES_SCHEMA = "array<struct<src: bigint, dst: bigint>>"


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: each bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words returns zero.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component_size`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest ID in the
    connected component and is null only if all its IDs are null. Null texts and texts with no words have
    fingerprint zero and are linked as usual. Duplicate rows are each returned and counted, and other columns
    are ignored. ``block_size`` only bounds how many fingerprints are compared at once.
    """
    return _assign_components(docs_df, shingle_words, max_distance, block_size).select(
        "row_key.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one full row per :func:`find_near_duplicates` component, keeping the smallest ID."""
    components_df = _assign_components(docs_df, shingle_words, max_distance, block_size)
    return select_one_row_per_key(
        docs_df, components_df.filter("row_key = keeper").select("row_key")
    )


def _assign_components(
    docs_df: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint_col = apply_row_udf(
        lambda text: fingerprint(text, shingle_words), "bigint", text_or_empty()
    )
    hashed_df = materialize(
        docs_df.select(row_key(), fingerprint_col.alias("fingerprint"))
    )
    nulls_last_key = struct(isnull("row_key.doc_id").alias("anonymous"), "row_key")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first"), count("*").alias("copies")
        )
    )

    roots_df = connected_components(
        link_fingerprints(distinct_df, max_distance, block_size)
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(roots_df, "fingerprint", "left")
    members_df = materialize(
        members_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_key = F.min("first")["row_key"].alias("keeper")
    component_size = F.sum("copies").alias("component_size")
    components_df = members_df.groupBy("root").agg(canonical_key, component_size)
    # Both joins read materialized tables, so AQE can split partitions skewed by a large component or duplicate group.
    return hashed_df.join(
        members_df.select("fingerprint", "root").join(
            materialize(components_df), "root"
        ),
        "fingerprint",
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``src``-``dst`` edges between distinct fingerprints that yield the same components as all matching pairs."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints that are 0 to {golay.MAX_DISTANCE} bits apart"
        )
    keys = apply_batch_udf(
        lambda values: golay.fuzzy_keys(np.array(values, np.int64)),
        "array<bigint>",
        "fingerprint",
    )
    keyed_df = fingerprints_df.select("fingerprint", keys.alias("keys")).select(
        "fingerprint", explode(array_distinct("keys")).alias("key")
    )
    edges = apply_row_udf(
        lambda members: _star_edges(members, max_distance), _EDGES_SCHEMA, "members"
    )
    return (
        _build_candidate_groups(keyed_df, block_size)
        .select(edges.alias("edges"))
        .select(inline("edges"))
    )


def _build_candidate_groups(keyed_df: DataFrame, block_size: int) -> DataFrame:
    """Build ``members`` arrays so that every pair of fingerprints sharing a key appears in at least one array.

    Oversized buckets are hash partitioned into blocks, and each pair of blocks forms a tile. Tiles are
    distributed across tasks, and each holds at most about ``2 * block_size`` fingerprints.
    """
    hot_keys_df = keyed_df.groupBy("key").count().filter(col("count") > 2 * block_size)
    block_counts_df = materialize(
        hot_keys_df.select("key", ceil(col("count") / block_size).alias("blocks"))
    )
    tiles_sql = """
        if(blocks IS NULL, array(0L), transform(
            array_remove(sequence(0L, blocks - 1), block),
            other -> least(block, other) * blocks + greatest(block, other)))
    """
    return (
        keyed_df.join(block_counts_df, "key", "left")
        .withColumn("block", pmod(xxhash64("fingerprint"), "blocks"))
        .select("key", "fingerprint", explode(expr(tiles_sql)).alias("tile"))
        .repartition("key", "tile")
        .groupBy("key", "tile")
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .filter(size("members") > 1)
    )


def _star_edges(members: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Find components by Hamming distance and return edges from each component's first member to its other members."""
    bits = np.array(members, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    unvisited, edges = adjacency.sum(axis=1) > 1, []
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            edges += [(members[root], members[index]) for index in frontier]
    return edges


def query_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate component, using a maximum Hamming distance of three."""
    return find_near_duplicates(read_documents(spark, root))
