"""Tests for the generic operators against hand-computed or brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from skyledger.operators import graph
from skyledger.operators.keys import upsert
from skyledger.operators.ordered_groups import OrderedGroups
from skyledger.operators.ranking import SortKey, page_by_cursor, page_by_offset
from skyledger.schemas import BIGINT, STRING, struct
from skyledger.sources.literals import literal_table
from tests.support import rows, values


def numbers(spark, column_names: str, records):
    return literal_table(
        spark, struct(**dict.fromkeys(column_names.split(), BIGINT)), records
    )


def test_upsert_updates_only_specified_columns(spark):
    target_df = numbers(spark, "id kept fresh", [(1, None, 10), (2, 20, 20)])
    updates_df = numbers(spark, "id kept fresh", [(1, 11, None), (3, 33, 33)])
    assert rows(upsert(target_df, updates_df, ["id"], ["fresh"])) == [
        (1, None, None),
        (2, 20, 20),
        (3, 33, 33),
    ]


def test_pagination_returns_every_row_exactly_once(spark):
    records = [(row_id % 4, row_id) for row_id in range(11)]
    df = numbers(spark, "score id", records)
    expected = sorted(records, key=lambda row: (-row[0], row[1]))

    pages = [
        page_by_offset(df, [desc("score"), "id"], offset, 4, "all")
        for offset in (0, 4, 8, 12)
    ]
    offset_rows = [row for page in pages for row in rows(page)]
    assert offset_rows == [
        (position, *row, 11) for position, row in enumerate(expected, start=1)
    ]

    cursor_rows = []
    sort_keys = [SortKey("score", descending=True), SortKey("id")]
    while page := rows(
        page_by_cursor(df, sort_keys, cursor_rows[-1] if cursor_rows else None, 4)
    ):
        cursor_rows += [row[1:] for row in page]
    assert cursor_rows == expected


def test_page_is_empty_for_zero_limit_or_offset_past_end(spark):
    df = spark.range(50).groupBy(expr("id % 7 AS key")).count()
    assert page_by_offset(df, ["key"], 3, 0, "all").isEmpty()
    assert page_by_offset(df, ["key"], 1_000_000, 10, "all").isEmpty()
    with pytest.raises(ValueError, match="negative"):
        page_by_offset(df, ["key"], -1, 10, "all")


def test_splitting_skewed_group_preserves_results(spark):
    rng = random.Random(3)
    records = [
        (0 if step < 900 else step % 40, step, step if rng.random() < 0.01 else None)
        for step in range(1200)
    ]
    groups = OrderedGroups.of(
        numbers(spark, "key step mark", records), ["key"], ["step"], max_group_rows=100
    )
    result_df = (
        groups.with_position("position").with_previous("previous", col("mark")).rows
    )

    expected = []
    position_by_key = defaultdict(int)
    last_mark_by_key = {}
    for key, step, mark in records:
        position_by_key[key] += 1
        expected.append((step, position_by_key[key], last_mark_by_key.get(key)))
        last_mark_by_key |= {} if mark is None else {key: mark}
    assert rows(result_df, "step", "position", "previous") == expected
    assert max(values(groups.rows.groupBy("key", "_slice").count(), "count")) <= 100


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(path[:-1], path[1:], strict=True),
        *((120, leaf) for leaf in range(100, 110)),
        (120, 100),
        (200, 200),
    ]
    components = dict(
        graph.connected_components(numbers(spark, "src dst", edges)).collect()
    )
    assert components == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 110), 120], 100
    )


def test_hop_counts_match_bfs_from_every_node(spark):
    rng = random.Random(9)
    edges = {(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(600)}
    expected = []
    for origin in {src for src, _ in edges}:
        visited, frontier, hops = {origin}, {origin}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected.append((origin, hops, len(frontier), min(frontier)))
    assert rows(
        graph.hop_counts(literal_table(spark, struct(src=STRING, dst=STRING), edges))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 5), (0, 2, 1), (1, 2, 2), (2, 0, 1), (2, 3, 4), (4, 0, 1)],
        [
            *((0, leaf, leaf) for leaf in range(1, 9)),
            *((leaf, 0, 1) for leaf in range(1, 9)),
        ],
    ],
    ids=["with a dead end", "periodic"],
)
def test_page_rank_is_within_tolerance_of_fixed_point(spark, edges):
    num_nodes = 1 + max(max(src, dst) for src, dst, _ in edges)
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[dst, src] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    scores = [
        score
        for _, score in rows(
            graph.page_rank(numbers(spark, "src dst weight", edges)), "node", "score"
        )
    ]
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores) == pytest.approx(1)
