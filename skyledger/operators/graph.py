"""Graph algorithms over a DataFrame of edges, as repeated joins whose state is written to shared storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit, row_number, try_divide

from skyledger.sources.scratch import materialize

# How many steps are chained in one plan before their result is written down and checked.
_STEPS_PER_PLAN = 10
_HOPS_PER_PLAN = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """For undirected ``src``-``dst`` edges, each ``node`` with the smallest node of its ``component``.

    The smallest nodes themselves are left out. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a long path takes a
    number of passes that grows with the logarithm of its length, and edges never multiply.
    """
    links = edges.selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    ).filter("high != low")
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.toDF("node", "component")


def _min_neighbours(links: DataFrame, node: str) -> DataFrame:
    return links.groupBy("high").agg(F.min("low")).toDF(node, "lowest")


def _large_star(links: DataFrame) -> DataFrame:
    # The root of a large component is the low end of most links; a written side lets that key be split.
    moved = links.join(materialize(_min_neighbours(links, "low")), "low", "left")
    return moved.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(links: DataFrame) -> DataFrame:
    moved = links.join(_min_neighbours(links, "high"), "high")
    return moved.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node that links to a lower one has no other link."""
    ends = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        ends.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS busy"))
        .filter("busy")
        .isEmpty()
    )


def hop_counts(edges: DataFrame) -> DataFrame:
    """Per ``node`` and distance in ``hops``: the number of nodes ``reached`` and the ``first_reached``.

    The edges are directed, from ``src`` to ``dst``. All breadth-first searches advance together. A
    node's targets are bits in 64-bit words, one row per word, so a hop moves a row per edge and word
    rather than per edge and target: ``known`` marks all targets so far and ``at<n>`` those exactly n
    hops away. The nodes are numbered in one task, so they must be a dimension, such as airports.
    """
    edges = materialize(edges.select("src", "dst"))
    number = row_number().over(Window.orderBy("node")) - 1
    nodes = materialize(_nodes(edges).withColumn("number", number))
    links = edges.selectExpr("src", "dst", "false AS is_loop").union(
        nodes.selectExpr("node", "node", "true")
    )

    state = nodes.selectExpr(
        "node",
        "number div 64 AS word",
        "shiftleft(1L, number % 64) AS known",
        "known AS at0",
    )
    levels, hops = [], 0
    while not levels or not state.filter(f"at{hops} != 0").isEmpty():
        state, first = state.select("node", "word", "known", f"at{hops}"), hops + 1
        for hops in range(first, first + _HOPS_PER_PLAN):
            state = _expand_frontier(links, state, hops)
        state = materialize(state)
        by_distance = ", ".join(
            f"{distance}, at{distance}" for distance in range(first, hops + 1)
        )
        levels.append(
            state.selectExpr(
                "node", "word", f"explode(map({by_distance})) AS (hops, bits)"
            )
        )

    # Unless only the sign bit is set, bits ^ (bits - 1) marks everything up to the lowest set bit.
    lowest_bit = expr(
        "if(shiftleft(bits, 1) = 0, 63, bit_count(bits ^ (bits - 1)) - 1)"
    )
    counts = (
        reduce(DataFrame.union, levels)
        .filter("bits != 0")
        .groupBy("node", "hops")
        .agg(
            F.sum(bit_count("bits")).alias("reached"),
            F.min(col("word") * 64 + lowest_bit).alias("number"),
        )
    )
    return counts.join(nodes.withColumnRenamed("node", "first_reached"), "number").drop(
        "number"
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def _expand_frontier(links: DataFrame, state: DataFrame, hops: int) -> DataFrame:
    """Add ``at<hops>``: what a node's neighbours reached last and it has not. Its loop brings its own row along."""
    last = f"at{hops - 1}"
    carried = [
        f"bit_or(if(is_loop, {name}, 0)) AS {name}"
        for name in state.columns
        if name.startswith("at")
    ]
    known = f"bit_or(if(is_loop, known, {last})) AS known"
    reached = f"bit_or({last}) & ~bit_or(if(is_loop, known, 0)) AS at{hops}"
    offered = links.join(state, expr(f"dst = node AND (is_loop OR {last} != 0)"))
    return offered.groupBy(expr("src AS node"), "word").agg(
        *map(expr, [known, *carried, reached])
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """The weighted PageRank ``score`` of each ``node`` of directed ``src``-``dst``-``weight`` edges.

    A node without outgoing edges shares its score among all nodes. Every node thus gets the same
    *base* besides what flows in, and the scores are proportional to it. Once no score moves in a step
    by more than a fraction of the base, each is within that fraction of its limit; half the
    ``tolerance`` is spent on that and half on the final scaling to a sum of one.
    """
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    flows = edges.join(outflow, "src").selectExpr(
        "src", "dst", f"{damping}D * weight / outflow AS share"
    )
    # A loop without a share keeps every node, and its previous score, in the result of each step.
    links = materialize(flows.union(_nodes(edges).selectExpr("node", "node", "NULL")))

    scores = links.filter("share IS NULL").selectExpr("src", "1D AS score")
    total = node_count = scores.count()
    base, settled = 1 - damping, node_count == 0
    while not settled:
        scores = scores.withColumn("base", lit(base))
        for _ in range(_STEPS_PER_PLAN):
            scores = _propagate_scores(links, scores)
        scores = materialize(scores)
        movement, growth, total = scores.selectExpr(
            "max(abs(change))", "sum(change)", "sum(score)"
        ).first()
        settled = movement <= base * tolerance / (2 + tolerance)
        # Dead ends leak score. This base hands it back, so the total need not drift to a new level.
        base -= growth / node_count
    return scores.select(
        col("src").alias("node"), try_divide("score", lit(total)).alias("score")
    )


def _propagate_scores(links: DataFrame, scores: DataFrame) -> DataFrame:
    received = scores.join(links, "src").groupBy(expr("dst AS src"))
    score = "max(base) + zeroifnull(sum(score * share))"
    change = f"{score} - max(if(share IS NULL, score, NULL))"
    return received.agg(
        *map(expr, ("max(base) AS base", f"{score} AS score", f"{change} AS change"))
    )
