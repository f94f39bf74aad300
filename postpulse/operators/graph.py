"""Iterative graph algorithms on DataFrames: connected components, PageRank.

Each round is a join and an aggregation over edge and vertex tables. Every
round's result is written with a reliable ``checkpoint()`` into the session's
shared checkpoint folder: the next round reads it twice (as the join side and as
the previous state), so without the cut the plan would double every round, and
a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.config import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as ``src``, ``dst`` columns of any
    orderable type.

    Returns ``node``, ``component``: the least node of the node's component.
    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    each node links its greater neighbours, then its lesser ones, to the least
    node it sees. The edges shrink to one star per component in a number of
    rounds that grows with the logarithm of the longest path, and the loop ends
    only when a round changes nothing. Each step joins the edges with one
    minimum per node, so a hub's edges can be split over tasks. Edges with a
    null end are ignored; a self-edge makes its node a component of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ends = _directed(ends, "src", "dst").checkpoint()
    nodes = ends.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    links = ends.filter("high != low")
    before = _fingerprint(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _directed(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges as ``high``, ``low``."""
    return edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return both.filter("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter("low != least").select(
        F.col("low").alias("high"), F.col("least").alias("low")
    )
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free hash of them."""
    return tuple(links.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))
    ).first())


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 500,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank with weighted edges and dangling nodes.

    ``nodes``: one row per ``node``; ``edges``: ``src``, ``dst``, ``weight``.
    The fixed point of rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v) / W(u)
    + sum of dangling ranks / N), with ranks summing to 1, by power iteration
    until the L1 change is below ``tol``.

    Each round joins the edge shares with the previous ranks once and sums per
    target; the static node table supplies every node, so the previous ranks
    appear once in the new plan and lineage grows by one step per round. Rounds
    are cached, and every ``checkpoint_every`` rounds the ranks are written with
    a reliable checkpoint. Ranks are joined by hash after a shuffle, never broadcast: a broadcast goes
    through the driver, and in every round again. So only the dangling mass and the
    change between rounds come back to it, two numbers per round.
    Returns ``node``, ``rank``, ``out_weight``, ``in_weight``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes, edges = nodes.checkpoint(), edges.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(
            "node", F.lit(0.0).alias("rank"), F.lit(0).cast("long").alias("out_weight"),
            F.lit(0).cast("long").alias("in_weight"),
        )
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_weight"))
    in_w = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    base = (
        nodes.join(out_w.hint("shuffle_hash"), "node", "left").join(in_w.hint("shuffle_hash"), "node", "left")
        .select("node", F.coalesce("out_weight", F.lit(0)).cast("long").alias("out_weight"),
                F.coalesce("in_weight", F.lit(0)).cast("long").alias("in_weight"))
    ).checkpoint(eager=True)
    share = (
        edges.join(base.select(F.col("node").alias("src"), "out_weight").hint("shuffle_hash"), "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))
    ).checkpoint(eager=True)
    ranks = base.select("node", "out_weight", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling = ranks.filter(F.col("out_weight") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for r in range(1, max_rounds + 1):
        contrib = share.join(ranks.select(F.col("node").alias("src"), "rank").hint("shuffle_hash"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
        teleport = (1 - damping) / n + damping * dangling / n
        nxt = base.join(contrib.hint("shuffle_hash"), "node", "left").select(
            "node", "out_weight",
            (F.lit(teleport) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
        )
        nxt = nxt.checkpoint(eager=True) if r % checkpoint_every == 0 else nxt.cache()
        stats = nxt.join(ranks.select("node", F.col("rank").alias("_prev")).hint("shuffle_hash"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("delta"),
            F.sum(F.when(F.col("out_weight") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = nxt
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank hasn't converged in {max_rounds} rounds")
    return ranks.join(base.select("node", "in_weight").hint("shuffle_hash"), "node").select("node", "rank", "out_weight", "in_weight")
