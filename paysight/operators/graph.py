"""The user-to-user payment network: connected components and hop distances.

Nodes are users; an undirected edge joins the owners of the sender and
receiver wallets of a completed payment. Both algorithms are iterations of
joins and grouped minimums, so a hub account linked to a third of all users
is spread by the shuffle (partial aggregation on the minimum, adaptive skew
handling on the joins) instead of landing in one task.

Components are contracted to stars around their smallest node. Each round is
checkpointed into the session's checkpoint
folder, which cuts the lineage and lets a lost executor resume from the last
round. The loop runs on the driver only to test for convergence.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.operators.payments import completed, wallet_owners
from paysight.session import ensure_checkpoint_dir


def user_pairs(tx: DataFrame, wallets: DataFrame, users: DataFrame) -> DataFrame:
    """``(a, b)``, ``a < b``, for every completed payment between wallets of two users."""
    pays = completed(tx, "sender_wallet_id", "receiver_wallet_id")
    owners = wallet_owners(wallets, users)
    s = owners.select(F.col("wallet_id").alias("sender_wallet_id"), F.col("user_id").alias("_s"))
    r = owners.select(F.col("wallet_id").alias("receiver_wallet_id"), F.col("user_id").alias("_r"))
    pairs = pays.join(s, "sender_wallet_id", "inner").join(r, "receiver_wallet_id", "inner")
    pairs = pairs.filter(F.col("_s") != F.col("_r"))
    return pairs.select(F.least("_s", "_r").alias("a"), F.greatest("_s", "_r").alias("b"))


def user_edges(tx: DataFrame, wallets: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(a, b)``, ``a < b``, between owners of both ends of completed payments."""
    return user_pairs(tx, wallets, users).distinct()


def both_directions(edges: DataFrame, *more: str) -> DataFrame:
    return (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), *more)
            .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), *more)))


def kept_arcs(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` in both directions, kept on disk by ``src`` until unpersisted, so that joins on it don't shuffle them."""
    return both_directions(edges, "weight").repartition("src").persist(StorageLevel.DISK_ONLY)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node with an edge; the id is the smallest node of its component.

    Runs until nothing changes. Each round first links the larger neighbours of
    every node to the smallest node next to it, then moves every node's smaller
    neighbours to the smallest of them, so even a long chain shrinks quickly.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        arcs = both_directions(links.select(F.col("lo").alias("a"), F.col("hi").alias("b")))
        smallest = arcs.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("lo"))
        outward = (arcs.filter("dst > src").join(smallest, "src").select(F.col("dst").alias("hi"), "lo")
                   .distinct())
        first = outward.groupBy("hi").agg(F.min("lo").alias("_first"))
        inward = outward.join(first, "hi").filter("lo > _first").select(F.col("lo").alias("hi"), F.col("_first").alias("lo"))
        links = inward.unionByName(first.withColumnRenamed("_first", "lo")).distinct().checkpoint()
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component_id")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component_id")).unionByName(roots)


def component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return components.join(sizes, "component_id", "inner")


def hops_from_seeds(edges: DataFrame, seeds: DataFrame, max_hops: int = 3) -> DataFrame:
    """Multi-source breadth-first search: ``(node, hops, nearest_seed)`` for nodes within ``max_hops``.

    ``nearest_seed`` is the smallest seed at the node's distance: a node at
    level ``k`` takes the smallest ``nearest_seed`` of its neighbours at level
    ``k - 1``, which by induction is the smallest seed at distance ``k``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    arcs = both_directions(edges).checkpoint()
    frontier = seeds.select(F.col("user_id").alias("node")).distinct().select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("nearest_seed")).checkpoint()
    reached = frontier
    for k in range(1, max_hops + 1):
        step = (arcs.join(frontier.select(F.col("node").alias("src"), "nearest_seed"), "src", "inner")
                .groupBy(F.col("dst").alias("node")).agg(F.min("nearest_seed").alias("nearest_seed")))
        frontier = (step.join(reached.select("node"), "node", "left_anti")
                    .select("node", F.lit(k).alias("hops"), "nearest_seed")).checkpoint()
        reached = reached.unionByName(frontier)
    return reached.select("node", F.col("hops").cast("int").alias("hops"),
                          F.col("nearest_seed").cast("bigint").alias("nearest_seed"))


def triangles(edges: DataFrame) -> DataFrame:
    """``(node, neighbours, triangles)`` for every node of the distinct ``edges(a, b)``, ``a < b``.

    Every edge points to the end with more neighbours (or the larger id), so a hub
    has few edges of its own: no node has more than about the square root of
    twice all edges, and the pairs of edges tried stay far below all pairs of a hub's neighbours.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    degrees = both_directions(edges).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("neighbours"))
    ends = edges
    for end in "ab":
        ends = ends.join(degrees.select(F.col("node").alias(end), F.col("neighbours").alias(f"n_{end}")), end)
    up = F.struct("n_a", "a") < F.struct("n_b", "b")
    pointed = ends.select(F.when(up, F.col("a")).otherwise(F.col("b")).alias("low"),
                          F.when(up, F.col("b")).otherwise(F.col("a")).alias("high")).checkpoint()
    open_ = (pointed.withColumnRenamed("high", "a").join(pointed.withColumnRenamed("high", "b"), "low").filter("a < b"))
    corners = open_.join(edges, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("node"))
    return degrees.join(corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles")), "node", "left").select(
        "node", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def influence(edges: DataFrame, seeds: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(node, weight, influence)`` for every node connected to a seed, however far.

    ``edges(a, b, weight)`` are undirected. The influences solve
    ``x(u) = (1 - follow) / seeds [u is a seed] + follow * sum of x(v) * weight(u, v) / weight(v)``
    and add up to 1. Only seeds with an edge count.

    The plain iteration loses 15% of its error a step. Chebyshev weights on the
    last two steps take it to about 56%, so far fewer joins are needed. It stops when no
    value changes by more than ``tolerance`` of itself.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    arcs = kept_arcs(edges.checkpoint())
    try:
        return _settled(arcs, seeds, follow, tolerance)
    finally:
        arcs.unpersist()


def _settled(arcs: DataFrame, seeds: DataFrame, follow: float, tolerance: float) -> DataFrame:
    """The steps of :func:`influence` over ``arcs(src, dst, weight)`` in both directions."""
    nodes = arcs.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("weight"))
    starts = nodes.join(seeds.select(F.col("user_id").alias("node")).distinct(), "node", "left_semi").select(
        "node", F.lit(1 - follow).alias("start"))
    count = starts.count()
    if not count:
        return nodes.select("node", "weight", F.lit(0.0).alias("influence")).limit(0)
    state = (nodes.join(starts, "node", "left").withColumn("start", F.coalesce(F.col("start") / count, F.lit(0.0)))
             .withColumns({"now": F.col("start"), "before": F.lit(0.0)}).checkpoint())
    step, reached = 1.0, 0
    while True:
        # After the first step the weights rise quickly to their limit.
        step = 1 / (1 - follow ** 2 / 2) if step == 1.0 else 1 / (1 - follow ** 2 * step / 4)
        sent = state.filter("now <> 0").select(F.col("node").alias("src"), (F.col("now") / F.col("weight")).alias("_each"))
        came = arcs.join(sent, "src").groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("weight") * F.col("_each")).alias("_came"))
        new = F.lit(step) * (F.col("start") + F.lit(follow) * F.coalesce("_came", F.lit(0.0)) - F.col("before")) + F.col("before")
        state = state.join(came, "node", "left").select("node", "weight", "start", new.alias("now"), F.col("now").alias("before")).checkpoint()
        seen = state.filter("now <> 0").agg(F.count(F.lit(1)), F.max(F.abs((F.col("now") - F.col("before")) / F.col("now")))).first()
        if seen[0] == reached and seen[1] <= tolerance:
            return state.filter("now <> 0").select("node", "weight", F.col("now").alias("influence"))
        reached = seen[0]
