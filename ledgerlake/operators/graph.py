"""Wallet graph operators: connected components, PageRank and bounded reachability.

Vertices are address normal forms; every algorithm is a short loop of
DataFrame joins and aggregations, each round materialised with a reliable
``checkpoint`` so lineage stays one round deep and a lost executor only
recomputes the current round.  Hub wallets (a tenth of all rows) are
handled by map-side aggregation and adaptive skew-join splitting: no step
collects a vertex's neighbours into one task or list.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import normal_address
from ledgerlake.sources.workspace import checkpoint_root


def address_pairs(txns: DataFrame) -> DataFrame:
    """``(src, dst)`` normal forms of every row having both (repeats kept)."""
    return (
        txns.select(
            normal_address("sending_address").alias("src"), normal_address("receiving_address").alias("dst")
        )
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def address_vertices(txns: DataFrame) -> DataFrame:
    """Distinct normal forms found in either address column."""
    both = F.explode(F.array(normal_address("sending_address"), normal_address("receiving_address")))
    return txns.select(both.alias("id")).where(F.col("id").isNotNull()).distinct()


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    # Written first, so that the join below shuffles it anew and adaptive execution can split a hub's edges.
    low = both.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("m")).checkpoint()
    out = both.where(F.col("y") > F.col("x")).join(low, "x").select(F.col("y").alias("a"), F.col("m").alias("b"))
    return _canonical(out, "a", "b")


def _small_star(e: DataFrame) -> DataFrame:
    down = e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    low = down.groupBy("x").agg(F.min("y").alias("m")).checkpoint()  # written first, as above
    spokes = down.join(low, "x").select(F.col("y").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("x").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centre), "a", "b")


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge sets are equal: same size and one inside the other."""
    return a.count() == b.count() and a.join(b, ["u", "v"], "left_anti").limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, component)``: component is the smallest vertex id connected to ``id``.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest vertex in
    O(log^2 n) rounds.  Edge direction and repeats are ignored; isolated
    vertices are their own component.
    """
    checkpoint_root(vertices.sparkSession)
    e = _canonical(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")), "a", "b").checkpoint()
    for _ in range(max_rounds):
        large = _large_star(e).checkpoint()
        small = _small_star(large).checkpoint()
        done = _same_edges(small, e)
        e = small
        if done:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("component"))
    return vertices.join(labels, "id", "left").select(
        F.col("id"), F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


def _shares(weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For edges ``(src, dst, w)``: ``(src, dst, p)`` with the share p of each vertex's weight, and the weight ``(src, w_out)`` itself."""
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("w_out")).checkpoint()  # written first, as above
    return weights.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")), out_weight


def kept_by_source(edges: DataFrame) -> DataFrame:
    """Edges kept by source and in order, so that joins on ``src`` move the other side alone."""
    kept = edges.repartition("src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()  # how it is partitioned is known only once it is there
    return kept


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
) -> DataFrame:
    """``(id, rank)``: PageRank of a weighted directed graph, ranks summing to 1.

    Repeated edges add weight; a vertex passes rank along its out-edges in
    proportion to weight; vertices without out-edges spread their rank over
    all vertices.  Power iteration stops when no rank changes by more than
    ``tolerance`` relative to itself, which bounds the remaining error by
    about ``tolerance * damping / (1 - damping)`` relative.
    """
    checkpoint_root(vertices.sparkSession)
    # Numbers stand for the names, so that an iteration moves little.
    names = vertices.select("id", F.monotonically_increasing_id().alias("v")).checkpoint()
    weights = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    for end in ("src", "dst"):
        weights = weights.join(names.select(F.col("id").alias(end), F.col("v").alias(f"_{end}")), end).drop(end)
    share, out_weight = _shares(weights.withColumnsRenamed({"_src": "src", "_dst": "dst"}).checkpoint())
    links = kept_by_source(share)
    rank = names.select("v").join(out_weight, F.col("v") == F.col("src"), "left").select("v", F.col("w_out").isNull().alias("ends")).checkpoint()
    n, ends = rank.agg(F.count(F.lit(1)), F.count_if("ends")).first()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("rank"))
    rank = rank.withColumn("rank", F.lit(1.0 / n))
    dangling = ends / n
    base = (1.0 - damping) / n
    try:
        for _ in range(max_iterations):
            flow = links.join(rank.select(F.col("v").alias("src"), "rank"), "src").groupBy("dst").agg(F.sum(F.col("p") * F.col("rank")).alias("_in"))
            new = F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))
            moved = rank.join(flow, F.col("v") == F.col("dst"), "left").select("v", "ends", new.alias("rank"), F.col("rank").alias("_old")).checkpoint()
            change, dangling = moved.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")), F.coalesce(F.sum(F.when(F.col("ends"), F.col("rank"))), F.lit(0.0))).first()
            rank = moved.drop("_old")
            if change < tolerance:
                return names.select("id", "v").join(rank.select("v", "rank"), "v").select("id", "rank")
    finally:
        links.unpersist()
    raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")


def reachable_within(edges: DataFrame, seeds: DataFrame, max_hops: int = 3) -> DataFrame:
    """``(address, hops)``: vertices reachable from ``seeds(address)`` by at most
    ``max_hops`` directed edges, with the shortest hop count (seeds at 0)."""
    checkpoint_root(edges.sparkSession)
    links = edges.select("src", "dst").distinct().checkpoint()
    frontier = seeds.select("address").distinct().checkpoint()
    reached = frontier.select("address", F.lit(0).alias("hops"))
    for hop in range(1, max_hops + 1):
        step = (
            frontier.join(links, frontier["address"] == links["src"])
            .select(F.col("dst").alias("address"))
            .distinct()
            .join(reached.select("address"), "address", "left_anti")
            .checkpoint()
        )
        reached = reached.unionByName(step.select("address", F.lit(hop).alias("hops"))).checkpoint()
        frontier = step
    return reached.select("address", F.col("hops").cast("int"))
