"""Graph analytics over the station ride network: PageRank and connected components.

Both are iterative DataFrame computations. Every few iterations the state is written
with a reliable ``checkpoint()`` to the shared checkpoint folder, which cuts the lineage
so that a lost executor recomputes at most a few iterations and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.operators.rides import distinct_trips
from prepkit.session import checkpoint_root, write_through


def ride_edges(trips: DataFrame) -> DataFrame:
    """``(src, dst, w)``: rides between stations, each trip once, self loops included."""
    d = distinct_trips(trips, "start_station_id", "end_station_id").where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    return d.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, step: int = 10
) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, w)``; dangling rank is spread evenly.

    With dangling mass spread evenly, the PageRank vector is proportional to the fixed point
    of ``y = (1 - d)/N + d * M y`` (M without dangling columns), because the dangling share
    only rescales the uniform term. Iterating that form needs no global sum per step, so
    ``step`` iterations chain into one job; the vector is normalised once at the end.

    Every node also gets a zero-weight self link, so one aggregate per iteration yields a
    value for every node, and the links are hash-partitioned by source once so that the
    join with the previous iterate (partitioned by node id) needs no further shuffle of the
    links. Each chain ends in a reliable checkpoint holding the last two iterates; the loop
    stops when the largest relative change per iteration falls below ``tol``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint()
    nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct().checkpoint()
    n = nodes.count()
    if not n:
        return nodes.select(F.col("id").alias("station_id"), F.lit(0.0).alias("rank"))
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    weighted = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    self_links = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    links = weighted.union(self_links).repartition("src").checkpoint()
    base = (1.0 - damping) / n

    def advance(y: DataFrame) -> DataFrame:
        joined = links.join(y.select(F.col("id").alias("src"), "rank"), "src")
        return joined.groupBy(F.col("dst").alias("id")).agg(
            (F.lit(base) + damping * F.sum(F.col("rank") * F.col("p"))).alias("rank")
        )

    y = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    while True:
        for _ in range(step - 1):
            y = advance(y)
        pair = advance(y).join(y.select("id", F.col("rank").alias("prev")), "id").checkpoint()
        change = pair.select(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank"))).first()[0]
        y = pair.select("id", "rank")
        if change is None or change < tol:
            break
    total = y.select(F.sum("rank")).scalar()
    return y.select(F.col("id").alias("station_id"), (F.col("rank") / total).alias("rank"))


def _pull_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star operation on edges ``(node, smaller)``.

    Every node finds the smallest node it knows. With ``both_ways`` it points its larger
    neighbours there, otherwise its smaller neighbours and itself. Both join inputs are written
    tables, so adaptive execution can split a node that holds many edges.
    """
    known = edges.union(edges.select("smaller", "node")) if both_ways else edges
    smallest = known.groupBy("node").agg(F.min("smaller").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    smallest = write_through(smallest, "components")
    joined = known.join(smallest, "node")
    if both_ways:
        moved = joined.where("smaller > node").select("smaller", "least")
    else:
        moved = joined.where("smaller <> least").select("smaller", "least").union(smallest)
    return write_through(moved.toDF("node", "smaller").distinct(), "components")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node of ``nodes(id)`` with the smallest node id of its undirected component.

    Large-star and small-star operations alternate until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of the graph's size, not with
    its diameter, and the loop ends only when nothing changes. Edges with a null end are ignored.
    """
    stars = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("smaller")
    )
    stars = write_through(stars.distinct(), "components")
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("node", "smaller").cast("decimal(38,0)")))
    before, now = None, stars.select(state).first()
    while now != before:
        stars = _pull_to_smallest(_pull_to_smallest(stars, both_ways=True), both_ways=False)
        before, now = now, stars.select(state).first()
    everyone = nodes.select("id").where("id IS NOT NULL").distinct()
    return everyone.join(stars.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("smaller", "id").alias("comp")
    )


def station_components(trips: DataFrame) -> DataFrame:
    d = distinct_trips(trips, "start_station_id", "end_station_id")
    nodes = d.select(F.col("start_station_id").alias("id")).union(d.select(F.col("end_station_id").alias("id")))
    nodes = nodes.where(F.col("id").isNotNull())
    comps = connected_components(ride_edges(trips), nodes)
    return comps.select(F.col("id").alias("station_id"), F.col("comp").alias("component"))


def station_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    return pagerank(ride_edges(trips), damping)
