"""Nearest neighbours on the globe through a grid whose cells grow until enough are found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.geo import EARTH_RADIUS_M, haversine_metres
from prepkit.session import write_through


def _cell(level: int) -> tuple[Column, Column]:
    """Row and column of a position in a grid of 2 ** ``level`` columns around the globe."""
    width = 360.0 / 2**level
    return (
        F.floor((F.col("latitude") + 90.0) / width),
        F.pmod(F.floor((F.col("longitude") + 180.0) / width), F.lit(2**level)),
    )


def _reach(level: int) -> Column:
    """Metres around a position that its cell and the eight around it are sure to cover."""
    width = F.radians(F.lit(360.0 / 2**level))
    aside = F.asin(F.cos(F.radians("latitude")) * F.sin(width))
    return F.least(width, aside) * EARTH_RADIUS_M * (1 - 1e-9)


def nearest(
    points: DataFrame, sites: DataFrame, point_id: str, site_id: str, k: int = 3, finest: int = 17
) -> DataFrame:
    """The ``k`` rows of ``sites`` nearest to each row of ``points``, all if there are fewer.

    Both have an id, ``latitude`` and ``longitude``. Every point first meets the sites in its own and
    the eight surrounding cells of the finest grid (about 300 m wide). It is done when ``k`` of them lie
    nearer than any site outside can; the other points go on with cells four times as wide. Of sites
    at one position only the ``k`` with the smallest ids can count, so crowds do not multiply.

    One row per point and site: ``point_id``, ``rank`` (nearest first, ties by smaller ``site_id``),
    ``site_id`` and ``metres``. Rows without a position have no neighbours and are none.
    """
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    one_place = Window.partitionBy("latitude", "longitude").orderBy(site_id)
    sites = sites.where(placed).select(site_id, "latitude", "longitude")
    sites = sites.withColumn("n", F.row_number().over(one_place)).where(F.col("n") <= k).drop("n")
    sites = write_through(sites, "sites")
    waiting = write_through(points.where(placed).select(point_id, "latitude", "longitude"), "points")
    found = []
    for level in range(finest, 0, -2):
        row, column = _cell(level)
        around = F.array(F.lit(-1), F.lit(0), F.lit(1))
        columns = F.array_distinct(F.transform(around, lambda d: F.pmod(column + d, F.lit(2**level))))
        asking = waiting.withColumn("reach", _reach(level)).withColumn(
            "row", F.explode(F.transform(around, lambda d: row + d))
        ).withColumn("column", F.explode(columns))
        cells = sites.select(site_id, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), row.alias("row"), column.alias("column"))
        pairs = asking.join(cells, ["row", "column"]).withColumn("metres", haversine_metres("latitude", "longitude", "lat", "lon"))
        by_distance = Window.partitionBy(point_id).orderBy("metres", site_id)
        ranked = pairs.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
        ranked = write_through(ranked.select(point_id, "rank", site_id, "metres", "reach"), "nearest")
        if level == 1:
            found.append(ranked)
            break
        done = ranked.where((F.col("rank") == k) & (F.col("metres") < F.col("reach"))).select(point_id)
        found.append(ranked.join(done, point_id, "left_semi"))
        waiting = write_through(waiting.join(done, point_id, "left_anti"), "points")
        if waiting.isEmpty():
            break
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(point_id, "rank", site_id, "metres")
