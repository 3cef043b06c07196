"""Near-duplicate embeddings: a neighbour graph refined by descent, then exact links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from prepkit.operators.graph import connected_components
from prepkit.session import write_through

CELL = 256
BLOCK = 1024
PROBES = 256
DRAWN = 4096
MOST_DRAWS = 16
ROUNDING = 0.001
NOTHING = -2.0
LISTS = "u long, v long, cosine float, beyond boolean"


@F.pandas_udf(ArrayType(DoubleType()))
def unit_vector(vectors: pd.Series) -> pd.Series:
    """Vectors of length one; null if missing, empty, zero or not finite in any component."""
    def unit(v):
        if v is None or not len(v):
            return None
        v = np.array(v, dtype=np.float64)
        top = np.abs(v).max()
        if not np.isfinite(top) or top == 0:
            return None
        v = v / top
        return v / np.sqrt(v @ v)

    return pd.Series([unit(v) for v in vectors], dtype=object)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


@F.pandas_udf(BinaryType())
def half_precision(vectors: pd.Series) -> pd.Series:
    """Unit vectors in a quarter of the space; their cosines are off by less than ``ROUNDING``."""
    return pd.Series([v.astype("<f2").tobytes() for v in vectors], dtype=object)


def _cosines(halves) -> np.ndarray:
    x = np.frombuffer(b"".join(halves), dtype="<f2").reshape(len(halves), -1).astype(np.float32)
    return x @ x.T


def _edges(ids: np.ndarray, comp: np.ndarray, cosine: np.ndarray, k: int) -> pd.DataFrame:
    """Each row's ``k`` nearest others beyond its group, however far they are."""
    cosine[comp[:, None] == comp] = NOTHING
    k = min(k, len(ids) - 1)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k > 0 else np.empty((len(ids), 0), dtype=int)
    value = np.take_along_axis(cosine, near, axis=1)
    row, col = np.nonzero(value > NOTHING)
    return pd.DataFrame({"u": ids[row], "v": ids[near[row, col]], "cosine": value[row, col], "beyond": True})


def first_neighbours(units: DataFrame, total: int, turn: int, tables: int, k: int) -> DataFrame:
    """Neighbour lists within cells of random hyperplanes, in ``tables`` independent divisions.

    A cell's vectors are dealt to blocks of about ``BLOCK`` by a hash, another one in each
    division, so no task holds more of a crowded cell.
    """
    planes = max(0, round(np.log2(max(1, total / CELL))))

    @F.pandas_udf("array<long>")
    def cells(vectors: pd.Series) -> pd.Series:
        found = [np.empty(0, dtype=np.int64)] * len(vectors)
        sizes = vectors.map(len)
        for size in sizes.unique():
            rows = np.flatnonzero(sizes == size)
            x, keys = _matrix(vectors.iloc[rows]), []
            for table in range(tables):
                side = x @ np.random.default_rng([turn, table, size]).standard_normal((size, planes)) > 0
                keys.append(side @ (1 << np.arange(planes, dtype=np.int64)) * tables + table)
            for row, key in zip(rows, np.stack(keys, axis=1)):
                found[row] = key
        return pd.Series(found, dtype=object)

    placed = write_through(units.select("id", "comp", "half", F.explode(cells("unit")).alias("cell")), "embeddings")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = placed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id", "cell"), "blocks"))

    def nearest(cell: pd.DataFrame) -> pd.DataFrame:
        sizes = cell.groupby(cell["half"].map(len))
        return pd.concat([_edges(rows["id"].to_numpy(), rows["comp"].to_numpy(), _cosines(rows["half"]), k) for _, rows in sizes])

    # The join may leave all blocks of a cell in one task.
    return dealt.repartition("cell", "block").groupBy("cell", "block").applyInPandas(nearest, LISTS)


def shorten(found: DataFrame, lists: DataFrame | None, k: int) -> DataFrame:
    """``lists`` with the ``k`` nearest neighbours ``v`` of each vector ``u`` within its group, and
    as many ``beyond`` it, after edges were ``found``; ``fresh`` marks those not listed before."""
    every = found.select("u", "v", "cosine", "beyond", F.lit(True).alias("fresh"))
    if lists is not None:
        # A neighbour also learns who has just named it.
        every = every.union(lists.where("fresh").select("v", "u", "cosine", "beyond", "fresh"))
        every = every.union(lists.select("u", "v", "cosine", "beyond", F.lit(False)))
    # Lists are cut in parts first: a vector may be the neighbour of very many.
    every = every.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(16))).repartition("u", "part")
    both = every.groupBy("u", "part", "beyond", "v").agg(F.max("cosine").alias("cosine"), F.bool_and("fresh").alias("fresh"))
    best = lambda c: F.slice(F.sort_array(c, asc=False), 1, k)
    parts = both.groupBy("u", "part", "beyond").agg(best(F.collect_list(F.struct("cosine", "v", "fresh"))).alias("near"))
    nearest = parts.groupBy("u", "beyond").agg(best(F.flatten(F.collect_list("near"))).alias("near"))
    return nearest.select("u", "beyond", F.explode("near").alias("n")).select("u", "n.v", "n.cosine", "beyond", "n.fresh")


def descend(units: DataFrame, lists: DataFrame, k: int, step: int) -> DataFrame:
    """Compare vectors that share a neighbour, in either direction, if one of the two is fresh to
    it; edges that are nearer than the last neighbour in that list of ``u``.

    Those around a very popular neighbour meet in blocks, dealt anew in each ``step``.
    """
    around = lists.select(F.col("v").alias("centre"), F.col("u").alias("id"), "fresh").union(lists.select("u", "v", "fresh"))
    centres = around.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.bool_or("fresh").alias("new"))
    end = lambda own: F.when(F.count_if(own) >= k, F.min(F.when(own, F.col("cosine")))).otherwise(NOTHING).cast("float")
    last = lists.groupBy(F.col("u").alias("id")).agg(end(~F.col("beyond")).alias("within"), end(F.col("beyond")).alias("out"))
    known = units.select("id", "comp", "half").join(last, "id", "left").fillna(NOTHING, ["within", "out"])
    dealt = around.join(centres.where("new"), "centre").withColumn("block", F.pmod(F.xxhash64("id", F.lit(step)), "blocks"))
    met = dealt.join(known, "id").groupBy("centre", "block").agg(F.collect_list(F.struct("id", "comp", "fresh", "within", "out", "half")).alias("m"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for ids, comp, fresh, within, out, halves in zip(*(batch[c] for c in batch.columns)):
                # Of two vectors that name each other, the fresh entry counts.
                order = np.argsort(~fresh.astype(bool), kind="stable")
                ids, first = np.unique(ids[order], return_index=True)
                at = order[first]
                new, cosine = fresh[at].astype(bool), _cosines(halves[at])
                np.fill_diagonal(cosine, NOTHING)
                beyond = comp[at][:, None] != comp[at]
                last_ = np.where(beyond, out[at][:, None], within[at][:, None])
                a, b = np.nonzero((cosine > last_) & (new[:, None] | new))
                found.append((ids[a], ids[b], cosine[a, b], beyond[a, b]))
            if found:
                yield pd.DataFrame(dict(zip(("u", "v", "cosine", "beyond"), map(np.concatenate, zip(*found)))))

    return met.select("m.id", "m.comp", "m.fresh", "m.within", "m.out", "m.half").mapInPandas(compare, LISTS)


def settle(units: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """Neighbour lists after descending until none changes."""
    step = 0
    while not lists.where("fresh").isEmpty():
        lists, step = write_through(shorten(descend(units, lists, k, step), lists, k), "embeddings"), step + 1
    return lists


def true_links(units: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """Edges ``(src, dst)`` of the lists whose cosine, in full precision, reaches ``threshold``."""
    close = lists.where(F.col("cosine") >= threshold - ROUNDING)
    close = close.select(F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst")).distinct()

    @F.pandas_udf("double")
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([a @ b for a, b in zip(x, y)], dtype=float)

    left, right = units.select(F.col("id").alias("src"), F.col("unit").alias("x")), units.select(F.col("id").alias("dst"), F.col("unit").alias("y"))
    return close.join(left, "src").join(right, "dst").where(cosine("x", "y") >= threshold).select("src", "dst")


def regroup(lists: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """``lists`` with ``beyond`` as the new ``groups`` have it. ``full`` marks vectors whose ``k``
    neighbours beyond the old group all joined the new one: others may follow, so the entries
    are fresh again."""
    named = lists.join(groups.toDF("u", "mine"), "u").join(groups.toDF("v", "theirs"), "v")
    named = named.withColumn("now", F.col("mine") != F.col("theirs"))
    full = named.groupBy("u").agg(((F.count_if("beyond") >= k) & ~F.bool_or("now")).alias("full"))
    return named.join(full, "u").select("u", "v", "cosine", F.col("now").alias("beyond"), F.col("full").alias("fresh"))


def missed_share(units: DataFrame, groups: DataFrame, threshold: float, total: int, turn: int) -> float | None:
    """Share of a vector's true links that cross groups, averaged over probes that have links.

    Probes are drawn by a hash, ``DRAWN`` at a time, until ``PROBES`` of them have links or all
    vectors were drawn, so vectors of small groups count as much as those of large ones. They
    meet all vectors by brute force; only counts leave the executors. Where links are so rare that
    ``MOST_DRAWS`` draws hold too few, the share stays unknown: None.
    """
    draws = -(-total // DRAWN)
    named = units.join(groups, "id").select("id", "unit", "comp", F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(draws)).alias("draw"))
    named = write_through(named, "embeddings")
    shares: list[float] = []
    for draw in range(draws):
        if draw == MOST_DRAWS:
            return None
        sent = units.sparkSession.sparkContext.broadcast(named.where(F.col("draw") == draw).toPandas())

        def compare(batches):
            for batch in batches:
                for size, rows in batch.groupby(batch["unit"].map(len)):
                    mine = sent.value[sent.value["unit"].map(len) == size]
                    if len(mine):
                        near = _matrix(rows["unit"]) @ _matrix(mine["unit"]).T >= threshold
                        near &= rows["id"].to_numpy()[:, None] != mine["id"].to_numpy()
                        across = near & (rows["comp"].to_numpy()[:, None] != mine["comp"].to_numpy())
                        found = pd.DataFrame({"id": mine["id"], "links": near.sum(axis=0), "missed": across.sum(axis=0)})
                        yield found[found["links"] > 0]

        counts = named.mapInPandas(compare, "id long, links long, missed long").groupBy("id")
        counts = counts.agg((F.sum("missed") / F.sum("links")).alias("share")).toPandas()
        sent.destroy()
        shares += counts["share"].tolist()
        if len(shares) >= PROBES:
            break
    return float(np.mean(shares)) if shares else 0.0


def moved_share(before: DataFrame, after: DataFrame) -> float:
    """Share of the vectors in groups of several whose group has changed."""
    both = before.toDF("id", "old").join(after.toDF("id", "comp"), "id")
    # The smallest vector of a group names it, so it moves only when its group joins another.
    size = both.groupBy("comp").agg(F.count(F.lit(1)).alias("size"), F.count_if(F.col("old") != F.col("comp")).alias("moved"))
    return size.where("size > 1").agg(F.sum("moved") / F.sum("size")).first()[0] or 0.0


def count_links(units: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``near``: how many vectors of its group lie within ``threshold``, copies included.

    Vectors without a partner have no row. A group of more than one block is compared block by
    block, so each task holds two blocks; small groups share tasks.
    """
    sizes = groups.groupBy("comp").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    known = units.join(groups.join(sizes, "comp"), "id")
    known = known.withColumn("blocks", F.ceil(F.col("size") / BLOCK)).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    shared = F.when(F.col("size") >= CELL, F.col("comp")).otherwise(F.pmod(F.xxhash64("comp"), F.lit(1 << 40)) % F.lit(512))
    pairs = known.select(
        "id", "unit", "copies", "comp", "own", (F.col("size") >= CELL).alias("large"), shared.alias("task"),
        F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"),
    ).withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, parts = rows["id"].to_numpy(), []
        for _, part in rows.sort_values("comp").groupby([rows["comp"], rows["unit"].map(len)]):
            x, copies, own = _matrix(part["unit"]), part["copies"].to_numpy(), part["own"].to_numpy()
            near = x @ x.T >= threshold
            np.fill_diagonal(near, False)
            if part["a"].iloc[0] != part["b"].iloc[0]:
                near &= own[:, None] != own
            parts.append(pd.DataFrame({"id": part["id"], "near": near @ copies}))
        return pd.concat(parts) if len(ids) else pd.DataFrame({"id": [], "near": []})

    found = pairs.groupBy("large", "task", "a", "b").applyInPandas(compare, "id long, near long")
    return found.groupBy("id").agg(F.sum("near").alias("near"))


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, k: int = 10, tables: int = 4, recall: float = 0.99
) -> DataFrame:
    """Links between ``vectors(vec_id, embedding)`` whose cosine is at least ``threshold``.

    Neighbour lists start within random cells and improve by comparing neighbours' neighbours
    until they stop changing. Links connect groups. While a vector's whole list beyond its group
    turns out to be links, the search goes on for further ones beyond the larger group, until the
    last neighbour of every list is no link. An audit by brute force then decides whether
    another turn with new cells follows: of the links of a vector that has any, at most
    ``1 - recall`` may cross groups on average. Where links are too rare for that audit, turns
    follow until one moves at most that share of the linked vectors to another group. Inside a
    group all links are counted exactly.

    One row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable) and
    ``kept`` (whether it is its own). Vectors that are null, empty or zero or hold a null or
    non-finite component link with nothing, as do vectors of different length. Equal vectors
    enter the search once and link with each other. Different vectors with the same ``vec_id`` are
    told apart: each row has the links and the group of its own vector.
    """
    rows = write_through(vectors.select("vec_id", unit_vector("embedding").alias("unit")), "embeddings")
    units = rows.where("unit IS NOT NULL").groupBy("unit").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    # Sorted first, so that a repeated run gives the same numbers.
    units = units.sortWithinPartitions("first").withColumn("id", F.monotonically_increasing_id())
    units = write_through(units.withColumn("half", half_precision("unit")), "embeddings")
    total, lists, turn = units.count(), None, 0
    groups = units.select("id", F.col("id").alias("comp"))
    while True:
        placed = write_through(units.join(groups, "id"), "embeddings")
        found = first_neighbours(placed, total, turn, tables, k)
        lists = settle(placed, write_through(shorten(found, lists, k), "embeddings"), k)
        links = true_links(units, lists, threshold).union(groups.where("id <> comp").toDF("src", "dst"))
        before, groups = groups, write_through(connected_components(links, units), "embeddings")
        lists = write_through(regroup(lists, groups, k), "embeddings")
        if lists.where("fresh").isEmpty():
            missed = missed_share(units, groups, threshold, total, turn)
            if missed is None:
                missed = moved_share(before, groups)
            if missed <= 1 - recall:
                break
        turn += 1
    counted = units.join(groups, "id").join(count_links(units, groups, threshold), "id", "left")
    counted = counted.select("unit", "first", "copies", "comp", F.coalesce("near", F.lit(0)).alias("near"))
    counted = write_through(counted, "embeddings")
    smallest = counted.groupBy("comp").agg(F.min("first").alias("smallest"))
    return rows.join(counted.join(smallest, "comp"), "unit", "left").select(
        "vec_id", F.coalesce(F.col("near") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id"),
        F.expr("vec_id <=> coalesce(smallest, vec_id)").alias("kept"),
    )
