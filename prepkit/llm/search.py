"""Ranked lexical search: best-first document intervals over posting lists with range maxima.

``build_index`` cuts the documents into blocks of a few million words and writes one posting list
for each term of a block. To search a block, every posting list of a query's terms gets a sparse
table, which names the largest impact in any range of the list at once. The sum of these maxima
bounds the score of every document in an interval. The intervals with the highest bounds are split
at their document of greatest impact, which is scored exactly, until no bound can reach the results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.llm.words import word_lists
from prepkit.session import write_through

# A block's first row has no term: `ids` and `counts` hold its documents' ids and numbers of terms.
# Every other row lists the documents that hold a term (`places` in `ids`) and how often they do.
INDEX = "block long, term binary, ids array<long>, places array<int>, counts array<int>"
HITS = "item int, score long, doc_id long"
BLOCK_WORDS = 2_000_000
QUERY_CHARACTERS = 4_000_000
ITEMS_AT_ONCE = 64
SPLITS_AT_ONCE = 32
NO_ID = (1 << 63) - 1


class _Block:
    """Documents gathered for one block of the index."""

    def __init__(self, number: int):
        self.number, self.words = number, 0
        self.ids, self.texts = [], []
        self.terms = defaultdict()
        self.terms.default_factory = self.terms.__len__

    def add(self, doc_id: int | None, text: bytes | None) -> None:
        found = [np.fromiter(map(self.terms.__getitem__, w), np.int32, len(w)) for w in word_lists(text)]
        length = sum(map(len, found))
        if length:
            self.ids.append(NO_ID if doc_id is None else doc_id)
            self.texts.append(np.concatenate(found))
            self.words += length

    def rows(self) -> pa.RecordBatch:
        ids = np.array(self.ids, np.int64)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        lengths = np.fromiter(map(len, self.texts), np.int32, len(ids))
        keys = np.concatenate(self.texts) * np.int64(len(ids)) + np.repeat(place, lengths)
        keys, counts = np.unique(keys, return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(self.terms) + 1) * len(ids))
        lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(ends), self.number)),
            pa.array([None, *self.terms], pa.binary()),
            lists(np.minimum(np.arange(len(ends) + 1), 1) * len(ids), ids[order]),
            lists(np.concatenate(([0], ends)), (keys % len(ids)).astype(np.int32)),
            lists(np.concatenate(([0], ends + len(ids))), np.concatenate((lengths[order], counts.astype(np.int32)))),
        ], ["block", "term", "ids", "places", "counts"])


def build_index(docs: DataFrame) -> DataFrame:
    """The posting lists of ``docs(doc_id, text)``, written in blocks that each fit in one task."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                block.add(doc_id, text)
                if block.words >= BLOCK_WORDS:
                    yield block.rows()
                    block = _Block(block.number + 1)
        if block.ids:
            yield block.rows()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return write_through(texts.mapInArrow(gather, INDEX), "search-index")


class RangeMaxima:
    """Where the largest of ``values[a:b]`` stands, for any range of at most ``longest`` values."""

    def __init__(self, values: np.ndarray, longest: int):
        self.values = values
        self.table = [np.arange(len(values), dtype=np.int32)]
        while 2 << (len(self.table) - 1) <= longest:
            last, half = self.table[-1], 1 << (len(self.table) - 1)
            other = np.concatenate((last[half:], last[len(last) - half:]))
            self.table.append(np.where(values[other] > values[last], other, last))
        self.table = np.stack(self.table)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        level = np.frexp(b - a)[1] - 1
        left, right = self.table[level, a], self.table[level, b - (1 << level)]
        return np.where(self.values[right] > self.values[left], right, left)


class _Results:
    """The ``k`` best documents of each item so far, across the blocks of a task."""

    def __init__(self, items: int, k: int):
        self.scores, self.ids = np.zeros((items, k), np.int64), np.full((items, k), -NO_ID)

    def reachable(self, item: np.ndarray, bound: np.ndarray, first_id: np.ndarray) -> np.ndarray:
        score, doc_id = self.scores[item, -1], self.ids[item, -1]
        return (bound > score) | ((bound == score) & (first_id < doc_id))

    def add(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        better = self.reachable(item, score, doc_id)
        item, score, doc_id = item[better], score[better], doc_id[better]
        changed, k = np.unique(item), self.scores.shape[1]
        item = np.concatenate((np.repeat(changed, k), item))
        score = np.concatenate((self.scores[changed].ravel(), score))
        doc_id = np.concatenate((self.ids[changed].ravel(), doc_id))
        order = np.lexsort((doc_id, -score, item))
        kept = order[_rank_in_group(item[order]) < k]
        self.scores[changed], self.ids[changed] = score[kept].reshape(-1, k), doc_id[kept].reshape(-1, k)


def _rank_in_group(groups: np.ndarray) -> np.ndarray:
    """Position of each element within its run of equal, neighbouring ``groups``."""
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if len(groups) else np.empty(0, int)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))


class BlockPostings:
    """The posting lists of one block for the query terms that occur there.

    ``impacts`` follow the lists one after the other; list ``i`` covers ``ends[i]:ends[i + 1]``.
    """

    def __init__(self, ids: np.ndarray, places: np.ndarray, ends: np.ndarray, impacts: np.ndarray):
        self.ids, self.places, self.ends, self.impacts = ids, places, ends, impacts
        self.list = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        self.keys = self.list * len(ids) + places
        self.largest = RangeMaxima(impacts, int(np.diff(ends).max()))

    def search(self, item: np.ndarray, lists: np.ndarray, results: _Results) -> None:
        """Add the best documents to ``results``; pair ``i`` says that ``item[i]`` has list ``lists[i]``.

        ``item`` is ascending. A frontier of intervals is kept as ranges of posting lists, one for
        each list that reaches into the interval; ``size`` is the number of ranges of each interval.
        """
        owner, size = np.unique(item, return_counts=True)
        a, b = self.ends[lists], self.ends[lists + 1]
        top = self.largest(a, b)
        while len(owner):
            starts = np.concatenate(([0], np.cumsum(size)[:-1]))
            bound = np.add.reduceat(self.impacts[top], starts)
            first = self.ids[np.minimum.reduceat(self.places[a], starts)]
            alive = results.reachable(owner, bound, first)
            order = np.lexsort((-bound, owner, ~alive))
            split = np.zeros(len(owner), bool)
            best = order[:np.count_nonzero(alive)]
            split[best[_rank_in_group(owner[best]) < SPLITS_AT_ONCE]] = True
            waits, ranges = alive & ~split, np.repeat(split, size)
            kept = np.repeat(waits, size)
            new = self._split(owner[split], size[split], a[ranges], b[ranges], top[ranges], results)
            owner, size, a, b, top = (
                np.concatenate((old, made))
                for old, made in zip((owner[waits], size[waits], a[kept], b[kept], top[kept]), new)
            )

    def _split(self, owner, size, a, b, top, results) -> tuple[np.ndarray, ...]:
        """Score each interval's document of greatest impact; return the intervals on both sides."""
        if not len(owner):
            return owner, size, a, b, top
        starts = np.concatenate(([0], np.cumsum(size)[:-1]))
        # The impact (below 2 ** 36) and the range that holds it, in one number to take the maximum of.
        packed = (self.impacts[top] << 27) + np.arange(len(top))
        middle = self.places[top[np.maximum.reduceat(packed, starts) & ((1 << 27) - 1)]]
        at = np.searchsorted(self.keys, self.list[a] * len(self.ids) + np.repeat(middle, size))
        after = at + (self.keys[np.minimum(at, len(self.keys) - 1)] == self.list[a] * len(self.ids) + np.repeat(middle, size))
        impact = np.where(after > at, self.impacts[np.minimum(at, len(self.keys) - 1)], 0)
        results.add(owner, np.add.reduceat(impact, starts), self.ids[middle])

        a, b = np.concatenate((a, after)), np.concatenate((at, b))
        side = np.repeat(np.arange(2 * len(owner)), np.concatenate((size, size)))
        filled = a < b
        a, b = a[filled], b[filled]
        size = np.bincount(side[filled], minlength=2 * len(owner))
        return np.concatenate((owner, owner))[size > 0], size[size > 0], a, b, self.largest(a, b)


def _search_part(index: DataFrame, items: list[tuple], documents: int, words: int, k: int) -> DataFrame:
    """Results of the query ``items(item_id, text)``, which fit in every task."""
    spark = index.sparkSession
    item_terms = [sorted({w for ws in word_lists(text) for w in ws}) for _, text in items]
    terms = sorted({t for ts in item_terms for t in ts})
    numbers = {t: i for i, t in enumerate(terms)}
    known = F.broadcast(spark.createDataFrame(list(zip(map(bytearray, terms), range(len(terms)))), "term binary, number int"))
    weights = np.zeros(len(terms), np.int64)
    for number, df in index.join(known, "term").groupBy("number").agg(F.sum(F.size("places"))).collect():
        weights[number] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    pairs = np.array([(i, numbers[t]) for i, ts in enumerate(item_terms) for t in ts], np.int64).reshape(-1, 2)
    shared = spark.sparkContext.broadcast((weights, pairs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, pairs = shared.value
        results = _Results(len(items), k)
        for block in _blocks(batches):
            ids, lengths = (block.column(c)[0].values.to_numpy() for c in ("ids", "counts"))
            lists = block.slice(1).combine_chunks()
            if not len(lists):
                continue
            number = lists.column("number").to_numpy()
            places, counts = (pa.concat_arrays(lists.column(c).chunks).flatten().to_numpy() for c in ("places", "counts"))
            sizes = lists.column("size").to_numpy()
            long = 10 + 90 * lengths.astype(np.int64) * documents // words
            often = counts.astype(np.int64)
            impacts = np.repeat(weights[number], sizes) * (1_000_000_000 * often // (1000 * often + 8 * long[places]))
            postings = BlockPostings(ids, places.astype(np.int64), np.concatenate(([0], np.cumsum(sizes))), impacts)
            here = np.full(len(weights), -1)
            here[number] = np.arange(len(number))
            present = pairs[here[pairs[:, 1]] >= 0]
            for start in range(0, len(items), ITEMS_AT_ONCE):
                low, high = np.searchsorted(present[:, 0], (start, start + ITEMS_AT_ONCE))
                if low < high:
                    postings.search(present[low:high, 0], here[present[low:high, 1]], results)
        item, rank = np.nonzero(results.scores)
        hits = [item.astype(np.int32), results.scores[item, rank], results.ids[item, rank]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, hits)), ["item", "score", "doc_id"])

    wanted = index.join(known, "term", "left").where("term IS NULL OR number IS NOT NULL")
    wanted = wanted.select("block", "number", "ids", "places", "counts", F.size("places").cast("long").alias("size"))
    hits = wanted.repartition("block").sortWithinPartitions("block", F.asc_nulls_first("number")).mapInArrow(find, HITS)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    return ranked.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches that are sorted by block."""
    held, number = [], None
    for batch in batches:
        block = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and block[start] != number:
                yield pa.Table.from_batches(held)
                held = []
            number = block[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs(doc_id, text)`` that match each of ``queries(item_id, text)`` best.

    A document scores the sum of the weights of the query's terms times a factor that grows with the
    term's count and falls with the document's length; rare terms weigh more. All counts cover all
    documents. Scores are whole numbers, so they do not depend on the order of adding.

    One row per query and result: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above
    0. Equal scores rank by ascending ``doc_id``, a null id last. Null and empty texts match nothing.
    Queries that repeat in id and text are answered once, other texts of the same id on their own.
    Queries are taken in parts of some million characters, each of which is searched in one job.
    """
    index = build_index(docs)
    totals = index.where("term IS NULL").select(
        F.size("ids").alias("n"), F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n).alias("words")
    )
    documents, words = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).distinct()
    parts = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARACTERS
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(parts if documents else 0):
        items = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        if items:
            found = found.unionByName(_search_part(index, items, documents, words, k))
    return found
