"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from prepkit.llm.unions import merge_labels
from prepkit.operators.graph import connected_components
from prepkit.session import write_through

SEED = 42
LEAF = 4096
FANOUT = 16
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the text's word shingles: a bit is 1 if set in over half of their hashes.

    ASCII letters are lower-cased; words are runs without ASCII white space. A shorter text is
    one shingle; a text without words has fingerprint zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    first, last = starts[: max(1, len(found) - words + 1)].tolist(), (ends[min(words, len(found)) - 1:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` equal shares of the bits it leaves free.

    Fingerprints that agree under ``mask`` and differ in fewer than ``parts`` bits agree under
    at least one of them.
    """
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in share) for share in np.array_split(free, parts)]


def _gray_order(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, groups: np.ndarray, bits: int) -> np.ndarray:
    """Labels that join codes of one group over pairs that differ in at most ``bits`` bits.

    ``codes`` are sorted by group and Gray rank. Runs of neighbours form the nodes of an index;
    each node keeps the bits on which its codes agree. The search compares nodes from the top:
    bits on which two nodes surely differ add up, and a pair of nodes beyond ``bits`` is dropped
    with all its codes.
    """
    levels = [(codes, codes, np.arange(len(codes)), groups)]
    while True:
        every, some, _, of = levels[-1]
        new = np.concatenate(([True], of[1:] != of[:-1]))
        begin = np.maximum.accumulate(np.where(new, np.arange(len(of)), 0))
        heads = np.flatnonzero((np.arange(len(of)) - begin) % FANOUT == 0)
        if len(heads) == len(of):
            break
        levels.append((np.bitwise_and.reduceat(every, heads), np.bitwise_or.reduceat(some, heads), heads, of[heads]))
    labels = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, top[at:at + 8192], top[at:at + 8192]) for at in range(0, len(top), 8192)]
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            apart = a != b
            labels = merge_labels(labels, a[apart], b[apart])
            continue
        heads = levels[level][2]
        ends = np.append(heads[1:], len(levels[level - 1][0]))
        wide, deep = ends[a] - heads[a], ends[b] - heads[b]
        pair = np.repeat(np.arange(len(a)), wide * deep)
        step = np.arange(len(pair)) - np.repeat(np.cumsum(wide * deep) - wide * deep, wide * deep)
        left, right = heads[a][pair] + step // deep[pair], heads[b][pair] + step % deep[pair]
        every, some = levels[level - 1][:2]
        shared = ~(every[left] ^ some[left]) & ~(every[right] ^ some[right])
        near = (left <= right) & (np.bitwise_count((every[left] ^ every[right]) & shared) <= bits)
        left, right = left[near], right[near]
        todo += [(level - 1, left[at:at + 8192], right[at:at + 8192]) for at in range(0, len(left), 8192)]
    return labels


def fingerprint_links(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Edges ``(src, dst)`` that connect the distinct fingerprints ``prints(code)`` as all pairs
    within ``bits`` differing bits do.

    Upper index nodes are masked bit patterns: with ``bits + 1`` masks over disjoint bits, two
    close fingerprints share at least one node. A node of more than ``LEAF`` fingerprints splits
    again by finer masks, until few bits are free and no node can be larger. Leaf nodes are
    searched in Gray order, many per task; a task gives one edge per linked fingerprint and node,
    never all pairs.
    """
    spark = prints.sparkSession
    masks = {_signed(m): m for m in _finer_masks(0, bits + 1)}
    members = prints.select("code", F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask"))
    found = None
    while True:
        members = members.withColumn("pattern", F.expr("code & mask"))
        sizes = members.groupBy("mask", "pattern").count().where("count > 1")
        placed = write_through(members.join(sizes, ["mask", "pattern"]), "simhash")
        links = _search_leaves(placed.where(F.col("count") <= LEAF), bits)
        found = links if found is None else found.union(links)
        large = placed.where(F.col("count") > LEAF)
        if large.isEmpty():
            return found
        finer = {m: _finer_masks(m, bits + 1) for m in masks.values()}
        table = spark.createDataFrame(
            [(_signed(m), _signed(f)) for m, children in finer.items() for f in children], "mask long, finer long"
        )
        masks = {_signed(f): f for children in finer.values() for f in children}
        # At most (bits + 1) ** 6 rows: the free bits shrink to a leaf's size within six levels.
        members = large.select("code", "mask").join(F.broadcast(table), "mask").select("code", F.col("finer").alias("mask"))
        members = members.distinct()


def _search_leaves(placed: DataFrame, bits: int) -> DataFrame:
    """Edges within the nodes ``(mask, pattern)``; each node lies in one task, sorted."""

    def links(codes: np.ndarray, nodes: np.ndarray) -> pd.DataFrame:
        order = np.lexsort((_gray_order(codes), nodes))
        codes = codes[order]
        labels = close_pairs(codes, nodes[order], bits)
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"src": codes[linked].view(np.int64), "dst": codes[labels[linked]].view(np.int64)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"code": [], "mask": [], "pattern": []}, dtype="int64")
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            last = rows.iloc[-1]
            open_node = (rows["mask"] == last["mask"]) & (rows["pattern"] == last["pattern"])
            rest, rows = rows[open_node], rows[~open_node]
            if len(rows):
                yield links(rows["code"].to_numpy().view(np.uint64), _node_numbers(rows))
        if len(rest):
            yield links(rest["code"].to_numpy().view(np.uint64), _node_numbers(rest))

    spread = placed.select("code", "mask", "pattern").repartition("mask", "pattern")
    return spread.sortWithinPartitions("mask", "pattern").mapInPandas(search, "src long, dst long")


def _node_numbers(rows: pd.DataFrame) -> np.ndarray:
    mask, pattern = rows["mask"].to_numpy(), rows["pattern"].to_numpy()
    return np.concatenate(([0], np.cumsum((mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1]))))


def _grouped(docs: DataFrame, words: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Each document's id, ``text_key`` and fingerprint ``code``, and for each code its component
    ``comp`` and the smallest id ``first``."""
    simhash = F.pandas_udf(
        lambda texts: pd.Series([_signed(fingerprint(t, words)) for t in texts], dtype="int64"), LongType()
    )
    prints = docs.select("doc_id", F.xxhash64("text").alias("text_key"), simhash("text").alias("code"))
    prints = write_through(prints, "simhash")
    distinct = write_through(prints.groupBy("code").agg(F.min("doc_id").alias("first")), "simhash")
    links = write_through(fingerprint_links(distinct.select("code"), bits), "simhash")
    linked = links.select(F.col("src").alias("id")).union(links.select("dst"))
    groups = connected_components(links, linked).withColumnRenamed("id", "code")
    named = distinct.join(groups, "code", "left").withColumn("comp", F.coalesce("comp", "code"))
    return prints, write_through(named, "simhash")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose fingerprints link at ``bits`` or fewer differing bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest document id reachable by links. Null and empty texts have fingerprint zero and link
    like others. A null id is no component's smallest id unless its component has no other.
    Copies share a fingerprint, which enters the index once.
    """
    prints, named = _grouped(docs, words, bits)
    smallest = write_through(named.groupBy("comp").agg(F.min("first").alias("component_id")), "simhash")
    of_code = write_through(named.join(smallest, "comp").select("code", "component_id"), "simhash")
    return prints.join(of_code, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    A document is known by its id and its text, so different texts with the same id, or without
    one, are told apart. A null id comes after all others.
    """
    prints, named = _grouped(docs, words, bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    firsts = prints.join(named.select("code", "comp"), "code").groupBy("comp").agg(F.min(order).alias("first"))
    firsts = write_through(firsts.select("first.doc_id", "first.text_key"), "simhash")
    same = F.expr("d.doc_id <=> f.doc_id AND xxhash64(d.text) = f.text_key")
    return docs.alias("d").join(firsts.alias("f"), same, "left_semi").dropDuplicates(["doc_id", "text"])
