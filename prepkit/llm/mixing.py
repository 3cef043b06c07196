"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm.ordering import running_total
from prepkit.session import write_through

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, budget: int, turns: int) -> DataFrame:
    """``sources(source_size, weight)`` with ``target``: the budget shared by weight.

    No target exceeds ``turns`` times its source's size. What a full source leaves is shared among
    the others by weight, until no further source is full.
    """
    most, weight, level = F.col("source_size") * turns, F.col("weight"), 0.0
    while True:
        full = weight * F.lit(level) >= most
        held, open_weight = sources.agg(F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(~full, weight))).first()
        risen = (budget - held) / open_weight if open_weight else level
        if risen == level:
            return sources.withColumn("target", F.least(weight * F.lit(level), most.cast("double")))
        level = risen


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), turns: int = 3, seed: int = 42) -> DataFrame:
    """Mix ``docs(doc_id, source, text)`` so that each source's words come near its target.

    The sources, by code point and null last, take the ``weights`` in turn and share as many words as
    all documents have (see ``source_targets``). Each source's documents are shuffled by a hash of
    ``seed`` and id and queue up to ``turns`` times over. A document's virtual finish time is the
    number of its source's words up to its end, divided by the source's target. All queues merge in
    order of finish time and are cut when the words are spent; the last document may be cut short.

    One row per input row: ``doc_id``, ``source``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` and ``taken``, the words that the mix takes of it, repeats counted.
    Rows that repeat a document queue on their own. An empty table gives no rows.
    """
    name = F.asc_nulls_last("source")
    shuffled = F.xxhash64(F.lit(seed), "doc_id").alias("shuffled")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    order = [name, F.col("shuffled"), F.asc_nulls_last("doc_id"), F.col("size")]
    queued = running_total(docs.select("doc_id", "source", shuffled, size), order, "size", "mix-queues")

    found = queued.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("first"), F.max("size").alias("longest"),
        F.lit(1).cast("long").alias("one"),
    )
    ranked = running_total(found, [name], "one", "mix-sources").withColumnRenamed("before", "rank")
    weight = F.element_at(F.lit(list(weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    budget = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    sources = source_targets(ranked.select("source", "source_size", "first", "longest", weight.alias("weight")), budget, turns)

    documents = queued.withColumnsRenamed({"source": "of", "place": "document"}).join(
        sources, F.col("of").eqNullSafe(F.col("source"))
    )
    queue = documents.where("size > 0 AND target > 0").select(
        "document", "size", "source_size", "target", (F.col("before") - F.col("first")).alias("start"),
        F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"),
    )
    finish = (F.col("turn") * F.col("source_size") + F.col("start") + F.col("size")) / F.col("target")
    # By this time every source has reached its target, so the words are spent.
    latest = sources.where("target > 0").agg(F.max(1 + F.col("longest") / F.col("target"))).first()[0]
    queue = queue.select("document", "size", finish.alias("finish")).where(F.col("finish") <= F.lit(latest))
    merged = running_total(queue, [F.col("finish"), F.col("document")], "size", "mix")
    taken = F.sum(F.least("size", F.lit(budget) - F.col("before"))).alias("taken")
    used = merged.where(F.col("before") < budget).groupBy("document").agg(taken)
    return documents.join(used, "document", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
