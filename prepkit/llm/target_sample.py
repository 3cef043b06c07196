"""Draw the documents whose word runs look most like a target's, with chance in proportion."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm.ordering import cutoff, running_total
from prepkit.llm.words import word_lists
from prepkit.session import write_through

BUCKETS = 10_000
SCORED = "doc_id long, n_words long, n_features long, weight long"


def feature_buckets(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text, its number of words and the buckets of all runs of one to three
    words that end in it. A run's CRC-32 goes on from that of the run without its last word."""
    tail = []
    for words in word_lists(text):
        run = tail + words
        spaced = [b" " + w for w in run]
        ones = list(map(crc32, run))
        twos = list(map(crc32, spaced[1:], ones))
        threes = list(map(crc32, spaced[2:], twos))
        ends = ones[len(tail):] + twos[max(len(tail) - 1, 0):] + threes
        yield len(words), np.array(ends, np.int64) % BUCKETS
        tail = run[-2:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``texts(text)``; a task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            runs = [b for text in batch.column(0).to_pylist() for _, b in feature_buckets(text)]
            if runs:
                total += np.bincount(np.concatenate(runs), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's smoothed share in the target over that in the raw
    text, rounded down."""
    raw, target = raw.astype(np.float64), target.astype(np.float64)
    ratio = (target + 1) * (raw.sum() + BUCKETS) / ((raw + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, by importance for a target.

    A document's weight is the sum of the gains of its word runs, looked up in an array that counts
    over all ``docs(doc_id, text)`` and all ``target(text)`` give. Gumbel noise from a hash of seed
    and id is added, and the highest scores are drawn, ties by smaller id. The lowest drawn score and
    id are found by counting, so only drawn rows are sorted.

    One row per input row: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not
    drawn). A null text has no words and weight 0. A null id hashes as an empty one and comes last
    among ties. Rows equal in id and text are drawn one by one. Texts of any length are read whole,
    a piece at a time. Without a target all gains come from the smoothing; an empty table gives no rows.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, len(batch)), np.int64)
            for i, text in enumerate(batch.column(1).to_pylist()):
                for n_words, runs in feature_buckets(text):
                    sums[:, i] += n_words, len(runs), gains.value[runs].sum()
            columns = [batch.column(0), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = write_through(
        texts.mapInArrow(weigh, SCORED).withColumn("score", F.col("weight") + noise), "target-scores"
    )

    able = F.col("n_words") >= min_words
    k = percent * scored.where(able).count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select(*result, unranked)
    score, last_id = F.col("score"), F.coalesce("doc_id", F.lit((1 << 63) - 1))
    lowest = -cutoff(scored.where(able), -score, k)
    open_places = k - scored.where(able & (score > lowest)).count()
    greatest_id = cutoff(scored.where(able & (score == lowest)), last_id, open_places)
    drawn = able & ((score > lowest) | ((score == lowest) & (last_id <= greatest_id)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features")]
    ranked = running_total(scored.where(drawn).select(*result, F.lit(1).cast("long").alias("one")), order, "one", "target-ranks")
    # Rows that repeat the last drawn one may go beyond the number to draw.
    rank = F.when(F.col("before") < k, F.col("before") + 1).alias("rank")
    return ranked.select(*result, rank).unionByName(scored.where(~drawn).select(*result, unranked))
