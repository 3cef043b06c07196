"""Importance resampling: choose raw documents so that they follow a target's n-gram mix."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.session import write_through

BUCKETS = 1 << 14
BINS = 4096


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the lower-cased words and word pairs of a text."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    one = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    both = np.concatenate((one, one[:-1] * np.uint64(0x9E3779B1) + one[1:]))
    return ((both * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int64)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Bucket counts over all of ``texts(text)``; each task sends one row per bucket at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS)
    found = rows.toPandas()
    counts[found["bucket"].to_numpy(dtype=np.int64)] = found["n"]
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability in the target over that in the raw text, smoothed."""
    share = lambda c: np.log((c + 1) / (c.sum() + len(c)))
    return share(target) - share(raw)


def kth_largest(keys: DataFrame, k: int) -> float:
    """The ``k``-th largest ``key``, by histograms that close in on it; few numbers leave the
    executors. Keys are finite; ``k`` lies between 1 and their number."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1)) if width else F.lit(0)
        inside = keys.where(F.col("key").between(low, high)).groupBy(place.alias("bin"))
        bins = inside.agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        above = keys.where(F.col("key") > high).count()
        for row in bins.orderBy(F.desc("low")).collect():
            if above + row["n"] >= k:
                break
            above += row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high = row["low"], row["high"]
    return low


def resample(docs: DataFrame, labels: DataFrame, sample: int = 20_000, seed: int = 1) -> DataFrame:
    """Mark a sample of ``docs(doc_id, text)`` drawn by importance for the target.

    The target is text labelled good (``quality`` 1) and not toxic; at most ``sample`` labelled
    documents, chosen by a hash, model it. The raw model counts all documents. Both count n-grams in
    ``BUCKETS`` hash buckets, however large the corpus, so the models that each task holds stay
    small. A document's log weight is the sum of its n-grams' log ratios: the log of how much more
    likely the target is to give this text. Gumbel noise from a hash of id and ``seed`` is added and
    the largest keys are kept: as large a share of all documents as the target has of the labels.

    One row per input row: ``doc_id``, ``n_ngrams``, ``log_weight``, ``key`` and ``kept``. Null and
    empty texts have weight 0. Equal keys at the limit are all kept. Without target labels the
    weights are those of an even mix and everything is kept.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    known = known.select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))
    share = known.agg(F.avg(F.col("good").cast("double"))).first()[0] or 1.0
    chosen = known.where("good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id").distinct()
    target = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    ratio = docs.sparkSession.sparkContext.broadcast(log_ratio(ngram_counts(target), ngram_counts(docs)))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [ngram_buckets(t) for t in batch["text"]]
            weight = [ratio.value[g].sum() for g in grams]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_ngrams": list(map(len, grams)), "log_weight": weight})

    weighed = docs.select("doc_id", "text").mapInPandas(weigh, "doc_id long, n_ngrams long, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys = write_through(weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    k = round(share * keys.count())
    limit = kth_largest(keys, k) if k else float("inf")
    return keys.withColumn("kept", F.col("key") >= limit)
