"""Search, target sampling and mixing against plain versions on small tables with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from prepkit.llm import mixing, search, target_sample
from prepkit.llm.ordering import cutoff, running_total
from prepkit.llm.words import word_lists

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, source string, text string, weight string, before long, term string"


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "É", "Ünder", "9", "don't", "中文"]
    weigh = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(pick.choices(words, weigh, k=pick.randrange(80))) for _ in range(300)]
    texts += [None, "", " .,;", texts[0], texts[0], "w1", "w1 w2", "w3 " * 30_000]
    made = [(i, pick.choice(["a", "a", "a", "B", "ä", None]), t) for i, t in enumerate(texts)]
    return made + made[:3] + [(None, "a", texts[5])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "extra", 1, None) for r in rows], SCHEMA).repartition(5)


def test_words_of_long_texts_are_whole(monkeypatch):
    text = "Añb x\x00y 12-é\x7f" * 50
    monkeypatch.setattr("prepkit.llm.words.PIECE", 7)
    found = [w.decode() for words in word_lists(text.encode()) for w in words]
    assert found == plain_words(text) and list(word_lists(None)) == []


def test_range_maxima():
    values = np.random.default_rng(1).integers(0, 9, 50)
    largest = search.RangeMaxima(values, 50)
    a, b = np.triu_indices(51, 1)
    assert values[largest(a, b)].tolist() == [values[i:j].max() for i, j in zip(a, b)]


@pytest.mark.parametrize("block_words", [200, 2_000_000])
def test_search_equals_scoring_every_document(spark, docs, rows, monkeypatch, block_words):
    monkeypatch.setattr(search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(search, "QUERY_CHARACTERS", 150)
    items = [(i, rows[i * 7][2]) for i in range(20)] + [(20, None), (21, "unknown"), (22, "W1 w1 é"), (22, "W1 w1 é")]
    counts = [(i, c) for i, _, t in rows if (c := Counter(plain_words(t)))]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    expected = []
    for item, text in set(items):
        scores = []
        for doc_id, c in counts:
            long = 10 + 90 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * long))
                for t in set(plain_words(text)) if t in c
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        expected += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores)[:10], 1)]
    found = search.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_target_sample_equals_plain_version(spark, docs, rows):
    target = ["w7 w8 w9", "w9 W8 é", None, "w40"]
    runs = lambda w: [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]
    raw = Counter(b for _, _, t in rows for b in runs(plain_words(t)))
    aim = Counter(b for t in target for b in runs(plain_words(t)))
    gain = lambda b: math.floor(1000 * math.log(
        (aim[b] + 1) * (raw.total() + 10_000) / ((raw[b] + 1) * (aim.total() + 10_000))
    ))
    expected, able = [], []
    for doc_id, _, text in rows:
        words = plain_words(text)
        weight = sum(map(gain, runs(words)))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(runs(words)), weight, score))
        able += [(-score, doc_id is None, doc_id)] if len(words) >= 20 else []
    k = 40 * len(able) // 100
    found = target_sample.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40)
    found = found.collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:4]) for r in found)
    drawn = sorted((r["rank"], -r["score"], r["doc_id"] is None, r["doc_id"]) for r in found if r["rank"])
    assert drawn == [(i, *row) for i, row in enumerate(sorted(able)[:k], 1)]


def test_mix_comes_near_targets(docs, rows):
    found = mixing.mix_sources(docs.where("length(text) < 10000 OR text IS NULL"))
    assert sorted(map(str, found.collect())) == sorted(map(str, mixing.mix_sources(docs.repartition(2).where(
        "length(text) < 10000 OR text IS NULL")).collect()))
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split()) if len(text or "") < 10_000 else 0
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [1, 2, 3, 1]))
    targets, left = {}, sizes.total()
    while True:
        level = left / sum(weights[s] for s in sizes if s not in targets)
        full = [s for s in sizes if s not in targets and weights[s] * level > 3 * sizes[s]]
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left = sizes.total() - sum(targets.values())
    targets = {s: targets.get(s, weights[s] * level) for s in sizes}
    taken = Counter()
    for row in found.collect():
        assert row["source_size"] == sizes[row["source"]] and row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source"]] += row["taken"]
    assert taken.total() == sizes.total()
    assert all(abs(taken[s] - targets[s]) <= 100 for s in sizes)


def test_running_total_and_cutoff(spark):
    from pyspark.sql import functions as F

    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("size")).repartition(9)
    total = 0
    for row in running_total(rows, [F.desc("id")], "size", "totals").orderBy(F.desc("id")).collect():
        assert row["before"] == total
        total += row["size"]
    assert [cutoff(rows, F.col("size"), k) for k in (1, 143, 144, 1000)] == [0, 0, 1, 6]
    assert cutoff(rows, F.col("id") * (1 << 53), 500) == 499 << 53


def test_empty_tables(docs, spark):
    none, queries = docs.limit(0), spark.createDataFrame([(1, "w1 w2")], "item_id long, text string")
    assert search.search(none, queries).isEmpty() and search.search(docs, queries.limit(0)).isEmpty()
    assert mixing.mix_sources(none).isEmpty()
    assert target_sample.draw_like_target(none, queries).isEmpty()
    assert target_sample.draw_like_target(docs, queries.limit(0)).count() == docs.count()
