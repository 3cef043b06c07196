"""Basket pairs and itemsets against brute force; graph algorithms against brute force."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from prepkit.operators import baskets, graph

BASKETS = [
    (1, ["sku-1", " SKU-2", "SKU-1", None, ""]),
    (2, ["SKU-2", "SKU-3"]),
    (3, []),
    (4, None),
    (5, ["SKU-1", "SKU-2", "SKU-3", "SKU-4"]),
    (6, ["SKU-2  ", "sku-3", "SKU-1"]),
]


def _sets():
    out = {}
    for bid, items in BASKETS:
        s = {x.strip(" ").upper() for x in (items or []) if x is not None and x.strip(" ")}
        if s:
            out[bid] = s
    return out


def test_pairs_match_brute_force(spark):
    df = spark.createDataFrame(BASKETS, "basket_id long, products array<string>")
    got = {(r.product_a, r.product_b): r.baskets for r in baskets.product_pair_counts(df).collect()}
    want = Counter(p for s in _sets().values() for p in combinations(sorted(s), 2))
    assert got == dict(want)


def test_itemsets_match_brute_force(spark):
    df = spark.createDataFrame(BASKETS, "basket_id long, products array<string>")
    got = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_itemsets(df, 0.01, 2).collect()}
    sets = list(_sets().values())
    universe = sorted(set().union(*sets))
    want = {}
    for k in range(1, len(universe) + 1):
        for combo in combinations(universe, k):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= 2:
                want[combo] = n
    assert got == want


def test_size_distribution_keeps_null_group(spark):
    df = spark.createDataFrame(BASKETS, "basket_id long, products array<string>")
    got = {r["size"]: r["baskets"] for r in baskets.basket_size_distribution(df).collect()}
    assert got == {5: 1, 2: 1, 0: 1, None: 1, 4: 1, 3: 1}


def _edges(spark, pairs):
    rows = [(s, t, float(w)) for (s, t), w in Counter(pairs).items()]
    return spark.createDataFrame(rows, "src long, dst long, w double")


def test_pagerank_matches_power_iteration(spark):
    pairs = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (2, 5), (6, 4)]
    got = {r.station_id: r.rank for r in graph.pagerank(_edges(spark, pairs)).collect()}
    nodes = sorted({x for p in pairs for x in p})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t in pairs:
        w[idx[t], idx[s]] += 1
    out = w.sum(axis=0)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = x[out == 0].sum()
        m = np.divide(w, out, out=np.zeros_like(w), where=out > 0)
        x = 0.15 / n + 0.85 * (m @ x + dangling / n)
    for node in nodes:
        assert abs(got[node] - x[idx[node]]) / x[idx[node]] < 1e-5
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (5, 4), (7, 7), (9, 8), (8, 6)]
    edges = _edges(spark, pairs)
    nodes = spark.createDataFrame([(x,) for x in [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "id long")
    got = {r.id: r.comp for r in graph.connected_components(edges, nodes).collect()}
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for s, t in pairs:
        parent[find(s)] = find(t)
    groups = defaultdict(list)
    for x in range(1, 11):
        groups[find(x)].append(x)
    want = {x: min(g) for g in groups.values() for x in g}
    assert got == want
