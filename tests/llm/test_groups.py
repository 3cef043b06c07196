"""Operators that compare rows with each other, against brute force on small odd tables."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from prepkit.llm import embeddings, lines, simhash, token_files, tokens


def components(n, linked):
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(11)
    words = [f"word{i}" for i in range(300)]
    made = [None, "", " ", "one", "One", "two words"]
    for _ in range(12):
        base = pick.choices(words, k=120)
        for _ in range(5):
            copy = list(base)
            copy[pick.randrange(120)] = pick.choice(words)
            made.append("\n".join(" ".join(copy[i:i + 30]) for i in range(0, 120, 30)))
    return made


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash.fingerprint("A  b\tC d") == hashes[0] & hashes[1]
    assert simhash.fingerprint("a b") == xxh64_intdigest(b"a b", 42) and simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("leaf", [4096, 8])
def test_fingerprint_groups_equal_brute_force(spark, texts, monkeypatch, leaf):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    prints = [simhash.fingerprint(t) for t in texts]
    want = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
    kept = simhash.keep_first(docs.union(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want)) and kept.columns == docs.columns


def alike(a, b):
    return lines.jaccard(lines.shingles(a), lines.shingles(b)) >= 0.8


def test_shingles_are_compared_as_texts_would_be():
    # Made-up lines: short ones, repeats, zero characters and wide ones.
    texts = ["", "a", "abcdefg", "abcdefg\0", "abcdefgh", "abcdefghi", "a" * 30, "h\u00e9\u6f22\U0001f600 abcdefgh", "\ud800abcdefgh"]
    cut = lambda t: {t[i:i + 8] for i in range(max(1, len(t) - 7))}
    for a in texts:
        assert isinstance(lines.shingles(a), np.ndarray) and len(lines.shingles(a)) == len(cut(a))
        for b in texts:
            assert lines.jaccard(lines.shingles(a), lines.shingles(b)) == len(cut(a) & cut(b)) / len(cut(a) | cut(b))


def test_all_lines_of_a_crowded_band_meet(spark, monkeypatch):
    monkeypatch.setattr(lines, "CROWD", 10)
    members = spark.range(60).selectExpr(
        "IF(id < 53, 1L, 2L) AS band", "xxhash64(id) AS line", "IF(id < 53, 53L, 7L) AS n", "CAST(id AS STRING) AS value"
    )
    parts = {}
    for row in lines.cut_crowds(members).collect():
        parts.setdefault((row.band, row.part), set()).add(int(row.value))
    met = {(a, b) for part in parts.values() for a in part for b in part if a < b}
    assert met == {(a, b) for b in range(60) for a in range(b) if (a < 53) == (b < 53)}
    assert max(map(len, parts.values())) < 30


@pytest.mark.parametrize("crowd", [2000, 100])
def test_lines_with_a_common_template_are_grouped(spark, monkeypatch, crowd):
    # Made-up lines: a long common part, and pairs whose own ends differ a little.
    monkeypatch.setattr(lines, "CROWD", crowd)
    pick = random.Random(12)
    word = lambda n: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    common, pairs = "this notice is found at the end of every page of the handbook and names " * 2, []
    for _ in range(400):
        end = word(26)
        pairs += [common + end + word(9), common + end + word(9)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(pairs)], "doc_id long, text string")
    counts = set()
    for partitions in (3, 17):
        group = {r.doc_id: r.group_id for r in lines.similar_lines(docs.repartition(partitions)).collect()}
        linked = [i for i in range(0, len(pairs), 2) if alike(pairs[i], pairs[i + 1])]
        assert len(linked) > 300 and np.mean([group[i] == group[i + 1] for i in linked]) >= 0.95
        counts.add(len(set(group.values())))
    assert len(counts) == 1 and (crowd == 100 or min(counts) > 300)


def test_similar_lines_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, line long")
    found = lines.similar_lines(docs).collect()
    where = [(r.doc_id, r.line_no) for r in found]
    values = [texts[d].split("\n")[n] for d, n in where]
    order = sorted(range(len(where)), key=where.__getitem__)
    want = components(len(order), lambda i, j: alike(values[order[i]], values[order[j]]))
    assert [where.index((found[k].first_doc_id, found[k].first_line_no)) for k in order] == [order[w] for w in want]
    left = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert left[0].text is None and sum(len(r.text.split("\n")) for r in left.values() if r.text and r.text.strip()) == len(set(want))


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(80, 16))
    made = np.concatenate([base, base[:40] + rng.normal(size=(40, 16)) * 0.2, base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [1.0, None]), (505, [1.0, 0.0])]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(made))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(made))] == components(len(made), lambda i, j: near[i, j])
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_texts_that_share_an_id_or_have_none_stay_apart(spark):
    shared = "this line is found in every one of the documents"
    made = [(i, f"{k} alone has the first line {k * 9}\n{shared}\nand {k * 7} ends the text {k * 5}") for i, k in zip((None, None, None, 5, 5), "abcde")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    left = [r.text for r in lines.drop_repeated_lines(docs).collect()]
    assert sum(shared in t for t in left) == 1 and all(sum(k * 7 in t for t in left) == 1 for k in "abcde")
    assert sorted(r.text for r in simhash.keep_first(docs.union(docs)).collect()) == sorted(t for _, t in made)


def _groups_of(spark, made):
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    return {r.vec_id: (r.component_id, r.n_links) for r in found.collect()}


def test_lone_pairs_are_found_beside_a_large_group(spark, monkeypatch):
    # Cells this small part many pairs, as those of a very large table do.
    monkeypatch.setattr(embeddings, "CELL", 2)
    rng = np.random.default_rng(8)
    base, centre = rng.normal(size=(150, 32)), rng.normal(size=32)
    made = np.concatenate([base, base + rng.normal(size=base.shape) * 0.4, centre + rng.normal(size=(200, 32)) * 0.1])
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    want = components(len(made), lambda i, j: near[i, j])
    got = _groups_of(spark, made)
    linked = [i for i in range(len(made)) if near[i].sum() > 1]
    assert np.mean([got[i] == (want[i], near[i].sum() - 1) for i in linked]) >= 0.99


def test_vectors_that_share_an_id_have_links_of_their_own(spark):
    east, north, up = np.eye(3)
    rows = [(5, east), (5, north), (3, east + 0.1 * up), (9, north + 0.1 * up), (9, north), (None, up), (None, up)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in embeddings.near_duplicate_vectors(table).fillna(-1).collect())
    assert found == [
        (-1, 1, -1, True), (-1, 1, -1, True), (3, 1, 3, True), (5, 1, 3, False), (5, 2, 5, True), (9, 2, 5, False), (9, 2, 5, False),
    ]


def test_rare_links_are_found_without_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "DRAWN", 20)
    monkeypatch.setattr(embeddings, "MOST_DRAWS", 2)
    monkeypatch.setattr(embeddings, "CELL", 8)
    made = np.random.default_rng(4).normal(size=(400, 32))
    made[7], made[300] = made[90] * 2 + 0.01, made[200] * 3 + 0.01
    got = _groups_of(spark, made)
    assert {i: g for i, g in got.items() if g != (i, 0)} == {7: (7, 1), 90: (7, 1), 200: (200, 1), 300: (200, 1)}


def test_tight_clumps_link_although_their_lists_are_full(spark):
    rng = np.random.default_rng(6)
    one, two, *rest = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    other = 0.93 * one + np.sqrt(1 - 0.93**2) * two
    made = np.concatenate([c + rng.normal(size=(15, 64)) * 0.01 for c in (one, other)] + [np.array(rest)])
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    assert near[:15, 15:30].any()
    assert _groups_of(spark, made) == {i: (0 if i < 30 else i, near[i].sum() - 1) for i in range(len(made))}


@pytest.mark.parametrize("width", [2, 4])
def test_token_files_stitch_documents_across_blocks(spark, tmp_path, width):
    rng = np.random.default_rng(9)
    want = {}
    for name, end in (("a.bin", 7), ("b.bin", 1)):
        ids = rng.integers(0, 20, 200, dtype=np.uint32)
        ids[50:90], ids[-1] = 3, end
        ids.astype(f"<u{width}").tofile(tmp_path / name)
        cuts = np.flatnonzero(ids == 7)
        starts = [0, *(cuts + 1).tolist()]
        ends = [*cuts.tolist(), *([200] if end != 7 else [])]
        want |= {(name, n): (a, b - a) for n, (a, b) in enumerate(zip(starts, ends))}
    (tmp_path / "empty.bin").touch()
    found = token_files.document_lengths(spark, str(tmp_path), separator=7, block_ids=16, width=width).collect()
    assert {(r.file, r.document): (r.start, r.n_tokens) for r in found} == want and len(found) == len(want)


def test_files_of_lost_tasks_are_not_counted(spark, tmp_path):
    docs = spark.createDataFrame([("one two",), (None,), ("three",)], "text string").repartition(3)
    names = token_files.write_token_files(docs, str(tmp_path), separator=50256)
    # A half-written file, as an executor leaves it that is lost during a task.
    np.array([5, 50256, 6], "<u2").tofile(tmp_path / "tokens-lost.bin")
    found = token_files.document_lengths(spark, str(tmp_path), 50256, names=names)
    encode = tokens.id_encoder(tokens.read_ranks())
    assert sorted(r.n_tokens for r in found.collect()) == sorted(len(encode(t)) // 4 for t in ("one two", "", "three"))


def test_pipeline_runs_on_odd_tables(spark, sf_odd):
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_odd)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
    packed = corpus_pipeline.run(spark, sf_odd)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024
