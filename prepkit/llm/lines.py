"""Near-duplicate lines across documents: MinHash candidates, exact check, union."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from prepkit.operators.graph import connected_components
from prepkit.session import write_through

SHINGLE = 8
BANDS, ROWS = 10, 4
BINS = BANDS * ROWS
CROWD = 2000
FILTER_BITS = 1 << 25
WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: str) -> int:
    """64-bit XXH64 of the line, signed as Spark's ``xxhash64`` gives it. Two of a billion
    different lines share a key with a chance of 3 in 100."""
    key = xxh64_intdigest(line.encode("utf-8", "surrogatepass"), 42)
    return key - (1 << 64) if key >> 63 else key


def rolling_hashes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``SHINGLE`` characters, from those of its halves."""
    hashes, width, factor = chars.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while width < SHINGLE:
        ends = hashes[width:]
        hashes = hashes[:-width] * np.uint64(factor)
        hashes += ends
        width, factor = 2 * width, factor * factor % (1 << 64)
    return hashes


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character shingles of non-empty ``lines``, and each one's line number.
    A line shorter than a shingle has one."""
    lengths = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass") + bytes(4 * SHINGLE), dtype="<u4")
    count = np.maximum(lengths - SHINGLE + 1, 1)
    of = np.repeat(np.arange(len(lines)), count)
    at = np.arange(len(of)) + np.repeat((np.cumsum(lengths) - lengths) - (np.cumsum(count) - count), count)
    hashes = rolling_hashes(chars)[at]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    return hashes, of


def band_keys(lines: list[str]) -> np.ndarray:
    """MinHash band keys of non-empty lines, one row each.

    One hash per shingle serves all signature places: its first bits choose the place and the
    rest compete for the minimum there. Empty places take the next filled one's value.
    """
    hashes, of = shingle_hashes(lines)
    place = ((hashes >> np.uint64(40)) * np.uint64(BINS) >> np.uint64(24)).astype(np.int64)
    signature = np.full(len(lines) * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(signature, of * BINS + place, hashes & np.uint64((1 << 40) - 1))
    signature = signature.reshape(-1, BINS)
    twice = np.concatenate((signature, signature), axis=1)
    filled = np.where(twice != np.iinfo(np.uint64).max, np.arange(2 * BINS), 2 * BINS)
    source = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    borrowed = (source - np.arange(BINS)).astype(np.uint64)
    signature = np.take_along_axis(twice, source, axis=1) + borrowed * np.uint64(0xD6E8FEB86659FD93)
    keys = np.zeros((len(lines), BANDS), dtype=np.uint64)
    for row in range(ROWS):
        keys = (keys ^ signature[:, row::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return (keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _worded(text: str | None) -> Iterator[tuple[int, str]]:
    return ((n, line) for n, line in enumerate((text or "").split("\n")) if line.strip(WHITE_SPACE))


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs, texts, numbers, lines = [], [], [], []
        for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
            text_key = line_key(text or "")
            for number, line in _worded(text):
                docs.append(doc_id)
                texts.append(text_key)
                numbers.append(number)
                lines.append(line)
        keys = np.fromiter(map(line_key, lines), dtype=np.int64, count=len(lines))
        _, first = np.unique(keys, return_index=True)
        bands = np.full(len(lines), None, dtype=object)
        # Few lines at a time, so that their hashes stay in the processor's cache.
        for at in range(0, len(first), 256):
            part = first[at:at + 256]
            bands[part] = list(band_keys([lines[i] for i in part]))
        yield pd.DataFrame({
            "doc_id": pd.array(docs, dtype="Int64"), "text_key": pd.array(texts, dtype="int64"), "line_no": numbers,
            "line": keys, "bands": bands,
        })


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Different lines that may share a band, from sorted rows. Those at the ends of the range count as
    well, as their neighbours are elsewhere."""
    frame = lambda band, line: pd.DataFrame({"band": band, "line": line})
    last_band = last_line = np.empty(0, np.int64)
    joined = True
    for batch in batches:
        band, line = np.append(last_band, batch["band"]), np.append(last_line, batch["line"])
        new = np.append(True, (band[1:] != band[:-1]) | (line[1:] != line[:-1]))
        band, line = band[new], line[new]
        same = band[1:] == band[:-1]
        # The last row waits to meet the next batch.
        wanted = same | np.append(joined, same)[:-1]
        yield frame(band[:-1][wanted], line[:-1][wanted])
        joined = same[-1] if len(same) else joined
        last_band, last_line = band[-1:], line[-1:]
    yield frame(last_band, last_line)


def shared_bands(sketches: DataFrame) -> DataFrame:
    """Distinct ``(band, line)``, and the band's number ``n`` of lines, of the bands that hold several.
    Of bands that hold the same lines, one is enough.

    Rows are dealt by ranges of (band, line), so a band with very many lines spreads over tasks.
    """
    bands = sketches.where("bands IS NOT NULL").select(F.explode("bands").alias("band"), "line")
    ranged = bands.repartitionByRange("band", "line").sortWithinPartitions("band", "line")
    shared = write_through(ranged.mapInPandas(_shared, "band long, line long"), "lines")
    sizes = shared.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("line")).alias("lines"))
    once = sizes.where("n > 1").groupBy("n", "lines").agg(F.min("band").alias("band")).select("band", "n")
    return write_through(shared.join(once, "band"), "lines")


def cut_crowds(members: DataFrame) -> DataFrame:
    """``members(band, line, n, value)`` with the ``part`` of the band in which lines are compared.

    A band of up to ``CROWD`` lines is one part. The lines of a larger one are dealt to blocks of half that
    size, and every two blocks are a part, so that any two lines of the band meet.
    """
    blocks = F.ceil(F.col("n") / (CROWD // 2))
    block = F.pmod("line", blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != block)
    pairs = F.transform(others, lambda other: F.least(block, other) * blocks + F.greatest(block, other))
    alone = F.array(F.lit(0).cast("long"))
    return members.withColumn("part", F.explode(F.when(F.col("n") <= CROWD, alone).otherwise(pairs)))


def _bitmap(lines: DataFrame) -> np.ndarray:
    """A bit per remainder of the given keys: 4 MB however many there are."""
    place = F.pmod("line", F.lit(FILTER_BITS))
    words = lines.select(
        F.floor(place / 32).cast("int").alias("word"), F.expr("shiftleft(1L, CAST(pmod(line, 32) AS INT))").alias("bit")
    )
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 32, dtype="<u4")
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool) if len(rows) else np.zeros(FILTER_BITS, bool)


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` and ``value`` of the lines whose key is in ``wanted(line)``. A bitmap sorts out
    most others before the shuffle; the join decides."""
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(_bitmap(wanted)))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = packed.value
        for batch in batches:
            found = {}
            for text in batch["text"]:
                for _, line in _worded(text):
                    key = line_key(line)
                    place = key % FILTER_BITS
                    if bits[place >> 3] >> (7 - (place & 7)) & 1:
                        found[key] = line
            yield pd.DataFrame({"line": pd.Series(found.keys(), dtype="int64"), "value": pd.Series(found.values(), dtype=object)})

    return docs.select("text").mapInPandas(pick, "line long, value string").join(wanted, "line").dropDuplicates(["line"])


def shingles(line: str) -> np.ndarray:
    """Sorted hashes of the line's different shingles. A line shorter than a shingle is filled up with a
    number that is no character."""
    chars = line.encode("utf-32-le", "surrogatepass") + b"\xff" * 4 * (SHINGLE - len(line))
    hashes = np.sort(rolling_hashes(np.frombuffer(chars, dtype="<u4")))
    new = np.ones(len(hashes), dtype=bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    both = np.concatenate((a, b))
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / (len(both) - shared)


def links_within(lines: list[int], values: list[str], threshold: float) -> list[tuple[int, int]]:
    """Links that connect whichever of the lines any chain of similar ones connects.

    Two lines are compared unless others connect them already, so a crowd of near copies takes about
    one comparison for each line."""
    groups: list[list[tuple[int, np.ndarray]]] = []
    links = []
    for line, own in zip(lines, map(shingles, values)):
        apart, joined = [], [(line, own)]
        for group in groups:
            near = next((
                other for other, theirs in group
                if threshold * max(len(own), len(theirs)) <= min(len(own), len(theirs)) and jaccard(own, theirs) >= threshold
            ), None)
            if near is None:
                apart.append(group)
            else:
                links.append((near, line))
                joined = group + joined
        groups = [*apart, joined]
    return links


def find_links(members: DataFrame, threshold: float) -> DataFrame:
    """Links ``(src, dst)`` between similar lines of one part of a band."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, lines, values = None, [], []
        for batch in batches:
            links = []
            for band, part, line, value in batch.itertuples(index=False):
                if (band, part) != key:
                    links += links_within(lines, values, threshold)
                    key, lines, values = (band, part), [], []
                lines.append(line)
                values.append(value)
            yield pd.DataFrame(links, columns=["src", "dst"], dtype="int64")
        yield pd.DataFrame(links_within(lines, values, threshold), columns=["src", "dst"], dtype="int64")

    dealt = members.select("band", "part", "line", "value").repartition("band", "part").sortWithinPartitions("band", "part")
    return dealt.mapInPandas(compare, "src long, dst long").distinct()


def similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every line of ``docs(doc_id, text)`` that has a word, with its group of similar lines.

    Lines are similar if the Jaccard similarity of their character shingles is at least
    ``threshold``; groups are what such links connect. Columns: ``doc_id``, ``line_no`` (from 0),
    ``group_id``, ``first_doc_id`` and ``first_line_no`` (the group's first line by id and
    number) and ``kept`` (whether this is that line). Equal lines enter the search once. Null and
    empty texts have no lines. Rows that repeat a document, with the same id and text, hold the
    same lines and are kept or not together.
    """
    return _grouped_lines(docs, threshold).drop("text_key")


def _grouped_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """``similar_lines`` with the ``text_key`` that tells apart documents of one id or none."""
    sketches = write_through(docs.select("doc_id", "text").mapInPandas(
        _sketch, "doc_id long, text_key long, line_no long, line long, bands array<long>"
    ), "lines")
    shared = shared_bands(sketches)
    texts = write_through(texts_of(docs, shared.select("line").distinct()), "lines")
    links = write_through(find_links(cut_crowds(shared.join(texts, "line")), threshold), "lines")
    linked = links.select(F.col("src").alias("id")).union(links.select("dst"))
    groups = write_through(connected_components(links, linked).toDF("line", "group_id"), "lines")
    placed = write_through(sketches.drop("bands").join(groups, "line", "left").select(
        "doc_id", "text_key", "line_no", F.coalesce("group_id", "line").alias("group_id")
    ), "lines")
    order = F.struct("doc_id", "text_key", "line_no")
    first = write_through(placed.groupBy("group_id").agg(F.min(order).alias("first")), "lines")
    return placed.join(first, "group_id").select(
        "doc_id", "text_key", "line_no", "group_id", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        F.expr("doc_id <=> first.doc_id AND text_key = first.text_key AND line_no = first.line_no").alias("kept"),
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the lines that repeat an earlier similar line; other columns stay.

    A document whose lines all go keeps its row with an empty text.
    """
    gone = _grouped_lines(docs, threshold).where("NOT kept")
    gone = gone.groupBy(F.col("doc_id").alias("gone_from"), "text_key").agg(F.collect_set("line_no").alias("gone_lines"))

    @F.pandas_udf("string")
    def without(text: pd.Series, lines: pd.Series) -> pd.Series:
        rest = lambda t, drop: "\n".join(line for n, line in enumerate(t.split("\n")) if n not in drop)
        return pd.Series([t if t is None or n is None else rest(t, set(n)) for t, n in zip(text, lines)], dtype=object)

    mine, theirs = docs.alias("mine"), gone.alias("gone")
    joined = mine.join(theirs, F.expr("mine.doc_id <=> gone.gone_from AND xxhash64(mine.text) = gone.text_key"), "left")
    left = [F.col(f"mine.`{c}`") for c in docs.columns if c != "text"]
    return joined.select(*left, without("mine.text", "gone.gone_lines").alias("text")).select(docs.columns)
