"""SentencePiece encoding with seeded merge dropout, and its lossless decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
SPACE = 0x20
UNKNOWN = -1
TEXTS_AT_ONCE = 64
LONG_WORD = 64
NEVER = 1 << 62
ALL_BITS = (1 << 64) - 1
SHIFT, MIX = 32, 0xD6E8FEB86659FD93
BY_PLACE, BY_PIECE, BY_PART = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9


def _mix(key):
    """Spread a 64-bit key, a number or an array, over all 64 bits."""
    key = (key ^ key >> SHIFT) * MIX & ALL_BITS
    return key ^ key >> SHIFT


def _parts_key(rank: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A key of the merge at ``rank`` whose left part has this ``length``."""
    return rank.astype(np.uint64) * np.uint64(BY_PIECE) + length.astype(np.uint64) * np.uint64(BY_PART)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + lengths[i] - 1``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class PieceCoder:
    """Encodes and decodes with the merges of a byte-fallback BPE model.

    The best-ranked neighbours of a word merge first, leftmost first, until none is left to merge.
    ``dropout`` is the chance that a merge is skipped when its turn comes. A hash of the seed, the
    document, the position and the two parts decides, so each occurrence of a word is cut in its
    own way while equal input always gives equal ids. All words of a group of texts take their turns
    at once, as arrays.
    """

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 1):
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        ids = {
            processor.id_to_piece(i): i
            for i in range(size) if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i))
        }
        order = sorted((p for p in ids if len(p) > 1), key=lambda p: (-processor.get_score(ids[p]), ids[p]))
        self.ids, self.ranks, self.merged = ids, {p: rank for rank, p in enumerate(order)}, np.array([ids[p] for p in order])
        # The piece of each character, below 0 where only bytes spell it. Blanks have a mark as their piece.
        self.characters = np.full(0x110000, UNKNOWN, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[SPACE if piece == BLANK else ord(piece)] = i
        pairs = sorted(
            (ids[p[:cut]] * size + ids[p[cut:]], rank)
            for rank, p in enumerate(order) for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids
        )
        self.size = size
        self.pairs, self.pair_ranks = np.array(pairs, np.int64).T.copy()

        bytes_ = {int(processor.id_to_piece(i)[1:-1], 16): i for i in range(size) if processor.is_byte(i)}
        self.bytes = np.array([bytes_[b] for b in range(256)], np.int32)
        spelled = [b""] * size
        for piece, i in ids.items():
            spelled[i] = piece.replace(BLANK, " ").encode()
        for value, i in bytes_.items():
            spelled[i] = bytes([value])
        self.lengths = np.fromiter(map(len, spelled), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.seed, self.least = seed, min(int(dropout * 2**64), ALL_BITS)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which neighbouring pieces merge, ``NEVER`` if they do not."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NEVER)

    def merge_words(self, piece: np.ndarray, starts: np.ndarray, after: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Merge the words that begin at ``starts``; return which characters still begin a piece.

        ``piece`` holds the piece that begins at each character and is kept up to date, ``after`` where
        the next one of its word begins, and ``keys`` a key of each character's document and position.
        Each has an entry more than there are characters, which stands for no piece.
        """
        n = len(piece) - 1
        begins, before = np.ones(n + 1, bool), np.full(n + 1, n)
        before[after[:-1]] = np.arange(n)
        before[starts], begins[n] = n, False
        # Each pair waits at its left piece, by rank and then place.
        turn = lambda at, rank: np.where(rank < NEVER, rank << 32 | at, NEVER)
        agenda = turn(np.arange(n), self.rank(piece[:-1], piece[after[:-1]]))
        agenda = np.append(agenda, NEVER)
        while True:
            best = np.minimum.reduceat(agenda[:-1], starts)
            waiting = best < NEVER
            if not waiting.all():
                # Words without a merge left drop out.
                starts, best = starts[waiting], best[waiting]
            if not len(starts):
                return begins
            left, rank = best & 0xFFFFFFFF, best >> 32
            right = after[left]
            skips = _mix(keys[right] + _parts_key(rank, right - left)) < self.least
            agenda[left[skips]] = NEVER
            left, right, rank = left[~skips], right[~skips], rank[~skips]
            piece[left] = self.merged[rank]
            begins[right], agenda[right] = False, NEVER
            after[left] = following = after[right]
            before[following], before[n] = left, n
            agenda[left] = turn(left, self.rank(piece[left], piece[following]))
            previous = before[left]
            agenda[previous] = turn(previous, self.rank(piece[previous], piece[left]))
            agenda[n] = NEVER

    def merge_long(self, word: str, keys: np.ndarray) -> list[str]:
        """The same for a long word, such as text without blanks, with its agenda in a heap."""
        parts, end, rank_of = list(word), len(word), self.ranks.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pairs = enumerate(zip(parts, parts[1:]))
        agenda = [rank << 32 | at for at, (a, b) in pairs if (rank := rank_of(a + b)) is not None]
        heapify(agenda)
        while agenda:
            best = heappop(agenda)
            left = best & 0xFFFFFFFF
            right = after[left]
            if right >= end or rank_of(parts[left] + parts[right]) != best >> 32:
                continue
            if _mix(int(keys[right]) + (best >> 32) * BY_PIECE + (right - left) * BY_PART & ALL_BITS) < self.least:
                continue
            parts[left] += parts[right]
            parts[right] = ""
            after[left], after[right] = after[right], end
            if after[left] < end:
                before[after[left]] = left
                if (rank := rank_of(parts[left] + parts[after[left]])) is not None:
                    heappush(agenda, rank << 32 | left)
            if left and (rank := rank_of(parts[before[left]] + parts[left])) is not None:
                heappush(agenda, rank << 32 | before[left])
        return parts

    def encode_all(self, texts: list[str], documents: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        # The model expects a blank in front of a text.
        codes = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(t) + 1 if t else 0 for t in texts])
        if not len(codes):
            return np.empty(0, np.int32), sizes
        # No piece holds a blank after another character, so no merge crosses these words.
        blank, ends = codes == SPACE, np.cumsum(sizes)
        first = np.append(blank[1:] & ~blank[:-1], False)
        first = np.concatenate(([True], first[:-1]))
        first[(ends - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(first)
        stops = np.append(starts[1:], len(codes))
        of = np.repeat(np.arange(len(texts)), sizes)
        seeds = np.array([xxh64_intdigest(f"{d}", self.seed) for d in documents], np.uint64)
        place = np.arange(len(codes)) - (ends - sizes)[of]
        keys = place.astype(np.uint64) * np.uint64(BY_PLACE) + seeds[of]

        piece = np.append(self.characters[codes], UNKNOWN)
        after = np.arange(1, len(codes) + 2)
        after[stops - 1] = after[-1] = len(codes)
        long = stops - starts > LONG_WORD
        held = piece[:-1][np.repeat(long, stops - starts)]
        piece[:-1][np.repeat(long, stops - starts)] = UNKNOWN
        begins = self.merge_words(piece, starts, after, np.append(keys, keys[-1:]))[:-1]
        piece = piece[:-1]
        piece[np.repeat(long, stops - starts)] = held
        for start, stop in zip(starts[long], stops[long]):
            word = codes[start:stop].tobytes().decode("utf-32-le").replace(BLANK, "\0").replace(" ", BLANK)
            for at, part in enumerate(self.merge_long(word, keys[start:stop]), start):
                begins[at] = bool(part)
                if len(part) > 1:
                    piece[at] = self.ids[part]

        spelled = begins & (piece < 0)
        counts = begins.astype(np.int64)
        counts[spelled] += (codes[spelled] >= 0x80).astype(np.int64) + (codes[spelled] >= 0x800) + (codes[spelled] >= 0x10000)
        ids = np.repeat(piece, counts)
        letters = codes[spelled].tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self.bytes[np.frombuffer(letters, np.uint8)]
        return ids.astype(np.int32), np.bincount(of, counts, len(texts)).astype(np.int64)

    def encode(self, text: str, document: int = 0) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text], [document])[0]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that ids spell."""
        return self.letters[_ranges(self.starts[ids], self.lengths[ids])][1:].tobytes()


def _model(model_dir: str | None) -> bytes:
    with open(os.path.join(model_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as model:
        return model.read()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def encode_pieces(
    docs: DataFrame, dropout: float = 0.1, seed: int = 1, model_dir: str | None = None, decoded: bool = False
) -> DataFrame:
    """``doc_id`` and piece ``ids`` of ``docs(doc_id, text)``, segmented with merge dropout.

    Without dropout the ids are the model's own, but for blank marks, which are spelled in bytes.
    ``decoded`` adds the ``text`` that the ids spell, from the same pass. Null and empty texts have no
    ids. Long texts are encoded whole. Repeated rows get equal ids, an empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model(model_dir))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model.value, dropout, seed)
        for group in _groups(batches):
            ids, sizes = coder.encode_all([t or "" for t in group.column(1).to_pylist()], group.column(0).to_pylist())
            ends = np.concatenate(([0], np.cumsum(sizes)))
            columns = [group.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))]
            if decoded:
                columns.append(pa.array([coder.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"][:len(columns)])

    schema = "doc_id long, ids array<int>" + ", text string" * decoded
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_dir: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` spell, whatever merges were skipped."""
    model = encoded.sparkSession.sparkContext.broadcast(_model(model_dir))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = PieceCoder(model.value)
        for ids in batches:
            yield pd.Series([None if i is None else coder.decode(i).decode() for i in ids], dtype=object)

    return encoded.withColumn("text", decode("ids"))
