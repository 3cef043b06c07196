"""Packing documents into fixed-size training sequences by multiway differencing."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from prepkit.llm.tokens import id_encoder, read_ranks

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
END_OF_DOCUMENT = (0).to_bytes(4, "little")
SMALLEST_CUT = 96


def difference(sizes: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Karmarkar-Karp: deal ``sizes`` to ``k`` windows of nearly equal sums.

    Each item starts as a partition with one filled window. The two partitions with the
    largest spread merge again and again, the fullest windows of one meeting the emptiest of
    the other. Returns each item's window and the largest sum.
    """
    joined = np.arange(len(sizes))
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, a, a_root = heapq.heappop(heap)
        _, _, b, b_root = heapq.heappop(heap)
        # Sums are in descending order; windows not listed are empty.
        over = max(0, len(a) + len(b) - k)
        own, other = len(a) - over, len(b) - over
        joined[b_root[other:][::-1]] = a_root[own:]
        sums = np.concatenate((a[:own], b[:other], a[own:] + b[other:][::-1]))
        roots = np.concatenate((a_root[:own], b_root[:other], a_root[own:]))
        order = np.argsort(-sums, kind="stable")
        sums, roots = sums[order], roots[order]
        spread = int(sums[0]) - (int(sums[-1]) if len(sums) == k else 0)
        heapq.heappush(heap, (-spread, made, sums, roots))
        made += 1
    while not np.array_equal(joined, joined[joined]):
        joined = joined[joined]
    _, _, sums, roots = heap[0]
    window = np.empty(len(sizes), dtype=np.int64)
    window[roots] = np.arange(len(roots))
    return window[joined], int(sums[0])


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Each item's window, with as few windows as differencing can fill within ``capacity``."""
    k = -(-int(sizes.sum()) // capacity)
    while True:
        window, largest = difference(sizes, k)
        if largest <= capacity:
            return window
        k += 1


def cut_tail(length: int) -> list[int]:
    """Cut a document's rest into pieces of falling size: two thirds of what is left each
    time. Small pieces let the windows even out."""
    cuts = []
    while length > SMALLEST_CUT:
        cuts.append(2 * length // 3)
        length -= cuts[-1]
    return [*cuts, length] if length else cuts


class _Packer:
    def __init__(self, capacity: int, windows: int):
        self.capacity, self.room = capacity, capacity * windows
        # Each task numbers its own sequences, as monotonically_increasing_id() does.
        self.sequence = TaskContext.get().partitionId() << 33
        self.out, self.waiting, self.held = [], [], 0

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.capacity
        piece = lambda start, length: (
            doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total
        )
        for start in range(0, whole, self.capacity):
            self.out.append((*piece(start, self.capacity), self.sequence, 0))
            self.sequence += 1
        for length in cut_tail(total - whole):
            self.waiting.append(piece(whole, length))
            whole += length
            self.held += length
        if self.held >= self.room:
            self.pack()

    def pack(self) -> None:
        if not self.waiting:
            return
        window = fill_windows(np.array([p[2] for p in self.waiting]), self.capacity)
        filled = [0] * (int(window.max()) + 1)
        for piece, w in zip(self.waiting, window.tolist()):
            self.out.append((*piece, self.sequence + w, filled[w]))
            filled[w] += piece[2]
        self.sequence += len(filled)
        self.waiting, self.held = [], 0

    def take(self) -> pd.DataFrame:
        rows, self.out = self.out, []
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
        return frame.astype({"doc_id": "Int64"})


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024, windows: int = 64
) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` token ids.

    A document is its token ids and an end id 0. It is cut at multiples of the capacity; full
    pieces are sequences of their own. The rests are cut smaller and dealt to windows by
    multiway differencing, for about ``windows`` sequences at a time; the number of windows
    rises until none exceeds the capacity. Each task streams its documents and holds only the
    pieces of one such batch, so nothing is shuffled.

    One row per piece: its document, the document's ids before it, its length, the CRC-32 of
    its ids (unsigned little-endian 32-bit), the document's number of ids, its sequence and its
    place there. A null text is an empty one, which gives one piece holding the end id. Rows
    that repeat a document are packed again. An empty table gives no rows.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = id_encoder(ranks.value), _Packer(capacity, windows)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                packer.add(doc_id, encode(text or "") + END_OF_DOCUMENT)
            yield packer.take()
        packer.pack()
        yield packer.take()

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)
