"""Token output: documents as packed rows of ids, ready to be read as matrices.

Each task encodes its documents, cuts overlong ones without loss and packs the
pieces by best fit, longest first. A segment tree over the room left in the bins
finds the tightest fit. Every row holds the ids of one sequence, padded to the
same width, the running lengths of its segments and the position of each id,
which starts again at 0 with every segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.packing import cut
from tripcraft.llm.tokens import encoded_texts

#: Ids that a task gathers before it packs and writes them.
WINDOW_IDS = 4_000_000


class RoomTree:
    """Segment tree over room 0..capacity; a node holds how many bins have room in its range."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def tightest(self, size: int) -> int:
        """The least room of at least ``size`` that a bin has, or -1."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:  # a right child: go on from its parent
                node >>= 1
            if not node:
                return -1
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        return node - self.leaves


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """The items of each bin, in the order in which they were placed."""
    rooms, bins = RoomTree(capacity), []
    at: dict[int, list[int]] = {}
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        room = rooms.tightest(size)
        if room < 0:
            room, to = capacity, len(bins)
            bins.append([])
        else:
            to = at[room].pop()
            rooms.add(room, -1)
        bins[to].append(item)
        if room > size:
            at.setdefault(room - size, []).append(to)
            rooms.add(room - size, 1)
    return bins


def _rows(ids: pa.Array, flat: np.ndarray, at: np.ndarray, capacity: int, pad: int) -> Iterator[pa.RecordBatch]:
    owner, start, length = cut(np.diff(at), capacity)
    first = at[owner] + start
    bins = best_fit_decreasing(length, capacity)
    for block in range(0, len(bins), 1024):
        out: dict[str, list] = {k: [] for k in ("n_ids", "ids", "positions", "segment_ends", "doc_ids", "starts")}
        for own in bins[block:block + 1024]:
            row, place = np.full(capacity, pad, "<u4"), np.zeros(capacity, "<u4")
            ends = np.cumsum(length[own])
            for item, stop in zip(own, ends.tolist()):
                n = int(length[item])
                row[stop - n:stop] = flat[first[item]:first[item] + n]
                place[stop - n:stop] = np.arange(n)
            for key, value in zip(out, (int(ends[-1]), row.tobytes(), place.tobytes(), ends.astype(np.int32),
                                        owner[own], start[own])):
                out[key].append(value)
        sizes = np.cumsum([0, *map(len, out["doc_ids"])]).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(sizes), values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["n_ids"], pa.int32()), pa.array(out["ids"], pa.binary()),
             pa.array(out["positions"], pa.binary()), lists(pa.array(np.concatenate(out["segment_ends"]))),
             lists(ids.take(pa.array(np.concatenate(out["doc_ids"])))), lists(pa.array(np.concatenate(out["starts"])))],
            list(out))


def token_matrix(docs: DataFrame, tokenizer: str, end: int = 1, capacity: int = 4096, pad: int = 0,
                 text: str = "text") -> DataFrame:
    """One row per packed sequence of ``capacity`` ids.

    ``ids`` and ``positions`` are little-endian unsigned 32-bit numbers, padded with
    ``pad`` and 0 after the first ``n_ids``. ``segment_ends`` has the running lengths
    of the segments, ``doc_ids`` the document of each and ``starts`` where in that
    document's ids it begins. Null texts count as empty and take the one id ``end``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows, flat, at in encoded_texts(batches, tokenizer, end):
            held.append((rows.column("doc_id"), flat, np.diff(at)))
            size += len(flat)
            if size >= WINDOW_IDS:
                yield from pack(held)
                held, size = [], 0
        if held:
            yield from pack(held)

    def pack(held: list) -> Iterator[pa.RecordBatch]:
        ids, flat, sizes = zip(*held)
        at = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        yield from _rows(pa.concat_arrays(ids), np.concatenate(flat), at, capacity, pad)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(
        run, "n_ids int, ids binary, positions binary, segment_ends array<int>, "
             f"doc_ids array<{kind}>, starts array<long>")


def read_matrix(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Ids and positions of collected rows as two matrices."""
    return tuple(np.stack([np.frombuffer(r[k], "<u4") for r in rows]) for k in ("ids", "positions"))
