"""Best-fit packing of documents into training sequences, in a hierarchy.

Documents are encoded and cut into pieces, whose lengths are spread over groups by a
hash, so that each has long and short ones whatever the order of the input. Each group
is packed by best fit, longest first. Bins that end up nearly full are done. The others travel as items, an id and a fill
each, to groups that pack them again by best fit; this repeats until one group
can hold what is left or nothing more fits. Only lengths move between tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.text import stored
from tripcraft.llm.tokens import encoded_texts

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"
#: Pieces that are packed together at first.
FIRST_GROUP = 10_000


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the fill of each bin; longest items first.

    An item goes where it leaves the least room. ``open_rooms`` has a bit for each
    room that some bin has, so the search is a shift and the lowest set bit.
    """
    bins, offsets, fill = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        above = open_rooms >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            to = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, to = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = to, fill[to]
        fill[to] += size
        if room > size:
            by_room[room - size].append(to)
            open_rooms |= 1 << (room - size)
    return bins, offsets, np.array(fill, np.int64)


def cut(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and length of the pieces of texts; only those over ``capacity`` are cut."""
    counts = np.maximum(1, -(-sizes // capacity))
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * capacity
    return owner, start, np.minimum(capacity, sizes[owner] - start)


def encoded_pieces(docs: DataFrame, tokenizer: str, end: int, capacity: int, text: str = "text") -> DataFrame:
    """Place, length and checksum of each document's pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, flat, at in encoded_texts(batches, tokenizer, end):
            owner, start, length = cut(np.diff(at), capacity)
            raw, first = memoryview(flat.astype("<u4").tobytes()), at[owner] + start
            crc = np.fromiter((zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first, first + length)),
                              np.int64, len(first))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(owner)), pa.array(start // capacity, pa.int32()),
                 pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, {PIECE_SCHEMA}")


def pack_groups(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the pieces in groups that a hash forms: ``pieces`` with ``sequence_id`` and ``offset``."""
    groups = max(1, -(-pieces.count() // FIRST_GROUP))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        bins, offset, _ = best_fit(table["length"].to_numpy(), capacity)
        return table.drop_columns(["packer"]).append_column(
            "sequence_id", pa.array(bins + (key[0].as_py() << 33))).append_column("offset", pa.array(offset))

    return pieces.withColumn("packer", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("long")) \
        .groupBy("packer").applyInArrow(
            pack, f"doc_id {dict(pieces.dtypes)['doc_id']}, {PIECE_SCHEMA}, sequence_id long, offset long")


def merge_underfull(pieces: DataFrame, capacity: int, nearly_full: int, group_size: int) -> tuple[DataFrame, int, int]:
    """One round over all bins with more room than ``nearly_full``: new pieces, groups, bins saved."""
    bins = pieces.groupBy("sequence_id").agg(F.sum("length").alias("fill")) \
        .where(F.col("fill") < capacity - nearly_full)
    left = bins.count()
    groups = max(1, -(-left // group_size))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("sequence_id")
        old = table["sequence_id"].to_numpy()
        to, shift, _ = best_fit(table["fill"].to_numpy(), capacity)
        first = np.zeros(to.max() + 1, np.int64)
        first[to[::-1]] = old[::-1]
        return pa.table({"sequence_id": old, "target": first[to], "shift": shift})

    moves = bins.withColumn("packer", F.pmod(F.xxhash64("sequence_id", F.lit(left)), F.lit(groups))) \
        .groupBy("packer").applyInArrow(pack, "sequence_id long, target long, shift long")
    moves = stored(moves.where("sequence_id != target or shift != 0"), "bin-moves")
    moved = pieces.join(moves, "sequence_id", "left").select(
        *[c for c in pieces.columns if c not in ("sequence_id", "offset")],
        F.coalesce("target", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
    return moved, groups, moves.count()


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 1, capacity: int = 4096,
                   nearly_full: int = 8, group_size: int = 200_000, text: str = "text") -> DataFrame:
    """Place every document, encoded and followed by ``end``, in sequences of ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece``, ``start`` in the document, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Null texts count as empty and take
    one id. Texts over ``capacity`` are cut into full pieces and a last one. Repeated
    ids keep their rows; an empty table gives none.
    """
    pieces = stored(encoded_pieces(docs, tokenizer, end, capacity, text), "lengths")
    pieces = stored(pack_groups(pieces, capacity), "pieces")
    while True:
        pieces, groups, moved = merge_underfull(pieces, capacity, nearly_full, group_size)
        if groups == 1 or moved == 0:
            return pieces
        pieces = stored(pieces, "pieces")
