"""Vectorised text helpers that run inside Spark tasks.

Texts arrive as Arrow columns. The helpers view a batch as one array of UTF-8
bytes with document offsets, so that words, lines and shingles of thousands of
documents are hashed together instead of one string at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.session import scratch_path

CHUNK_BYTES = 2 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a stable split into folds."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts))


def fold(doc_id: int, parts: int) -> int:
    """``id_remainder`` for one value."""
    return zlib.crc32(str(doc_id).encode()) % parts


def text_chunks(batches: Iterable[pa.RecordBatch], text: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of whole rows with about ``limit`` bytes of text, their bytes and row offsets.

    Null texts count as empty. A single longer text makes a slice of its own.
    """
    for batch in batches:
        column = batch.column(text)
        if column.null_count:
            column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
        size = np.int64 if pa.types.is_large_string(column.type) else np.int32
        at = np.frombuffer(column.buffers()[1], size)[column.offset:column.offset + len(column) + 1] \
            .astype(np.int64) if len(column) else np.zeros(1, np.int64)
        raw = column.buffers()[2] if len(column) else None
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield (batch.slice(first, last - first), data[at[first]:at[last]],
                   at[first:last + 1] - at[first])
            first = last


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal spans hash alike wherever they stand."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power(_BASE, len(data)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts]
                 + (ends - starts).astype(np.uint64))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of the ``width`` bytes from each position on."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power(_BASE, len(data)), out=total[1:])
    total = total[width:] - total[:len(total) - width]
    return mixed(total * _power(_INVERSE, len(total)))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, a run of bytes other than ASCII white space."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] |= inside[cuts]
    starts = np.flatnonzero(first)
    last = ~inside
    last[cuts] = True
    stops = np.flatnonzero(last)
    ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each run of ``width`` words within one row, in order.

    A row with fewer words gives none.
    """
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = rows[:n] == rows[width - 1:]
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = h * np.uint64(_BASE) + words[k:k + n]
    return mixed(h[whole]), rows[:n][whole]


def pack_columns(*columns: np.ndarray) -> bytes:
    """Equally long columns as one compressed value; like bytes stand together, so they compress well."""
    body = b"".join(x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in map(np.ascontiguousarray, columns))
    return zstandard.compress(len(columns[0]).to_bytes(8, "little") + body, 1)


def unpack_columns(packed: Iterable[bytes], *kinds: type) -> list[np.ndarray]:
    """The columns of all the values, one after the other."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for value in packed:
        raw = np.frombuffer(zstandard.decompress(value), np.uint8)
        n, at = int(raw[:8].view(np.int64)[0]), 8
        for to, kind in zip(parts, kinds):
            width = np.dtype(kind).itemsize
            to.append(np.ascontiguousarray(raw[at:at + n * width].reshape(width, n).T).view(kind).reshape(-1))
            at += n * width
    return [np.concatenate(x) for x in parts]
