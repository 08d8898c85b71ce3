"""Exact k-means whose clusters keep their vectors in heaps ordered by how long they are safe.

After a vector has been compared with every centroid, the gap between the
distances to its own and to the second nearest centroid says how far centroids may
move before another one can be nearer. Each cluster adds up how far its own and
the other centroids have moved: its drift. A vector enters the heap of its cluster
with the key gap + drift so far; as long as that key exceeds the drift, the vector
stays where it is. So each step pops only the vectors whose key has expired,
compares those with all centroids and pushes them back.

Vectors are kept in blocks, each with a heap per cluster. A step sends the
centroids to all blocks and gets back only the sums of the vectors that moved.
All components are whole numbers, so sums, means and distances are exact and do
not depend on how the rows are spread.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.text import pack_columns, stored, unpack_columns

# Components beyond this would let a squared distance exceed 64 bits.
LARGEST = 1 << 27
# Bounds are compared with this relative margin, far above the error of square roots of whole numbers.
MARGIN = 1e-9

Heaps = list[list[tuple[float, int]]]


def stepped(vector: Column, steps: int = 1024) -> Column:
    """floor(steps * x) of each component as whole numbers.

    Null for a vector that is null, holds a null, a NaN or an infinite component, or
    one whose steps do not lie within 2 ** 27 of 0.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * steps) < LARGEST))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector (rows) to every centroid (columns)."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for k, centre in enumerate(centroids):
        away = vectors - centre
        out[:, k] = np.einsum("ij,ij->i", away, away)
    return out


def drifts(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each cluster, how much the gap of its vectors may have shrunk: its own and the farthest other move."""
    moved = np.sqrt(((after - before).astype(float) ** 2).sum(1))
    others = np.array([np.delete(moved, k).max(initial=0) for k in range(len(moved))])
    return (moved + others) * (1 + MARGIN)


def rescan(vectors: np.ndarray, heaps: Heaps, owner: np.ndarray, centroids: np.ndarray,
           drift: np.ndarray) -> np.ndarray:
    """Pop the vectors whose gap has expired, assign them exactly and push them back; returns their rows."""
    popped = []
    for heap, limit in zip(heaps, drift):
        while heap and heap[0][0] <= limit * (1 + MARGIN) + MARGIN:
            popped.append(heapq.heappop(heap)[1])
    rows = np.array(popped, np.int64)
    if len(rows):
        away = squared_distances(vectors[rows], centroids)
        owner[rows] = near = away.argmin(1)
        if len(centroids) > 1:
            two = np.sqrt(np.partition(away, 1, axis=1)[:, :2].astype(float))
            keys = (two[:, 1] - two[:, 0] - MARGIN * two[:, 1]) + drift[near]
        else:
            keys = np.full(len(rows), np.inf)
        for key, row, k in zip(keys.tolist(), popped, near.tolist()):
            heapq.heappush(heaps[k], (key, row))
    return rows


def _pack_heaps(heaps: Heaps) -> bytes:
    """All heaps in one value, each in its own order."""
    entries = [entry for heap in heaps for entry in heap]
    keys, rows = zip(*entries) if entries else ((), ())
    return pack_columns(np.array(keys, float), np.array(rows, np.int32),
                        np.repeat(np.arange(len(heaps), dtype=np.int32), [len(h) for h in heaps]))


def _unpack_heaps(packed: bytes, clusters: int) -> Heaps:
    keys, rows, owner = unpack_columns([packed], float, np.int32, np.int32)
    ends = np.searchsorted(owner, np.arange(clusters + 1))
    entries = list(zip(keys.tolist(), rows.tolist()))
    return [entries[a:b] for a, b in zip(ends, ends[1:])]


BLOCK_SCHEMA = "ids binary, has_id binary, vectors binary, heaps binary, moved array<long>"


def _blocks(rows: DataFrame, clusters: int) -> DataFrame:
    """Vectors in blocks, one for each Arrow batch, all of them due to be compared."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, x = batch.column("id"), batch.column("vector").flatten().to_numpy().astype(np.int32)
            heaps: Heaps = [[(-np.inf, i) for i in range(len(batch))], *[[] for _ in range(clusters - 1)]]
            packed = (pack_columns(ids.fill_null(0).to_numpy()),
                      pack_columns(ids.is_valid().to_numpy(zero_copy_only=False)), pack_columns(x), _pack_heaps(heaps))
            yield pa.RecordBatch.from_arrays(
                [*[pa.array([value], pa.binary()) for value in packed], pa.array([[]], pa.list_(pa.int64()))],
                ["ids", "has_id", "vectors", "heaps", "moved"])

    return rows.mapInArrow(gather, BLOCK_SCHEMA)


def _first_owner(heaps: Heaps, n: int) -> np.ndarray:
    owner = np.zeros(n, np.int64)
    for k, heap in enumerate(heaps):
        owner[[row for _, row in heap]] = k
    return owner


def _step(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray, first: bool) -> DataFrame:
    """The blocks after one assignment; ``moved`` has the change of each cluster's count and sums."""
    clusters, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heaps_after, moved = [], []
            for packed, vectors in zip(batch.column("heaps"), batch.column("vectors")):
                x = unpack_columns([vectors.as_py()], np.int32)[0].reshape(-1, size).astype(np.int64)
                heaps = _unpack_heaps(packed.as_py(), clusters)
                owner = _first_owner(heaps, len(x))
                before = owner.copy()
                rows = rescan(x, heaps, owner, centroids, drift)
                if not first:
                    rows = rows[before[rows] != owner[rows]]
                change = np.zeros((clusters, size + 1), np.int64)
                counted = np.column_stack([np.ones(len(rows), np.int64), x[rows]])
                np.add.at(change, owner[rows], counted)
                if not first:
                    np.subtract.at(change, before[rows], counted)
                heaps_after.append(_pack_heaps(heaps))
                moved.append(change.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(heaps_after, pa.binary()), pa.array(moved, pa.list_(pa.int64()))],
                batch.schema.names)

    return blocks.mapInArrow(run, BLOCK_SCHEMA)


def cluster(vectors: DataFrame, first: Column, clusters: int = 8, rounds: int = 10, vec_id: str = "vec_id",
            vector: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """Assign whole-number vectors to ``clusters`` centroids after ``rounds`` updates.

    The vectors with the smallest values of ``first`` start as centroids, in that
    order; equal ones are ordered by their components and nulls come last. A round
    assigns every vector to its nearest centroid (ties: the smaller number), then
    moves each centroid that has vectors to the rounded-down mean of each component.

    Returns ``vec_id``, ``cluster`` and ``distance`` (squared) of every row, and the
    final centroids. Null vectors take no part; all others need the same length.
    Rows without id are clustered too, repeated rows each count. Without any
    vector the result is empty.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(vector).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), first.alias("first"))
    starts = rows.orderBy(F.asc_nulls_last("first"), "vector").limit(clusters).select("vector").collect()
    if not starts or not starts[0].vector:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, 0), np.int64)
    centroids = np.array([r.vector for r in starts], np.int64)
    size = centroids.shape[1]
    blocks = _blocks(rows.select("id", "vector"), len(centroids))
    drift, totals = np.zeros(len(centroids)), np.zeros((len(centroids), size + 1), object)
    for step in range(rounds + 1):
        blocks = stored(_step(blocks, centroids, drift, step == 0), "vector-blocks")
        if step == rounds:
            break
        changes = blocks.select(F.posexplode("moved").alias("at", "by")).groupBy("at").agg(F.sum("by").alias("by"))
        for r in changes.collect():  # one row for each component of each centroid
            totals[divmod(r["at"], size + 1)] += r["by"]
        after = np.array([own[1:] // own[0] if own[0] else old for own, old in zip(totals, centroids)], np.int64)
        drift = drift + drifts(centroids, after)
        centroids = after

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, known, packed, heaps, _ in zip(*batch.columns):
                x = unpack_columns([packed.as_py()], np.int32)[0].reshape(-1, size).astype(np.int64)
                owner = _first_owner(_unpack_heaps(heaps.as_py(), len(centroids)), len(x))
                away = x - centroids[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unpack_columns([ids.as_py()], np.int64)[0],
                              mask=~unpack_columns([known.as_py()], np.bool_)[0]),
                     pa.array(owner, pa.int32()), pa.array(np.einsum("ij,ij->i", away, away))],
                    ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centroids
