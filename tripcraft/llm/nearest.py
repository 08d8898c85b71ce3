"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and the ring (annulus) that its
distance to that pivot falls in. From the distance ``d`` of a query to the pivot
and a ring's distances [lo, hi], the triangle inequality gives a least distance
to any vector there, and with the ring's greatest norm a highest possible inner
product. A query first searches the most promising ring, then goes through the
others in order of that bound and stops when it falls below the scores found.

Pivots come from a sample and shape only the speed. Rings are split into blocks of
bounded size, so a vector with a third of all rows is shared out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.llm.text import stored

PIVOTS = 16
RINGS = 4
SAMPLE = 2000
BLOCK_ROWS = 8192
QUERY_ROWS = 8192


def quantised(vector: Column) -> Column:
    """floor(256 * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))


def usable(vector: Column) -> Column:
    """Neither null nor empty, without null, NaN or infinite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _choose_pivots(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors far from each other, and ring edges that split each one's sample evenly."""
    chosen, away = [0], _distances(x, x[:1])[:, 0]
    while len(chosen) < min(PIVOTS, len(x)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(x, x[chosen[-1:]])[:, 0])
    d = _distances(x, x[chosen])
    near, shares = d.argmin(1), np.arange(1, RINGS) / RINGS
    return x[chosen], np.stack([np.quantile(d[near == k, k], shares) if (near == k).any() else np.zeros(RINGS - 1)
                                for k in range(len(chosen))])


def _bounds(x: np.ndarray, pivots: np.ndarray, rings: dict[str, np.ndarray]) -> np.ndarray:
    """Highest inner product that each query can have with a vector of each ring."""
    d = _distances(x, pivots)[:, rings["pivot"]]
    gap = np.maximum(0, np.maximum(rings["lo"] - d, d - rings["hi"]) - 1e-6 * (1 + d))
    return ((x * x).sum(1)[:, None] + rings["square"] - gap * gap) / 2 + 1


def top_k(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id",
          vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (double); ties go to
    the smaller id and a row is never its own answer. Vectors that are not
    ``usable``, or not as long as most, take no part. Ids must be unique.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return empty
    rows = rows.where(F.size("vector") == lengths["size"])
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").collect()
    pivots, edges = _choose_pivots(np.array([r.vector for r in sample]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("vector"))
            d = _distances(x, pivots)
            near = d.argmin(1)
            away = d[np.arange(len(x)), near]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near * RINGS + (away[:, None] > edges[near]).sum(1), pa.int32()),
                 pa.array(away), pa.array((x * x).sum(1))], [*batch.schema.names, "ring", "away", "square"])

    index = stored(rows.mapInArrow(place, "vec_id long, vector array<double>, asks boolean, ring int, "
                                          "away double, square double"), "vector-index")
    found = index.groupBy("ring").agg(F.min("away"), F.max("away"), F.max("square"), F.count("*"),
                                      F.count_if("asks")).orderBy("ring").collect()
    numbers = [np.array(x) for x in zip(*found)]
    rings = {"ring": numbers[0], "pivot": numbers[0] // RINGS, "lo": numbers[1], "hi": numbers[2],
             "square": numbers[3], "blocks": -(-numbers[4] // BLOCK_ROWS)}
    if not numbers[5].sum():
        return empty

    def of_ring(values: np.ndarray) -> Column:
        return F.create_map(*[F.lit(int(v)) for pair in zip(rings["ring"], values) for v in pair])[F.col("ring")]

    # Queries are dealt out in the order of their own rings: those near each other search the same blocks.
    shares = np.maximum(1, -(-numbers[5] // QUERY_ROWS))
    first_share = (np.cumsum(numbers[5]) - numbers[5]) // QUERY_ROWS
    stands = F.pmod(F.xxhash64("vec_id", F.lit(1)), of_ring(rings["blocks"])).cast("int")
    candidates = index.select("vec_id", "vector", "ring", stands.alias("block"))
    asked = index.where("asks").select(
        "vec_id", "vector", (F.pmod(F.xxhash64("vec_id", F.lit(2)), of_ring(shares)) + of_ring(first_share))
        .cast("int").alias("share"))

    def visits(least: bool):
        """Blocks that a query searches: of its best ring, or of all others that can beat ``least``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                bound = _bounds(_matrix(batch.column("vector")), pivots, rings)
                order = np.argsort(-bound, axis=1, kind="stable")
                who, ring, block = [], [], []
                low = batch.column("least").to_numpy(zero_copy_only=False)
                for i, own in enumerate(order):
                    for r in own[1:] if least else own[:1]:
                        if bound[i, r] < low[i]:
                            break
                        n = int(rings["blocks"][r])
                        who += [i] * n
                        ring += [int(rings["ring"][r])] * n
                        block += range(n)
                picked = batch.take(pa.array(who, pa.int64()))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(ring, pa.int32()),
                                                  pa.array(block, pa.int32())],
                                                 [*picked.schema.names, "ring", "block"])
        return run

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(own) and len(others):
            x, ids = _matrix(others["vector"]), others["vec_id"].to_numpy()
            order = np.argsort(ids)
            x, ids = x[order], ids[order]
            who, low, q = own["vec_id"].to_numpy(), own["least"].to_numpy(), _matrix(own["vector"])
            for first in range(0, len(q), 512):
                part = slice(first, first + 512)
                score = q[part] @ x.T
                score[ids == who[part, None]] = -np.inf
                if len(ids) > k:
                    cutoff = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k]
                    best = score >= np.maximum(cutoff, low[part])[:, None]
                    best &= (np.cumsum(score > cutoff[:, None], 1)[:, -1:]
                             + np.cumsum(score == cutoff[:, None], 1) <= k) | (score > cutoff[:, None])
                else:
                    best = score >= low[part, None]
                i, j = np.nonzero(best & np.isfinite(score))
                for to, values in zip(out, (who[part][i], ids[j], score[i, j])):
                    to.append(values)
        a, b, c = (np.concatenate(x) if x else np.zeros(0) for x in out)
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()),
                         "score": pa.array(c, pa.float64())})

    key = ["ring", "block", "share"]
    schema = "vec_id long, vector array<double>, share int, least double, ring int, block int"

    def answers(asking: DataFrame, least: bool) -> DataFrame:
        asking = stored(asking.mapInArrow(visits(least), schema), "visits")
        # A block goes only to the shares of queries that search it.
        wanted = stored(asking.select(*key).distinct(), "visited-blocks")
        return asking.groupBy(*key).cogroup(candidates.join(wanted, ["ring", "block"]).groupBy(*key)) \
            .applyInArrow(search, "query_id long, vec_id long, score double")

    first = stored(answers(asked.withColumn("least", F.lit(float("-inf"))), False), "answers")
    scores = F.sort_array(F.collect_list("score"), False)
    reached = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.try_element_at(scores, F.lit(k))).alias("reached"))
    asking = asked.join(reached, "vec_id", "left").select(
        "vec_id", "vector", "share", F.coalesce("reached", F.lit(float("-inf"))).alias("least"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.unionByName(answers(asking, True)).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
