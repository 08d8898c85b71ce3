"""Near duplicates: all documents whose sets of word n-grams have a high Jaccard similarity.

The documents by n-grams incidence matrix is multiplied with its transpose in
blocks of n-grams. A document enters only the part of its set that any partner
must share something of; its size gives the length of that part. With the most
frequent n-grams placed last, a passage that many documents quote stays out of it.
The counts of all blocks are added up. With what the smaller remainder of the two
sets could add at most, pairs that stay under the overlap which their sizes ask for
are dropped, and the rest is compared exactly.

N-grams are 64-bit hashes. Documents with equal sets are linked through their hash
alone and take part once for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.components import connected_components
from tripcraft.llm.text import (
    LOWER,
    mixed,
    pack_columns,
    shingle_hashes,
    span_hashes,
    stored,
    text_chunks,
    unpack_columns,
    word_spans,
)

#: Columns of the matrix for which all pairs are counted; in longer ones, documents are first linked along
#: a chain and with the set nearest to all, and compared in full only where this leaves them apart.
LONG_COLUMN = 16
#: At most so many frequent n-grams are told to the tasks. They shape the speed, not the result.
MOST_FREQUENT = 500_000
BLOCK_ENTRIES = 1_000_000
#: N-grams with hashes below this always take part, so that their number is known for each document.
COMMON_PART = np.uint64(2**61)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int, frequent: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set as sorted keys, and where it begins; ``frequent`` n-grams come last.

    Texts with fewer words than ``width`` have all their words as one n-gram.
    """
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    keys, owner = shingle_hashes(words, rows, width)
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.searchsorted(rows, np.arange(len(counts)), "left")
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mixed(whole + words[first[short] + k])
        keys, owner = np.concatenate([keys, whole]), np.concatenate([owner, short])
    keys >>= np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
        keys |= (frequent[at] == keys).astype(np.uint64) << np.uint64(63)
    order = np.argsort(keys)
    kind = np.int16 if len(counts) < 2**15 else np.int64  # short numbers are sorted faster
    order = order[np.argsort(owner[order].astype(kind), kind="stable")]
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[fresh], owner[fresh]
    return keys, np.searchsorted(owner, np.arange(len(counts) + 1), "left")


def _digests(keys: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums that only equal sets share."""
    out = []
    for salt in (0, 0x5851F42D4C957F2D):
        total = np.zeros(len(keys) + 1, np.uint64)
        np.cumsum(mixed(keys ^ np.uint64(salt)), out=total[1:])
        out.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
    return out


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Overlap that a document needs with any partner at all."""
    return -(-sizes * percent // 100)


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _measured(docs: DataFrame, width: int) -> DataFrame:
    """Size and digests of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            keys, at = shingle_sets(data, offsets, width, np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(at)), *map(pa.array, _digests(keys, at))],
                ["doc_id", "n", "one", "two"])

    return docs.mapInArrow(run, "doc_id long, n long, one long, two long")


def _in_blocks(keys: np.ndarray, rest: list[np.ndarray], blocks: int) -> pa.RecordBatch:
    """Packed entries of each block, which holds one range of ``keys``."""
    order = np.argsort(keys)
    cuts = np.searchsorted(keys[order], np.array([(k << 64) // blocks for k in range(1, blocks)], np.uint64))
    found = [(k, pack_columns(keys[own], *(x[own] for x in rest)))
             for k, own in enumerate(np.split(order, cuts)) if len(own)]
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()),
                                       pa.array([v for _, v in found], pa.binary())], ["block", "entries"])


def _frequent(docs: DataFrame, width: int, percent: int, blocks: int) -> np.ndarray:
    """N-grams that would make long columns, the most frequent ones if they are too many to send around."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, data, offsets in text_chunks(batches):
            keys, at = shingle_sets(data, offsets, width, np.zeros(0, np.uint64))
            sizes = np.diff(at)
            below = np.concatenate([[0], np.cumsum(keys < COMMON_PART)])
            part = np.maximum(below[at[1:]] - below[at[:-1]], np.where(sizes > 0, sizes - _needed(sizes, percent) + 1, 0))
            part = keys[np.arange(part.sum()) + np.repeat(at[:-1] - np.cumsum(part) + part, part)]
            # Outside the part that takes part now, those that several texts here have may come in later.
            grams, counts = np.unique(keys, return_counts=True)
            held += [part, np.repeat(grams[counts > 2], counts[counts > 2])]
            size += len(part)
            if size > BLOCK_ENTRIES:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return _in_blocks(keys << np.uint64(1), [counts.astype(np.int32)], blocks)

    def count(table: pa.Table) -> pa.Table:
        keys, counts = unpack_columns((x.as_py() for x in table["entries"]), np.uint64, np.int32)
        order = np.argsort(keys)
        at = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        total = np.add.reduceat(counts[order].astype(np.int64), at)
        often = total > LONG_COLUMN
        return pa.table({"gram": (keys[order[at[often]]] >> np.uint64(1)).view(np.int64), "n": total[often]})

    found = docs.mapInArrow(run, "block int, entries binary").groupBy("block").applyInArrow(count, "gram long, n long")
    grams = found.orderBy(F.desc("n"), "gram").limit(MOST_FREQUENT).select("gram").toPandas()["gram"]
    return np.sort(grams.to_numpy(np.int64).view(np.uint64))


def _incidence(docs: DataFrame, width: int, percent: int, frequent: np.ndarray, blocks: int) -> DataFrame:
    """The needed part of the incidence matrix: one row per task and block of n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        held, size = [], 0
        for rows, data, offsets in text_chunks(batches):
            keys, at = shingle_sets(data, offsets, width, frequent)
            sizes = np.diff(at)
            new = np.zeros(len(sizes), bool)
            for i, digest in enumerate(zip(*(x.tolist() for x in _digests(keys, at)))):
                if sizes[i] and digest not in seen:
                    seen.add(digest)
                    new[i] = True
            below = np.concatenate([[0], np.cumsum(keys < COMMON_PART)])
            below = below[at[1:]] - below[at[:-1]]
            often = np.concatenate([[0], np.cumsum(keys >> np.uint64(63), dtype=np.int64)])
            often = often[at[1:]] - often[at[:-1]]
            part = np.where(new, np.maximum(below, sizes - _needed(sizes, percent) + 1), 0)
            place = np.arange(part.sum()) + np.repeat(at[:-1] - np.cumsum(part) + part, part)
            keys = keys[place]
            held.append((keys << np.uint64(1) | keys >> np.uint64(63),
                         np.repeat(rows.column("doc_id").to_numpy(), part), np.repeat(sizes, part).astype(np.int32),
                         np.repeat(sizes - below, part).astype(np.int32), np.repeat(often, part).astype(np.int32)))
            size += len(keys)
            if size > BLOCK_ENTRIES:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def packed(held: list) -> pa.RecordBatch:
        keys, *rest = (np.concatenate(x) for x in zip(*held))
        return _in_blocks(keys, rest, blocks)

    return docs.mapInArrow(run, "block int, entries binary")


def _overlaps(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of documents in a block with how many n-grams they share there.

    ``shared`` is 0 for pairs that must be compared whatever their count, and -1 for
    the entries of long columns: ``a`` is then the n-gram, odd if it is frequent, ``b`` a
    document and ``rest`` how many frequent n-grams it has.
    """
    keys, ids, sizes, rest, often = unpack_columns(
        (x.as_py() for x in table["entries"]), np.uint64, np.int64, *(np.int32,) * 3)
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    order = order[same[:-1] | same[1:]]
    order = order[np.lexsort((ids[order], sizes[order], keys[order]))]
    keys, ids, sizes, rest = keys[order], ids[order], sizes[order].astype(np.int64), rest[order].astype(np.int64)
    often = often[order].astype(np.int64)
    _, column, length = np.unique(keys, return_inverse=True, return_counts=True)
    long = length[column] > LONG_COLUMN if len(keys) else np.zeros(0, bool)
    left, right = [], []
    for gap in range(1, LONG_COLUMN):
        i = np.arange(max(0, len(keys) - gap))
        fits = (column[i] == column[i + gap]) & (100 * sizes[i] >= percent * sizes[i + gap])
        i = i[fits & (~long[i] | (gap < 3))]
        left.append(i)
        right.append(i + gap)
    # The documents of a long column are mostly variants of one text. The set with the most frequent
    # n-grams, and of these the smallest, has changed least and is the likeliest to be similar to the others.
    rows = np.flatnonzero(long)
    ranked = rows[np.lexsort((sizes[rows], -often[rows], column[rows]))]
    nearest = ranked[np.searchsorted(column[ranked], column[rows], "left")]
    low, high = np.minimum(rows, nearest), np.maximum(rows, nearest)
    fits = (low != high) & (100 * sizes[low] >= percent * sizes[high])
    left.append(low[fits])
    right.append(high[fits])
    i, j = np.concatenate(left), np.concatenate(right)
    # Pairs that also share a less frequent n-gram are counted in its column.
    hopeless = long[i] & (keys[i] & np.uint64(1) > 0) & (
        (100 + percent) * np.minimum(often[i], often[j]) < percent * (sizes[i] + sizes[j]))
    i, j = i[~hopeless], j[~hopeless]
    swap = ids[i] > ids[j]
    i, j = np.where(swap, j, i), np.where(swap, i, j)
    order = np.lexsort((ids[j], ids[i]))
    i, j = i[order], j[order]
    first = np.ones(len(i), bool)
    first[1:] = (ids[i][1:] != ids[i][:-1]) | (ids[j][1:] != ids[j][:-1])
    at = np.flatnonzero(first)
    shared = np.diff(np.append(at, len(i)))
    chained = np.add.reduceat(long[i].astype(np.int64), at) > 0 if len(at) else np.zeros(0, bool)
    shared = np.where(chained, 0, shared)
    i, j = i[first], j[first]
    return pa.table({"a": np.concatenate([ids[i], keys[long].view(np.int64)]),
                     "b": np.concatenate([ids[j], ids[long]]),
                     "shared": np.concatenate([shared, np.full(long.sum(), -1)]),
                     "sizes": np.concatenate([sizes[i] + sizes[j], sizes[long]]),
                     "rest": np.concatenate([np.minimum(rest[i], rest[j]), often[long]])})


def _whole_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``grams``, the packed set, of the documents in ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            keys, at = shingle_sets(data, offsets, width, np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([keys[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                ["doc_id", "grams"])

    return stored(docs.join(ids.distinct(), "doc_id").mapInArrow(run, "doc_id long, grams binary"), "sets")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda key, name: sets.select(F.col("doc_id").alias(key), F.col("grams").alias(name))
    return stored(pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")
                  .mapInArrow(compare, "a long, b long"), "links")


def _grouped(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``group_<key>``, the group of the node in column ``key`` or else the node itself."""
    own = groups.select(F.col("node").alias(key), F.col("component").alias("own"))
    return rows.join(own, key, "left").withColumn(f"group_{key}", F.coalesce("own", key)).drop("own")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after further links, which are few next to the groups' members."""
    between = _grouped(_grouped(links, groups, "a"), groups, "b").select(
        F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    top = stored(connected_components(between), "components")
    lower = top.select(F.col("node").alias("component"), F.col("component").alias("low"))
    return stored(groups.join(lower, "component", "left").select("node", F.coalesce("low", "component").alias("component"))
                  .unionAll(top.join(groups, "node", "left_anti").select("node", "component")), "components")


def _joined(groups: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Groups after comparing those of the ``pairs`` that lie between two of them."""
    between = _grouped(_grouped(pairs, groups, "a"), groups, "b").where("group_a != group_b").select("a", "b")
    more = _linked(between, sets, percent)
    return groups if more.isEmpty() else _merged(groups, more)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` of their union. ``component_id`` is the smallest id that links lead to.
    Null texts and texts without words have no shingles and are linked with nothing.
    ``doc_id`` must be an integer without repeats; other columns are not read. Rows
    without id keep their ``n_shingles``, are linked with nothing and have no ``component_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    measured = stored(_measured(docs, width), "set-sizes")
    docs, sets = docs.where("doc_id is not null"), measured.where("doc_id is not null")
    entries = sets.agg(F.sum(F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)).first()[0] or 0
    blocks = max(1, -(-int(entries) // BLOCK_ENTRIES))
    frequent = _frequent(docs, width, percent, blocks)

    counted = stored(_incidence(docs, width, percent, frequent, blocks).groupBy("block").applyInArrow(
        lambda t: _overlaps(t, percent), "a long, b long, shared long, sizes long, rest long"), "overlaps")
    pairs = counted.where("shared >= 0").groupBy("a", "b", "sizes", "rest").agg(
        F.sum("shared").alias("shared"), F.min("shared").alias("least")) \
        .where((F.col("least") == 0) | ((F.col("shared") + F.col("rest")) * (100 + percent) >= percent * F.col("sizes")))
    pairs = stored(pairs.select("a", "b"), "pairs")
    long = counted.where("shared = -1").select(F.col("a").alias("gram"), F.col("b").alias("node"), "sizes", "rest")
    whole = _whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionAll(
        long.select(F.col("node").alias("doc_id"))), width)
    # One partner for each document first: most groups hang together through these, and pairs
    # within a group need no comparison.
    links = _linked(pairs.groupBy("b").agg(F.min("a").alias("a")), whole, percent)
    equal = sets.where("n > 0").groupBy("one", "two").agg(F.min("doc_id").alias("twin"))
    twins = sets.join(equal, ["one", "two"]).where("doc_id != twin").select(
        F.col("doc_id").alias("a"), F.col("twin").alias("b"))
    found = stored(connected_components(links.unionAll(twins)), "components")

    # Then the other pairs found so far, as far as they lie between groups. Few long columns are left
    # with more than one group after that.
    found = _joined(found, pairs, whole, percent)

    # Last, all pairs between groups in these columns: a sixteenth of them, which joins nearly all groups
    # that belong together, and after that whatever is still apart.
    for share in (16, 1):
        entries = _grouped(long, found, "node")
        apart = entries.groupBy("gram").agg(F.min("group_node").alias("low"), F.max("group_node").alias("high")) \
            .where("low != high").select("gram")
        entries = stored(entries.join(apart, "gram"), "long-columns")
        # Documents that enter with a frequent n-gram have all their other ones in the matrix. Pairs that
        # share one of those were counted above; the others can share no more than their frequent ones.
        x, y = entries.alias("x"), entries.alias("y")
        reach = (F.col("x.gram") % 2 == 0) | (F.least("x.rest", "y.rest") * (100 + percent)
                                              >= percent * (F.col("x.sizes") + F.col("y.sizes")))
        drawn = F.pmod(F.xxhash64("x.node", "y.node"), F.lit(share)) == 0
        across = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group_node") < F.col("y.group_node"))
                        & _sizes_fit(F.col("x.sizes"), F.col("y.sizes"), percent) & reach & drawn) \
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        found = _joined(found, across.distinct(), whole, percent)
    return measured.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
