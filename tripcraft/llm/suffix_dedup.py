"""Exact removal of passages that an earlier document has, through sorted suffixes.

Every window of ``length`` bytes that also starts in a document with a smaller id is
found and the bytes it covers are cut. Sorting all suffixes of a corpus together
would move each byte ``length`` times, so equal windows are first brought together:

* Each window has an anchor, the short string in it with the smallest hash; equal
  windows have equal anchors. Only anchors' hashes are compared at first.
* Windows on anchors that several documents have travel as runs of text. Equal runs
  are settled at once, within a task and again where they meet, so a passage with
  any number of copies arrives once from each task.
* A short string that very many documents have, with other text around it each time, is
  the anchor of very many different runs. Their windows travel one by one, as hashes that
  spread them over all tasks.
* What is left is ordered by deep-shallow suffix sorting, where equal windows become
  neighbours and all but those of the smallest document are cut.

Documents are spread over groups of a few megabytes by a hash of their id. Positions
count bytes within such a group, whose documents are sorted by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcraft.llm.suffix_sort import sort_windows
from tripcraft.llm.text import mixed, pack_columns, rolling_hashes, span_hashes, text_chunks, unpack_columns

ANCHOR = 20
#: Text in one group of documents, and text whose anchors are compared together.
GROUP_BYTES = 3 << 19
BLOCK_BYTES = 4 << 20
#: Runs on one anchor that are still compared in one task.
MOST_RUNS = 10_000
#: Bytes changed by this give a second hash, so that windows are told apart by 128 bits.
OTHER_BYTES = np.uint8(0x55)
#: Anchors are sought in stretches of text whose places fit these bits, beside their hashes in one number.
PLACE = np.uint64((1 << 28) - 1)
ID = np.int64


def _laid_out(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A group's documents by id, their bytes, offsets and ids. Rows without id come last."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    rows = table.to_batches()
    if len(rows) > 1:
        raise ValueError("rows with one doc_id hold over 2 GB of text, more than one task can compare")
    _, data, offsets = next(text_chunks(rows, limit=1 << 62)) if rows and len(table) else (
        None, np.zeros(0, np.uint8), np.zeros(1, np.int64))
    ids = pc.fill_null(table["doc_id"].cast(pa.int64()), np.iinfo(ID).max).to_numpy()
    return table, data, offsets, ids


def _anchor_places(hashes: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of the ``span`` hashes from each position on stands; ties go to the first."""
    found = [np.zeros(0, np.int64)]
    step = int(PLACE) + 2 - span
    for begin in range(0, len(hashes) - span + 1, step):
        least = hashes[begin:begin + step + span - 1]
        least = least & ~PLACE | np.arange(len(least), dtype=np.uint64)
        reach = 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if span > reach:
            least = np.minimum(least[:len(least) - span + reach], least[span - reach:])
        found.append((least & PLACE).astype(np.int64) + begin)
    return np.concatenate(found)


def _anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor's hash, first and last window, row."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    hashes = rolling_hashes(data, ANCHOR)
    place = _anchor_places(hashes, length - ANCHOR + 1)
    inside = np.zeros(n + 1, np.int8)
    sizes = np.diff(offsets)
    full = sizes >= length
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, offsets[1:][full] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < n]
    new[cuts] |= inside[cuts]
    first = np.flatnonzero(new)
    ends = new | ~inside
    stops = np.append(np.flatnonzero(ends), n)
    last = stops[np.searchsorted(stops, first, "right")] - 1
    # Anchors have the smallest hashes; mixed again, they spread over all numbers.
    return mixed(hashes[place[first]]), first, last, np.searchsorted(offsets, first, "right") - 1


def _several(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each row: whether its key occurs with another owner too."""
    order = np.argsort(keys)
    at = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]])) if len(keys) else np.zeros(0, np.int64)
    out = np.zeros(len(keys), bool)
    if len(at):
        own = owners[order]
        mixed_up = np.minimum.reduceat(own, at) != np.maximum.reduceat(own, at)
        out[order] = np.repeat(mixed_up, np.diff(np.append(at, len(keys))))
    return out


def _short(keys: np.ndarray) -> np.ndarray:
    """Anchors are compared by six bytes of their hash; a chance match costs a comparison of texts."""
    return keys >> np.uint64(16)


def _by_block(keys: np.ndarray, blocks: int) -> list[np.ndarray]:
    """Rows of each block, which holds one range of ``_short`` keys."""
    order = np.argsort(keys)
    cuts = np.array([(k << 48) // blocks for k in range(1, blocks)], np.uint64)
    return np.split(order, np.searchsorted(keys[order], cuts))


def _join_runs(home: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Table:
    """Window ranges as one packed row for each group of documents."""
    order = np.argsort(home, kind="stable")
    home, first, last = home[order], first[order], last[order]
    at = np.flatnonzero(np.diff(home, prepend=-1))
    rows = [pack_columns(first[a:b].astype(np.uint32), last[a:b].astype(np.uint32))
            for a, b in zip(at, np.append(at[1:], len(home)))]
    return pa.table({"home": pa.array(home[at], pa.int64()), "cuts": pa.array(rows, pa.binary())})


def _settled(ids: np.ndarray, *content: np.ndarray) -> np.ndarray:
    """Runs whose whole content, given as hashes, a smaller document has too."""
    order = np.argsort(content[0]) if len(content) == 1 else np.lexsort(content)
    new = np.ones(len(ids), bool)
    new[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in content], axis=0)
    at = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[order], at) if len(at) else ids
    out = np.zeros(len(ids), bool)
    out[order] = ids[order] > np.repeat(least, np.diff(np.append(at, len(ids))))
    return out


def _steps(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``first`` on."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def open_runs(docs: DataFrame, length: int, blocks: int, most_runs: int) -> DataFrame:
    """What each group of documents sends to each block, in ``places``.

    With ``runs``, these are runs of text on an anchor; with ``spread``, single windows of
    anchors that have more than ``most_runs`` runs; else ranges that are known to be repeats.
    """
    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        _, data, offsets, _ = _laid_out(table)
        keys, counts = np.unique(_short(_anchored_runs(data, offsets, length)[0]), return_counts=True)
        parts = [(k, pack_columns(keys[own], counts[own].astype(np.uint32))) for k, own in enumerate(_by_block(keys, blocks)) if len(own)]
        return pa.table({"block": pa.array([k for k, _ in parts], pa.int32()),
                         "home": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                         "anchors": pa.array([v for _, v in parts], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        parts = [unpack_columns([x.as_py()], np.uint64, np.uint32) for x in table["anchors"]]
        owner = np.repeat(np.arange(len(parts)), [len(x[0]) for x in parts])
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        shared = _several(keys, owner)
        keys, counts = keys[shared], counts[shared]
        _, key = np.unique(keys, return_inverse=True)
        often = np.bincount(key, counts)[key] > most_runs if len(keys) else np.zeros(0, bool)
        cuts = np.searchsorted(owner[shared], np.arange(1, len(parts)))
        return pa.table({"home": table["home"], "anchors": pa.array(
            [pack_columns(*x) for x in zip(np.split(keys, cuts), np.split(often, cuts))], pa.binary())})

    def runs(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        _, data, offsets, ids = _laid_out(table)
        keys, first, last, row = _anchored_runs(data, offsets, length)
        elsewhere, often = unpack_columns((x.as_py() for x in shared["anchors"]), np.uint64, np.bool_)
        often = elsewhere[often]
        elsewhere = np.sort(elsewhere)
        wanted = _several(keys, ids[row])
        if len(elsewhere):
            short = _short(keys)
            wanted |= elsewhere[np.minimum(np.searchsorted(elsewhere, short), len(elsewhere) - 1)] == short
        keys, first, last, row = (x[wanted] for x in (keys, first, last, row))
        stop = last + length
        done = _settled(ids[row], span_hashes(data, first, stop))
        home = key[0].as_py()
        known = [(first[done], last[done])]
        spread = ~done & np.isin(_short(keys), often)
        out = []
        if spread.any():
            count = last[spread] - first[spread] + 1
            at, owner = _steps(first[spread], count), np.repeat(ids[row[spread]], count)
            one, two = (rolling_hashes(x, length)[at] for x in (data, data ^ OTHER_BYTES))
            later = _settled(owner, one, two)
            known.append((at[later], at[later]))
            one, two, owner, at = (x[~later] for x in (one, two, owner, at))
            out += [(block, None, True, pack_columns(one[own], two[own], owner[own], at[own].astype(np.uint32)))
                    for block, own in enumerate(_by_block(_short(one), blocks)) if len(own)]
        out.append((home % blocks, None, False, pack_columns(*(np.concatenate(x).astype(np.uint32) for x in zip(*known)))))
        left = np.flatnonzero(~done & ~spread)
        for block, own in enumerate(_by_block(_short(keys[left]), blocks)):
            if len(own):
                own = left[own]
                size = stop[own] - first[own]
                out.append((block, pack_columns(data[_steps(first[own], size)]), False, pack_columns(
                    keys[own], ids[row[own]], first[own].astype(np.uint32), size.astype(np.uint32))))
        block, text, single, places = zip(*out)
        return pa.table({"block": pa.array(block, pa.int32()), "home": pa.array([home] * len(out), pa.int64()),
                         "runs": pa.array(text, pa.binary()), "spread": pa.array(single),
                         "places": pa.array(places, pa.binary())})

    shared = docs.groupBy("home").applyInArrow(anchors, "block int, home long, anchors binary") \
        .groupBy("block").applyInArrow(meet, "home long, anchors binary")
    return docs.groupBy("home").cogroup(shared.groupBy("home")) \
        .applyInArrow(runs, "block int, home long, runs binary, spread boolean, places binary")


def find_repeats(docs: DataFrame, length: int, blocks: int, most_runs: int = MOST_RUNS) -> DataFrame:
    """``home`` and ``cuts``: packed ranges of windows that a smaller document has, for each group.

    ``docs`` has ``home``, ``doc_id`` and ``text``.
    """
    def compare_windows(table: pa.Table) -> pa.Table:
        places = [unpack_columns([x.as_py()], np.uint64, np.uint64, ID, np.uint32) for x in table["places"]]
        home = np.repeat(table["home"].to_numpy(), [len(x[0]) for x in places])
        one, two, ids, at = (np.concatenate(x) for x in zip(*places))
        later = _settled(ids, one, two)
        return _join_runs(home[later], at[later], at[later])

    def compare(table: pa.Table) -> pa.Table:
        single = table.filter(table["spread"])
        known = table.filter(pc.and_(pc.is_null(table["runs"]), pc.invert(table["spread"])))
        table = table.filter(pc.is_valid(table["runs"]))
        known = pa.table({"home": known["home"], "cuts": known["places"]})
        if len(single):
            known = pa.concat_tables([known, compare_windows(single)])
        if not len(table):
            return known
        places = [unpack_columns([x.as_py()], np.uint64, ID, np.uint32, np.uint32) for x in table["places"]]
        home = np.repeat(table["home"].to_numpy(), [len(x[0]) for x in places])
        keys, ids, first, size = (np.concatenate(x) for x in zip(*places))
        first, size = first.astype(np.int64), size.astype(np.int64)
        data = unpack_columns((x.as_py() for x in table["runs"]), np.uint8)[0]
        at = np.cumsum(size) - size
        done = _settled(ids, span_hashes(data, at, at + size))
        found = [(home[done], first[done], first[done] + size[done] - length)]
        left = np.flatnonzero(~done)
        left = left[_several(keys[left], ids[left])]
        windows = size[left] - length + 1
        owner = np.repeat(left, windows)
        shift = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        if len(owner):
            order, new = sort_windows(data, at[owner] + shift, length)
            begin = np.flatnonzero(new)
            least = np.minimum.reduceat(ids[owner[order]], begin)
            later = np.zeros(len(owner), bool)
            later[order] = ids[owner[order]] > np.repeat(least, np.diff(np.append(begin, len(order))))
            hit = np.flatnonzero(later)
            start = np.ones(len(hit), bool)
            start[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
            a, b = hit[start], hit[np.append(start[1:], True)[:len(hit)]]
            found.append((home[owner[a]], first[owner[a]] + shift[a], first[owner[b]] + shift[b]))
        return pa.concat_tables([known, _join_runs(*(np.concatenate(x) for x in zip(*found)))])

    return open_runs(docs, length, blocks, most_runs).groupBy("block").applyInArrow(compare, "home long, cuts binary")


def _whole_characters(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` with all bytes of each UTF-8 character of which any byte is gone."""
    first = (data & 0xC0) != 0x80
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.flatnonzero(first)
    return np.repeat(np.logical_or.reduceat(gone, at), np.diff(np.append(at, len(data)))) if len(at) else gone


def cut_repeats(docs: DataFrame, length: int = 50, text: str = "text", whole_characters: bool = False) -> DataFrame:
    """All rows with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is the UTF-8 text without each byte that a ``length``-byte string covers
    which also starts in a document with a smaller ``doc_id`` (an integer). Strings
    never cross documents and are judged on the texts as given. Null texts count
    as empty. Rows with equal ids do not cut each other; a null id is the largest.
    Rows of one id with over 2 GB of text end the run with an error.
    Older columns of these names are replaced. With ``whole_characters``, ``kept`` also
    lacks the rest of characters that a cut divides.
    """
    added = StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    docs = docs.drop(*added.names, "home")
    if text != "text":
        docs = docs.drop("text").withColumnRenamed(text, "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(-(-size // GROUP_BYTES)) or 1
    # Rows without id are spread by their text.
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    spread = docs.withColumn("home", F.pmod(F.xxhash64(key), F.lit(groups)).cast("long"))

    def cut(key: tuple, table: pa.Table, cuts: pa.Table) -> pa.Table:
        table, data, offsets, _ = _laid_out(table)
        first, last = unpack_columns((x.as_py() for x in cuts["cuts"]), np.uint32, np.uint32)
        depth = np.zeros(len(data) + 1, np.int64)
        np.add.at(depth, first.astype(np.int64), 1)
        np.add.at(depth, last.astype(np.int64) + length, -1)
        gone = np.cumsum(depth[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begins[inner] = gone[inner]
        total = np.concatenate([[0], np.cumsum(gone)])
        spans = np.concatenate([[0], np.cumsum(begins)])
        dropped = _whole_characters(data, offsets, gone) if whole_characters else gone
        kept = data[~dropped].tobytes()
        at = offsets - np.concatenate([[0], np.cumsum(dropped)])[offsets]
        columns = {"kept": pa.array([kept[a:b] for a, b in zip(at, at[1:])], pa.binary()),
                   "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(np.diff(total[offsets])),
                   "n_spans": pa.array(np.diff(spans[offsets]))}
        table = table.drop_columns(["home"])
        for name, values in columns.items():
            table = table.append_column(name, values)
        return table

    out = StructType([*docs.schema.fields, *added.fields])
    found = find_repeats(spread.select("doc_id", "text", "home"), length, int(-(-size // BLOCK_BYTES)) or 1)
    done = spread.groupBy("home").cogroup(found.groupBy("home")).applyInArrow(cut, out)
    return done if text == "text" else done.withColumnRenamed("text", text)


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text") -> DataFrame:
    """All rows with repeated passages cut from their text, and ``n_removed`` and ``n_spans``.

    Characters of which only a part is left are dropped; null texts stay null. See
    ``cut_repeats`` for what counts as repeated.
    """
    return cut_repeats(docs, length, text, whole_characters=True).withColumn(
        text, F.when(F.col(text).isNotNull(), F.col("kept").cast("string"))) \
        .drop("kept", "n_bytes")
