"""Finds text that repeats anywhere in a corpus, and cuts out all but its first occurrence.

Documents are split into segments under keys such that equal text meets under
equal keys.  A segment whose key occurs once in the corpus is unique and goes no
further, so only candidates have their text shuffled, to be compared under their
key.  Equal segments within one block of texts are settled before the shuffle,
which leaves one of them per block however often a text is copied.

Documents are ordered by ``doc_id``, a NULL first; rows that share an id, by a
hash of their text.  Rows that repeat both id and text are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from farebox.llm.textblocks import BLOCK_BYTES, RangeHash, byte_values, flat, text_blocks
from farebox.workspace import Workspace

_NO_ID = -2**63
_MARKS = "key long, ord long, tag long, at int, size int, settled boolean, loops boolean"


@dataclass
class Segments:
    """Byte ranges of a block's texts: row, start in the block, size, key, and whether a
    segment can repeat within itself."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    key: np.ndarray
    loops: np.ndarray

    def take(self, own: np.ndarray) -> Segments:
        return Segments(self.row[own], self.start[own], self.size[own], self.key[own], self.loops[own])


@dataclass
class Parts:
    """Distinct texts to compare: flat bytes with offsets, their keys, and the order of their first occurrence.

    ``place`` also orders them, and grows with each byte of a document.
    """

    data: np.ndarray
    offsets: np.ndarray
    key: np.ndarray
    order: np.ndarray
    place: np.ndarray


#: Splits a block (flat bytes, offsets) into segments.
Splitter = Callable[[np.ndarray, np.ndarray], Segments]
#: Ranges (part, start, size) of the parts that also occur earlier.
Resolver = Callable[[Parts], tuple[np.ndarray, np.ndarray, np.ndarray]]


def anchored(values: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their smallest hash of ``gram`` values.

    Returns the first window and the number of windows of each run, its key (that
    hash) and whether the run may hold one window twice.  Equal windows have equal
    keys wherever they stand; no window crosses a row's bounds.
    """
    n, width = len(values), window - gram + 1
    if n < window:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(bool)
    hashes = RangeHash(values).rolling(gram)
    low, span = hashes, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    change = np.zeros(n + 1, np.int32)
    fits = np.diff(offsets) >= window
    np.add.at(change, offsets[:-1][fits], 1)
    np.add.at(change, offsets[1:][fits] - window + 1, -1)
    valid = np.cumsum(change)[:len(low)] > 0
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (low[1:] != low[:-1])
    new[offsets[:-1][fits]] = True
    last = valid.copy()
    last[:-1] &= ~valid[1:] | new[1:]
    starts = np.flatnonzero(new)
    counts = np.flatnonzero(last) + 1 - starts
    key = low[starts]
    # One place of the key in all windows means that no window comes twice.
    around = np.lib.stride_tricks.sliding_window_view(hashes, width)
    loops = counts > width
    for a in range(0, len(starts), 20_000):
        own = slice(a, a + 20_000)
        head = around[starts[own]] == key[own, None]
        tail = around[starts[own] + counts[own] - 1] == key[own, None]
        loops[own] |= (head.sum(1) > 1) | (head.argmax(1) != tail.argmax(1) + counts[own] - 1)
    return starts, counts, key, loops


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows as one struct with the order of their documents: ``ord`` and ``tag``, never NULL."""
    return docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID)).alias("ord"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag"), F.struct("*").alias("row"))


def _order(*keys: np.ndarray) -> np.ndarray:
    """Ranks by the first key, then the next ones."""
    rank = np.empty(len(keys[0]), np.int64)
    rank[np.lexsort(keys[::-1])] = np.arange(len(rank))
    return rank


def _once(*keys: np.ndarray) -> np.ndarray:
    """Marks one of the places that agree in all keys, so that a repeated row is not its own repeat."""
    by = np.lexsort(keys)
    once = np.ones(len(by), bool)
    once[by[1:]] = np.any([key[by][1:] != key[by][:-1] for key in keys], axis=0)
    return once


def repeated(data: np.ndarray, start: np.ndarray, size: np.ndarray, order: np.ndarray,
             key: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """Marks ranges of ``data`` that are equal, byte for byte, to one of lower order under the same key."""
    hashes = RangeHash(byte_values(data)).of(start, start + size) ^ key
    by = np.lexsort((order, hashes))
    head = np.r_[True, hashes[by][1:] != hashes[by][:-1]] if len(by) else np.zeros(0, bool)
    first = by[np.maximum.accumulate(np.where(head, np.arange(len(by)), 0))]
    found = np.zeros(len(by), bool)
    later = order[by] > order[first]
    text = data.tobytes()
    for i, a, b, n, m in zip(*(x.tolist() for x in (by[later], start[by[later]], start[first[later]], size[by[later]], size[first[later]]))):
        found[i] = n == m and text[a:a + n] == text[b:b + n]
    return found


def _marks(keyed: DataFrame, split: Splitter) -> DataFrame:
    """Segments that may repeat: those settled in their block, and those whose key others share."""
    def mark(batches):
        for block in text_blocks(batches):
            data, offsets = flat(block.column("text"))
            ord_, tag = (block.column(c).to_numpy() for c in ("ord", "tag"))
            found = split(data, offsets)
            found = found.take(np.flatnonzero(_once(ord_, tag)[found.row]))
            settled = repeated(data, found.start, found.size, _order(ord_, tag)[found.row] << 32 | found.start, found.key)
            # Settled segments need no company: their own places spread them.
            key = np.where(settled, (found.start.astype(np.uint64) + tag.view(np.uint64)[found.row]) * np.uint64(0x9E3779B97F4A7C15), found.key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(ord_[found.row]), pa.array(tag[found.row]),
                 pa.array((found.start - offsets[found.row]).astype(np.int32)), pa.array(found.size.astype(np.int32)),
                 pa.array(settled), pa.array(found.loops)], _MARKS.replace(",", "").split()[::2])

    found = keyed.select("ord", "tag", F.coalesce("row.text", F.lit("")).alias("text")).mapInArrow(mark, _MARKS)
    shared = F.count("*").over(Window.partitionBy("key")) > 1
    return found.withColumn("shared", shared).where("settled or loops or shared").drop("shared")


def _candidates(keyed: DataFrame, marks: DataFrame) -> DataFrame:
    """The open segments with their bytes."""
    own = (marks.where("not settled").groupBy("ord", "tag")
           .agg(F.collect_set(F.struct("key", "at", "size", "loops")).alias("marks")).hint("shuffle_hash"))

    def extract(batches):
        for batch in batches:
            for block in text_blocks(iter([_with_text(batch)])):
                data, offsets = flat(block.column("text"))
                marks, row = block.column("marks"), None
                row = pc.list_parent_indices(marks).to_numpy()
                fields = marks.flatten()
                key, at, size, loops = (fields.field(i) for i in range(4))
                start = offsets[row] + at.to_numpy()
                text = data.tobytes()
                parts = [text[a:a + n] for a, n in zip(start.tolist(), size.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [key, block.column("ord").take(pa.array(row)), block.column("tag").take(pa.array(row)), at, loops,
                     pa.array(parts, pa.binary())], ["key", "ord", "tag", "at", "loops", "part"])

    return keyed.join(own, ["ord", "tag"]).mapInArrow(
        extract, "key long, ord long, tag long, at int, loops boolean, part binary")


def _with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = batch.column("row")
    return batch.append_column("text", rows.field(rows.type.get_field_index("text")))


def _whole_keys(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables of about ``limit`` bytes that never part a key."""
    held, size = [], 0
    for block in text_blocks(batches, "part", limit):
        held.append(block)
        size += block.nbytes
        if size >= limit:
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _resolve(table: pa.Table, resolve: Resolver) -> list[np.ndarray]:
    """(ord, tag, at, size) of what repeats among the segments of some keys."""
    once = _once(*(table.column(c).to_numpy() for c in ("key", "ord", "tag", "at")))
    key, ord_, tag, at, loops = (table.column(c).to_numpy()[once] for c in ("key", "ord", "tag", "at", "loops"))
    parts = list(compress(table.column("part").to_pylist(), once))
    order = _order(ord_, tag, at)
    first: dict[tuple[int, bytes], int] = {}
    by_order = np.argsort(order)
    for i, own in zip(by_order.tolist(), key[by_order].tolist()):
        first.setdefault((own, parts[i]), i)
    chosen = np.fromiter(first.values(), np.int64, len(first))
    later = np.ones(len(parts), bool)
    later[chosen] = False
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    # A key with one text, which cannot repeat within itself, is settled.
    names, inverse, counts = np.unique(key[chosen], return_inverse=True, return_counts=True)
    chosen = chosen[(counts[inverse] > 1) | loops[chosen]]
    flat_parts = np.frombuffer(b"".join([parts[i] for i in chosen]), np.uint8)
    offsets = np.r_[0, np.cumsum(sizes[chosen])]
    by = np.lexsort((tag, ord_))
    document = np.empty(len(by), np.int64)
    document[by] = np.cumsum(np.r_[False, (ord_[by][1:] != ord_[by][:-1]) | (tag[by][1:] != tag[by][:-1])][:len(by)])
    part, start, size = resolve(Parts(flat_parts, offsets, key[chosen], order[chosen], (document << 32 | at)[chosen]))
    own = chosen[part]
    return [np.r_[ord_[later], ord_[own]], np.r_[tag[later], tag[own]],
            np.r_[at[later], at[own] + start].astype(np.int32), np.r_[sizes[later], size].astype(np.int32)]


def with_repeats(docs: DataFrame, split: Splitter, resolve: Resolver, job: str) -> DataFrame:
    """All rows of ``docs`` as ``row``, with ``cuts``: byte ranges (at, size) that also occur earlier.

    ``cuts`` is NULL where nothing repeats.  The marks of possible repeats are
    written below the session's checkpoint folder.
    """
    keyed = _keyed(docs)
    path = Workspace(docs.sparkSession, job).path("marks")
    _marks(keyed, split).write.parquet(path)
    marks = docs.sparkSession.read.schema(_MARKS).parquet(path)

    def compare(batches):
        for table in _whole_keys(batches, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([*map(pa.array, _resolve(table, resolve))], ["ord", "tag", "at", "size"])

    candidates = _candidates(keyed, marks)
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (candidates.repartition(n, "key").sortWithinPartitions("key")
                .mapInArrow(compare, "ord long, tag long, at int, size int"))
    cuts = (marks.where("settled").select("ord", "tag", "at", "size").union(compared)
            .groupBy("ord", "tag").agg(F.collect_list(F.struct("at", "size")).alias("cuts")).hint("shuffle_hash"))
    return keyed.join(cuts, ["ord", "tag"], "left").select("row", "cuts")


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of ``with_repeats`` rows: the block, its flat bytes and offsets, and a mask of the repeated bytes."""
    for batch in batches:
        for block in text_blocks(iter([_with_text(batch)])):
            data, offsets = flat(block.column("text"))
            cuts = block.column("cuts")
            row, ranges = pc.list_parent_indices(cuts).to_numpy(), cuts.flatten()
            start = offsets[row] + ranges.field(0).to_numpy()
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, start + ranges.field(1).to_numpy(), -1)
            yield block, data, offsets, np.cumsum(change[:-1]) > 0
