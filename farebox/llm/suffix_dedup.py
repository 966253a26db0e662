"""Repeated byte strings by a depth-limited radix sort of suffixes.

Suffixes are ordered by most-significant-digit passes over eight bytes at a time,
and only down to the threshold length.  A suffix alone in its group after a pass
is unique and leaves; the groups that remain at the full depth are exactly the
repeated strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.repeats import Parts, Segments, anchored, cut_blocks, with_repeats
from farebox.llm.textblocks import byte_values, column_of, per_row

#: Bytes hashed to find where equal text may stand.
GRAM = 32


def repeated_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices into ``at`` of suffixes that share their first ``length`` bytes with another of
    their group, and the number of that set."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    digits = np.ndarray((len(data) + 1,), ">u8", padded, strides=(1,))
    own = np.arange(len(at))
    for depth in range(0, length, 8):
        digit = digits[at[own] + depth].astype(np.uint64)
        if length - depth < 8:
            digit >>= np.uint64(8 * (8 - length + depth))
        by = np.lexsort((digit, group))
        own, digit, group = own[by], digit[by], group[by]
        new = np.ones(len(own) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        several = ~(new[:-1] & new[1:])
        group = np.cumsum(new[:-1])[several]
        own = own[several]
    return own, group


def later_windows(own: np.ndarray, group: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Of each group all members but the first by ``order``."""
    by = np.lexsort((order[own], group))
    own, group = own[by], group[by]
    later = np.zeros(len(own), bool)
    later[1:] = group[1:] == group[:-1]
    return np.sort(own[later])


def runs(part: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring windows of one part."""
    joined = (part[1:] == part[:-1]) & (nth[1:] == nth[:-1] + 1)
    return np.flatnonzero(np.r_[True, ~joined][:len(part)]), np.flatnonzero(np.r_[~joined, True][:len(part)])


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Rows with the byte ranges covered by ``length``-byte strings that also start earlier."""
    gram = min(GRAM, length)

    def split(data, offsets):
        start, count, key, loops = anchored(byte_values(data), offsets, length, gram)
        return Segments(np.searchsorted(offsets, start, "right") - 1, start, count + length - 1, key, loops)

    def resolve(parts: Parts):
        n = np.diff(parts.offsets) - length + 1
        part = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(part)) - np.repeat(np.cumsum(n) - n, n)
        own, group = repeated_suffixes(parts.data, parts.offsets[part] + nth, parts.key[part], length)
        own = later_windows(own, group, parts.order[part] << 32 | nth)
        first, last = runs(part[own], nth[own])
        return part[own[first]], nth[own[first]], nth[own[last]] - nth[own[first]] + length

    return with_repeats(docs.select("doc_id", "text"), split, resolve, "suffix-dedup")


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Removes every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller place in the same text.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes, which need not be whole characters.
    NULL is empty text.  A NULL ``doc_id`` comes before all others, and rows that
    share an id are told apart by their text; repeated rows get equal results.
    Other columns are ignored, and an empty table gives no rows.
    """
    def cut(batches):
        for block, data, offsets, gone in cut_blocks(batches):
            begins = gone & ~np.r_[False, gone[:-1]]
            inner = offsets[:-1][offsets[:-1] < len(gone)]
            begins[inner] = gone[inner]
            removed = per_row(offsets, gone)
            kept = np.r_[0, np.cumsum(np.diff(offsets) - removed)]
            rows = block.column("row")
            yield pa.RecordBatch.from_arrays(
                [rows.field(0), pa.array(np.diff(offsets)), pa.array(removed), pa.array(per_row(offsets, begins)),
                 column_of(data[~gone], kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return find_repeats(docs, length).mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
