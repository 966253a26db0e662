"""Removal of repeated runs of lines, found by content-defined chunks.

Each line gets a hash, and a hash rolling over two line hashes at a time rates every
line break.  Of the breaks inside each smallest run of lines that is long enough to
count, the one with the lowest hash becomes a boundary.  Boundaries hang on the text
around them alone, not on where it stands, and every repeated run holds at least one.
The lines on both sides of a boundary are its chunk: chunks whose boundaries have
equal hashes meet, and their common runs of lines are compared byte for byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebox.llm.repeats import Parts, Segments, cut_blocks, repeated, with_repeats
from farebox.llm.textblocks import RangeHash, column_of, per_row, word_hashes

_BREAK = 10
#: Bytes, line breaks aside, from which a repeated run of two lines or more goes.
LEAST = 100


class Lines:
    """The lines of some texts: where they lie, and the shortest runs of them that count."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, least: int):
        full = np.flatnonzero(np.diff(offsets))
        breaks = np.flatnonzero(data == _BREAK) + 1
        # Lines start at each text's start and after each break, and end before the next one.
        self.starts = np.union1d(offsets[full], breaks[np.isin(breaks, offsets, invert=True)])
        following = np.r_[self.starts[1:], len(data)][:len(self.starts)]
        self.ends = following - (data[following - 1] == _BREAK)
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        self.first = np.searchsorted(self.row, self.row)
        self.last = np.searchsorted(self.row, self.row, "right") - 1
        self.sums = np.r_[0, np.cumsum(self.ends - self.starts)]
        self.least = least

    def reach_down(self) -> np.ndarray:
        """For each line the first one up to which ``least`` bytes are complete."""
        return np.searchsorted(self.sums, self.sums[:-1] + self.least) - 1

    def reach_up(self) -> np.ndarray:
        """For each line the last one from which ``least`` bytes are complete."""
        return np.searchsorted(self.sums, self.sums[1:] - self.least, "right") - 1

    def runs_down(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last lines of the shortest run that counts from each line on, where there is one."""
        own = np.arange(len(self.row))
        last = np.maximum(self.reach_down(), own + 1)
        fits = last <= self.last
        return own[fits], last[fits]

    def runs_up(self) -> tuple[np.ndarray, np.ndarray]:
        """The same for runs that end with each line."""
        own = np.arange(len(self.row))
        first = np.minimum(self.reach_up(), own - 1)
        fits = first >= self.first
        return first[fits], own[fits]


def lowest(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places of the smallest values between ``low`` and ``high``, both included; of ties, the first."""
    by = np.argsort(values, kind="stable")
    rank = np.empty(len(by), np.int64)
    rank[by] = np.arange(len(by))
    found, size = np.empty(len(low), np.int64), high - low + 1
    span = 1
    while (size >= span).any():
        own = np.flatnonzero((size >= span) & (size < 2 * span))
        found[own] = np.minimum(rank[low[own]], rank[high[own] - span + 1])
        rank = np.minimum(rank[:-span], rank[span:])
        span *= 2
    return by[found]


def line_chunks(data: np.ndarray, offsets: np.ndarray, least: int) -> Segments:
    """The chunk around each boundary, under the hash of the two lines that meet there."""
    lines = Lines(data, offsets, least)
    first, last = lines.runs_down()
    pairs = RangeHash(word_hashes(data, lines.starts, lines.ends)).rolling(2)
    upper = np.unique(lowest(pairs, first, last - 1))
    # A repeated run ends before the next boundary's chunk takes over, so this much text is enough.
    low = np.maximum(lines.reach_up()[upper], lines.first[upper])
    high = np.minimum(lines.reach_down()[upper + 1], lines.last[upper])
    key = pairs[upper]
    # Of chunks that share start and key the longest holds the others, and may repeat within itself.
    by = np.lexsort((high, key, low))
    new = np.ones(len(by) + 1, bool)
    new[1:-1] = (low[by][1:] != low[by][:-1]) | (key[by][1:] != key[by][:-1])
    own, loops = by[new[1:]], ~new[:-1][new[1:]]
    start = lines.starts[low[own]]
    return Segments(lines.row[upper[own]], start, lines.ends[high[own]] - start, key[own], loops)


def common_runs(parts: Parts, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of lines in the chunks that also occur earlier, as (part, start, size)."""
    lines = Lines(parts.data, parts.offsets, least)
    first, last = (np.concatenate(x) for x in zip(lines.runs_down(), lines.runs_up()))
    start, part = lines.starts[first], lines.row[first]
    size, at = lines.ends[last] - start, start - parts.offsets[part]
    again = repeated(parts.data, start, size, parts.place[part] + at)
    return part[again], at[again], size[again]


def remove_repeated_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` with all rows and columns, where ``text`` has lost its repeated lines.

    A line goes if it belongs to a run of two lines or more, with ``least`` bytes
    beside their line breaks, that also occurs earlier, byte for byte: in a text of
    smaller ``doc_id``, or further up in the same text.  Shorter repeats stay, such as
    blank lines and closing brackets.  Removed lines take the line break after
    them along; a break at a text's end starts no further line.  A text that only held repeats becomes empty; NULL stays NULL.  A
    NULL ``doc_id`` comes before all others, and rows that share an id are told
    apart by their text; repeated rows get equal results.  An empty table stays empty.
    """
    def cut(batches):
        for block, data, offsets, gone in cut_blocks(batches):
            breaks = np.flatnonzero(~gone[1:] & gone[:-1] & (data[1:] == _BREAK)) + 1
            gone[breaks[np.isin(breaks, offsets, invert=True)]] = True
            kept = np.r_[0, np.cumsum(np.diff(offsets) - per_row(offsets, gone))]
            rows = block.column("row")
            place = rows.type.get_field_index("text")
            fields = rows.flatten()
            text = column_of(data[~gone], kept, pa.string())
            fields[place] = pc.if_else(pc.is_null(fields[place]), pa.scalar(None, pa.string()), text)
            yield pa.RecordBatch.from_arrays(fields, [f.name for f in rows.type])

    return with_repeats(docs, lambda data, offsets: line_chunks(data, offsets, least),
                        lambda parts: common_runs(parts, least), "line-dedup").mapInArrow(cut, docs.schema)
