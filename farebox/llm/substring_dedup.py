"""Repeated word sequences by backward search in compressed FM-indexes.

Each shard holds the texts that share some keys.  Its index is the
Burrows-Wheeler transform of their words in a wavelet matrix of packed bits, and
every window of words is searched in it backwards, one word at a time, until its
match is unique or reaches the threshold length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.repeats import Parts, Segments, anchored, cut_blocks, with_repeats
from farebox.llm.suffix_dedup import later_windows, runs
from farebox.llm.textblocks import SPACED, column_of, per_row, word_hashes, words

#: Words hashed to find where equal text may stand.
GRAM = 6


class WaveletMatrix:
    """Rank queries over a sequence of small integers, one packed bit vector per binary digit."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.levels = []
        for shift in range(int(values.max()).bit_length() - 1 if len(values) else -1, -1, -1):
            bit = (values >> shift & 1).astype(bool)
            packed = np.zeros(len(bit) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:(len(bit) + 7) // 8] = np.packbits(bit, bitorder="little")
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]
            self.levels.append((shift, packed, before, len(bit) - int(bit.sum())))
            values = np.r_[values[~bit], values[bit]]
        self.sorted = values

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where position ``end`` stands among the ``symbol`` runs of the fully sorted sequence."""
        for shift, packed, before, zeros in self.levels:
            word = packed[end >> 6] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[end >> 6] + np.bitwise_count(word)
            end = np.where(symbol >> shift & 1, zeros + ones, end - ones)
        return end


class FMIndex:
    """Backward search over a text of integer codes from 1; 0 separates its parts."""

    def __init__(self, codes: np.ndarray):
        text = np.r_[codes + 1, 0]
        order = self._suffixes(text)
        transformed = text[order - 1]
        self.matrix = WaveletMatrix(transformed)
        self.less = np.searchsorted(np.sort(text), np.arange(text.max() + 2))
        symbols = np.arange(text.max() + 1)
        self.base = self.less[:-1] - self.matrix.rank(symbols, np.zeros(len(symbols), np.int64))

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """The suffix array, by doubling the compared length until all suffixes differ."""
        _, rank = np.unique(text, return_inverse=True)
        n, length = len(text), 1
        while True:
            pair = rank * (n + 1)
            pair[:n - length] += rank[length:] + 1
            order = np.argsort(pair, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[0, pair[order][1:] != pair[order][:-1]])
            length *= 2
            if rank[order[-1]] == n - 1 or length >= n:
                return order

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that start with ``code`` before what [low, high) starts with."""
        symbol = code + 1
        return self.base[symbol] + self.matrix.rank(symbol, low), self.base[symbol] + self.matrix.rank(symbol, high)

    def repeated(self, codes: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Indices into ``start`` of windows that occur more than once, and the place of their interval."""
        own = np.arange(len(start))
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.matrix.n, np.int64)
        for i in range(length - 1, -1, -1):
            low, high = self.extend(codes[start[own] + i], low, high)
            several = high - low > 1
            own, low, high = own[several], low[several], high[several]
        return own, low


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Rows with the byte ranges covered by ``length``-word windows that also start earlier."""
    gram = min(GRAM, length)

    def split(data, offsets):
        starts, ends, first = words(data, offsets, SPACED)
        start, count, key, loops = anchored(word_hashes(data, starts, ends), first, length, gram)
        row = np.searchsorted(first, start, "right") - 1
        return Segments(row, starts[start], ends[start + count + length - 2] - starts[start], key, loops)

    def resolve(parts: Parts):
        starts, ends, first = words(parts.data, parts.offsets, SPACED)
        if not len(starts):
            none = np.zeros(0, np.int64)
            return none, none, none
        _, codes = np.unique(word_hashes(parts.data, starts, ends), return_inverse=True)
        # Every part ends with a separator.
        place = np.arange(len(codes)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
        text = np.zeros(len(codes) + len(first) - 1, np.int64)
        text[place] = codes + 1
        n = np.diff(first) - length + 1
        part = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(part)) - np.repeat(np.cumsum(n) - n, n)
        own, interval = FMIndex(text).repeated(text, place[first[part] + nth], length)
        own = later_windows(own, interval, parts.order[part] << 32 | nth)
        a, b = runs(part[own], nth[own])
        part, low, high = part[own[a]], nth[own[a]], nth[own[b]] + length - 1
        begin = starts[first[part] + low]
        return part, begin - parts.offsets[part], ends[first[part] + high] - begin

    return with_repeats(docs.select("doc_id", "text"), split, resolve, "substring-dedup")


def remove_repeated_words(docs: DataFrame, length: int = 20) -> DataFrame:
    """Removes every word covered by ``length`` consecutive words that also start earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller place in the same text; words
    are separated by ASCII white space.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by single spaces.  NULL
    is empty text.  A NULL ``doc_id`` comes before all others, and rows that share
    an id are told apart by their text; repeated rows get equal results.  Other
    columns are ignored, and an empty table gives no rows.
    """
    def cut(batches):
        for block, data, offsets, gone in cut_blocks(batches):
            starts, ends, first = words(data, offsets, SPACED)
            removed = gone[starts]
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            left = np.flatnonzero(~removed)
            # Each kept word takes the byte after it along as its space, but for the last of a text.
            last = np.r_[row[left][1:] != row[left][:-1], True][:len(left)]
            change = np.zeros(len(data) + 2, np.int32)
            np.add.at(change, starts[left], 1)
            np.add.at(change, ends[left] + ~last, -1)
            keep = np.cumsum(change[:len(data)]) > 0
            spaced = np.where(SPACED[data], data, np.uint8(32))
            rows = block.column("row")
            yield pa.RecordBatch.from_arrays(
                [rows.field(0), pa.array(np.diff(first)), pa.array(per_row(first, removed)),
                 column_of(spaced[keep], np.r_[0, np.cumsum(per_row(offsets, keep))], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return find_repeats(docs, length).mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
