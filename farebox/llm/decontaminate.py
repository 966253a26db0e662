"""Benchmark decontamination with a positional inverted index over the corpus.

The index is partitioned by documents: each block of texts keeps the sorted
positions of the benchmark's words in it.  A window of benchmark words is looked
up from its rarest word: the word's positions, moved back by its place in the
window, are the possible starts, and the other words' positions are intersected
with them one by one.  Where words may be missing, one word more than may be
missing is looked up, so that one of them is there.  Benchmark words go to the workers in passes of bounded
size, so neither side has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farebox.llm.textblocks import ALNUM, LOWER, flat, per_row, text_blocks, word_hashes, words

#: Benchmark words that one pass over the corpus looks up.
PASS_WORDS = 4_000_000
#: A proximity match has this share of a window's words within SLACK words of their places.
NEAR_SHARE, SLACK = 0.8, 2

RESULT = ("n_words long, n_hit long, n_near long, item_ids array<string>, "
          "spans array<struct<start: int, length: int>>")


@dataclass
class Windows:
    """Benchmark windows as rows of word codes; codes are places in the sorted ``vocabulary``."""

    vocabulary: np.ndarray
    codes: np.ndarray    # window x width, -1 beyond a shorter item
    lengths: np.ndarray
    items: np.ndarray    # window -> place in item_ids
    item_ids: list[str | None]


def windows_of(items: list[tuple[str | None, str]], width: int) -> Windows:
    """All windows of ``width`` words of each item; an item with fewer words is one window."""
    data, offsets = flat(pa.array([text for _, text in items], pa.string()))
    data = LOWER[data]
    starts, ends, first = words(data, offsets, ALNUM)
    vocabulary, codes = np.unique(word_hashes(data, starts, ends), return_inverse=True)
    counts = np.diff(first)
    per_item = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(items)), per_item)
    begin = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    lengths = np.minimum(counts[owner], width)
    places = begin[:, None] + np.arange(width)
    inside = np.arange(width) < lengths[:, None]
    table = np.where(inside, codes[np.minimum(places, max(len(codes) - 1, 0))] if len(codes) else -1, -1)
    rows, back = np.unique(np.c_[table, owner], axis=0, return_index=True)
    return Windows(vocabulary, table[back], lengths[back], owner[back], [item_id for item_id, _ in items])


class BlockIndex:
    """Positions of the benchmark's words in one block of texts."""

    def __init__(self, vocabulary: np.ndarray, column: pa.Array):
        data, offsets = flat(column)
        data = LOWER[data]
        starts, ends, self.first = words(data, offsets, ALNUM)
        found = np.searchsorted(vocabulary, hashes := word_hashes(data, starts, ends))
        found[found == len(vocabulary)] = 0
        self.codes = np.where(vocabulary[found] == hashes, found, -1) if len(vocabulary) else found - 1
        self.row = np.repeat(np.arange(len(column)), np.diff(self.first))
        self.known = np.flatnonzero(self.codes >= 0)
        self.postings = self.known[np.argsort(self.codes[self.known], kind="stable")]
        self.bounds = np.zeros(len(vocabulary) + 1, np.int64)
        np.cumsum(np.bincount(self.codes[self.known], minlength=len(vocabulary)), out=self.bounds[1:])

    def candidates(self, windows: Windows, each: np.ndarray, place: np.ndarray,
                   batch: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window, start) for each position of the word at ``place`` of each window, moved back by it."""
        word = windows.codes[each, place]
        postings = np.diff(self.bounds)[word]
        sums = np.cumsum(postings)
        low = 0
        while low < len(each):
            before = sums[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sums, before + batch, "right")))
            n = postings[low:high]
            own = np.repeat(np.arange(low, high), n)
            nth = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
            yield each[own], self.postings[self.bounds[word[own]] + nth] - place[own]
            low = high

    def phrases(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Exact matches as (window, start)."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        place = self._rarity(windows).argmin(1)
        for window, start in self.candidates(windows, np.arange(len(place)), place):
            home = self.row[start + place[window]]
            fits = (start >= self.first[home]) & (start + windows.lengths[window] <= self.first[home + 1])
            window, start = window[fits], start[fits]
            for i in range(windows.codes.shape[1]):
                match = (windows.codes[window, i] == -1) | (
                    self.codes[np.minimum(start + i, len(self.codes) - 1)] == windows.codes[window, i])
                window, start = window[match], start[match]
            found.append((window, start))
        return tuple(map(np.concatenate, zip(*found)))

    def proximities(self, windows: Windows) -> np.ndarray:
        """Distinct (row, window) where enough of a window's words lie within SLACK words of their places."""
        found = [np.zeros((0, 2), np.int64)]
        missing = windows.lengths - np.ceil(NEAR_SHARE * windows.lengths).astype(np.int64)
        rarest = self._rarity(windows).argsort(1, kind="stable")
        for nth in range(int(missing.max(initial=-1)) + 1):
            each = np.flatnonzero(missing >= nth)
            place = np.zeros(len(missing), np.int64)
            place[each] = rarest[each, nth]
            for window, start in self.candidates(windows, each, place[each]):
                row = self.row[start + place[window]]
                # The looked-up word may itself be off its place, and the others off to the other side.
                own = self._close(windows, window, start, row, missing, 2 * SLACK)
                window, start, row = window[own], start[own], row[own]
                for shift in range(-SLACK, SLACK + 1):
                    own = self._close(windows, window, start + shift, row, missing, SLACK)
                    found.append(np.unique(np.c_[row[own], window[own]], axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def _rarity(self, windows: Windows) -> np.ndarray:
        """How often each word of each window occurs in the block; places beyond an item come last."""
        if not len(windows.vocabulary):
            return np.zeros(windows.codes.shape, np.int64)
        return np.where(windows.codes >= 0, np.diff(self.bounds)[windows.codes], np.iinfo(np.int64).max)

    def _close(self, windows: Windows, window: np.ndarray, start: np.ndarray, row: np.ndarray,
               missing: np.ndarray, slack: int) -> np.ndarray:
        """Indices of starts with no more than the ``missing`` words of their window beyond ``slack`` words
        of their places, in the same text."""
        own, left = np.arange(len(window)), missing[window]
        for i in range(windows.codes.shape[1]):
            wanted = windows.codes[window[own], i]
            met = wanted < 0
            for shift in range(-slack, slack + 1):
                at = start[own] + i + shift
                inside = (at >= self.first[row[own]]) & (at < self.first[row[own] + 1])
                met |= inside & (self.codes[np.where(inside, at, 0)] == wanted)
            left[own] -= ~met
            own = own[left[own] >= 0]
        return own


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The items in lists of at most PASS_WORDS words or one item."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    part, size = [], 0
    for item_id, text in rows.orderBy("item_id", "text").toLocalIterator():
        n = len(text.split()) + 1
        if part and size + n > PASS_WORDS:
            yield part
            part, size = [], 0
        part.append((item_id, text))
        size += n
    yield part


def _look_up(windows: Windows, block: pa.RecordBatch) -> pa.RecordBatch:
    """Adds one pass's matches to the result columns of a block of texts."""
    column = block.column("text")
    index = BlockIndex(windows.vocabulary, column)
    first, count, n = index.first, len(column), len(index.codes)
    window, start = index.phrases(windows)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + windows.lengths[window], -1)
    earlier = block.column("spans").to_pylist()
    for row, own in enumerate(earlier):
        for span in own:
            change[first[row] + span["start"]] += 1
            change[first[row] + span["start"] + span["length"]] -= 1
    hit = np.cumsum(change[:n]) > 0

    # A run of hit words ends with its text.
    bounds = np.zeros(n + 1, bool)
    bounds[first] = True
    begins = np.flatnonzero(hit & (np.r_[True, ~hit[:-1]] | bounds[:n]))
    finishes = np.flatnonzero(hit & (np.r_[~hit[1:], True] | bounds[1:])) + 1
    spans: list[list] = [[] for _ in range(count)]
    for begin, finish in zip(begins.tolist(), finishes.tolist()):
        row = int(index.row[begin])
        spans[row].append({"start": begin - int(first[row]), "length": finish - begin})
    found = [set(ids) for ids in block.column("item_ids").to_pylist()]
    for row, item in np.unique(np.c_[index.row[start], windows.items[window]], axis=0).tolist():
        if windows.item_ids[item] is not None:
            found[row].add(windows.item_ids[item])
    near = block.column("n_near").to_numpy(zero_copy_only=False).copy()
    row, near_window = index.proximities(windows).T
    exact = np.isin(row * len(windows.items) + near_window, index.row[start] * len(windows.items) + window)
    np.add.at(near, row[~exact], 1)
    return pa.RecordBatch.from_arrays(
        [block.column("doc_id"), column, pa.array(np.diff(first)), pa.array(per_row(first, hit)), pa.array(near),
         pa.array([sorted(ids) for ids in found], pa.list_(pa.string())), pa.array(spans, block.column("spans").type)],
        ["doc_id", "text", "n_words", "n_hit", "n_near", "item_ids", "spans"])


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Where benchmark items occur in each document.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    A-Z in lower case.  Returns per row ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a matching window), ``n_near`` (windows that the text holds in proximity only),
    ``item_ids`` (of items with matching windows, sorted) and ``spans`` of hit
    words.  NULL texts and items have no words; items with equal ids count once
    and a NULL id is not listed; repeated rows give equal results; other columns
    are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    none = dict(part.split(" ", 1) for part in RESULT.split(", ", 4))
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                        F.lit(0).cast("long").alias("n_near"), F.array().cast(none["item_ids"]).alias("item_ids"),
                        F.array().cast(none["spans"]).alias("spans"))
    passes = _passes(benchmark)
    items = next(passes)
    while items is not None:
        following = next(passes, None)
        windows = docs.sparkSession.sparkContext.broadcast(windows_of(items, width))

        def look_up(batches, windows=windows, last=following is None):
            for block in text_blocks(batches):
                result = _look_up(windows.value, block)
                yield result.drop_columns(["text"]) if last else result

        text = "" if following is None else "text string, "
        found, items = found.mapInArrow(look_up, f"doc_id {kind}, {text}{RESULT}"), following
    return found


def keep_clean(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows, with all their columns, that hold no window of any benchmark item."""
    for items in _passes(benchmark):
        windows = docs.sparkSession.sparkContext.broadcast(windows_of(items, width))

        def keep(batches, windows=windows):
            for block in text_blocks(batches):
                index = BlockIndex(windows.value.vocabulary, block.column("text"))
                _, start = index.phrases(windows.value)
                clean = np.ones(block.num_rows, bool)
                clean[index.row[start]] = False
                yield block.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
