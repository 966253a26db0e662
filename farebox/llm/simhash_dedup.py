"""Near-duplicate documents by SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most four bits agree in at least four
of their eight bytes.  The index posts every fingerprint under three positional
bytes at a time, for twenty triples of positions chosen so that any four agreeing
positions hold one of them.  Fingerprints that meet in a posting tally the
positional bytes they share, stay together from four on, and are verified by
their differing bits.  Of each posting only enough links go on to connect it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from farebox.llm.components import connected_components
from farebox.llm.textblocks import LOWER, SPACED, flat, text_blocks, words

#: Shingles whose hashes are unpacked into bits at a time, which bounds the memory of long texts.
HASHES = 1 << 15
#: Three groups of byte positions; see ``position_triples``.
_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def position_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions of which every four positions hold at least one.

    Two of four positions share a group: three in one group are a triple, and two
    in one group with one in the next are a triple.
    """
    found = [t for g in _GROUPS for t in combinations(g, 3)]
    for i, group in enumerate(_GROUPS):
        found += [(*pair, other) for pair in combinations(group, 2) for other in _GROUPS[(i + 1) % 3]]
    return found


def block_fingerprints(column: pa.Array, shingle: int, seed: int = 42) -> np.ndarray:
    """The SimHash of each text over the XXH64 hashes of its shingles, repeats included."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, SPACED)
    sizes = ends - starts
    # All words again, each with one space after it.
    at = np.cumsum(sizes + 1) - sizes - 1
    inside = np.ones(int(sizes.sum()) + len(sizes), bool)
    inside[at + sizes] = False
    joined = np.full(len(inside), 32, np.uint8)
    joined[inside] = data[SPACED[data]]
    counts = np.diff(first)
    n = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    upto = np.cumsum(n)
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    totals = np.zeros((len(n), 64), np.int64)
    for low in range(0, int(n.sum()), HASHES):
        own = np.arange(low, min(low + HASHES, int(upto[-1])))
        row = np.searchsorted(upto, own, "right")
        begin = first[row] + own - (upto - n)[row]
        last = np.minimum(begin + shingle, first[row + 1]) - 1
        hashes = np.fromiter((digest(text[a:b], seed) for a, b in zip(at[begin].tolist(), (at[last] + sizes[last]).tolist())),
                             np.uint64, len(row))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        rows, heads = np.unique(row, return_index=True)
        totals[rows] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
    over = (2 * totals > n[:, None]).astype(np.uint8)
    return np.packbits(over, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    def make(batches):
        for block in text_blocks(batches):
            own = block_fingerprints(block.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(own.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(make, f"doc_id {kind}, fingerprint long")


def _connect(prints: np.ndarray, most_bits: int, least_bytes: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within one posting, one fewer than its members at most."""
    links, left = [], prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            own = queue.pop()
            other = left ^ own
            shared = (other.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = (shared >= least_bytes) & (np.bitwise_count(other) <= most_bits)
            found, left = left[near], left[~near]
            links += [(own, x) for x in found]
            queue += list(found)
    return links


def link_fingerprints(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values at most ``most_bits`` apart."""
    if not 0 <= most_bits <= 4:
        raise ValueError("the byte index guarantees matches up to 4 differing bits")
    least_bytes = 8 - most_bits
    keys = []
    for number, places in enumerate(position_triples()):
        mask = sum(255 << (8 * p) for p in places)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("triple"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes")))
    postings = (distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
                .groupBy("key").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1))

    def connect(batches):
        for batch in batches:
            column = batch.column("prints")
            values, ends = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.cumsum(column.value_lengths())
            links = [link for part in np.split(values, ends[:-1]) for link in _connect(part, most_bits, least_bytes)]
            both = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return postings.select("prints").mapInArrow(connect, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``most_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links lead to.  NULL and empty
    texts have the fingerprint zero and are linked like others.  A NULL ``doc_id``
    is no component's smallest unless all are NULL; repeated rows are all returned;
    other columns are ignored.
    """
    own = fingerprints(docs, shingle).checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), most_bits))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """The rows, with all their columns, that have the smallest ``doc_id`` of their near-duplicates.

    Rows that repeat a kept ``doc_id`` stay, and so do rows that only resemble
    rows without a ``doc_id``.
    """
    found = near_duplicates(docs, shingle, most_bits)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept"]), "left_semi")
