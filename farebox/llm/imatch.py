"""I-Match document fingerprints over randomised lexicons.

Only terms in a band of inverse document frequency count: neither those that most
texts hold nor those that hardly any does.  A text's distinct terms are sorted
and hashed once over the whole lexicon and once over each of many random subsets
of it.  The more terms two texts share, the more of these hashes are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from farebox.llm.textblocks import LOWER, SPACED, RangeHash, flat, text_blocks, word_hashes, words
from farebox.workspace import Workspace

#: Shares of documents between which a term's document frequency must lie.
BAND = (0.002, 0.2)
#: Shares of the lexicon that random subsets keep, and the subsets of each share.
SHARES, SUBSETS = (1 / 4, 1 / 16, 1 / 64, 1 / 256), 12
#: A text with fewer terms in the band is fingerprinted by all its terms.
FEW = 8


def distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each text's distinct words (A-Z in lower case), sorted by both."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, SPACED)
    row, term = np.repeat(np.arange(len(column)), np.diff(first)), word_hashes(data, starts, ends)
    by = np.lexsort((term, row))
    row, term = row[by], term[by]
    new = np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])][:len(row)]
    return row[new], term[new]


def learn_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms in the band, counted over all documents.

    A term that frequent is at least as frequent in one partition of the texts,
    which gives the candidates; their exact counts follow.  A lexicon has at most as
    many terms as an average document has distinct ones, divided by the lower share.
    """
    def frequent(batches):
        terms, counts, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for block in text_blocks(batches):
            own, n = np.unique(distinct_terms(block.column("text"))[1], return_counts=True)
            terms, place = np.unique(np.r_[terms, own], return_inverse=True)
            counts = np.bincount(place, np.r_[counts, n], len(terms)).astype(np.int64)
            rows += block.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(terms[counts >= band[0] * rows].view(np.int64))], ["term"])

    texts = docs.select("text")
    rows = texts.mapInArrow(frequent, "term long").distinct().toArrow()
    candidates = np.sort(rows.column("term").to_numpy().view(np.uint64))
    known = docs.sparkSession.sparkContext.broadcast(candidates)

    def count(batches):
        total = np.zeros(len(known.value), np.int64)
        for block in text_blocks(batches):
            _, terms = distinct_terms(block.column("text"))
            place = np.searchsorted(known.value, terms)
            place[place == len(total)] = 0
            if len(total):
                total += np.bincount(place[known.value[place] == terms], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "n"])

    documents = docs.count()
    counts = texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    inside = counts.where(F.col("n").between(band[0] * documents, band[1] * documents)).select("place").toArrow()
    return np.sort(candidates[inside.column("place").to_numpy()])


def fingerprint_texts(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """Per text one 64-bit hash for the whole lexicon, then one of 16 bits for each subset; 0 is empty."""
    row, term = distinct_terms(column)
    n = len(column)
    place = np.searchsorted(lexicon, term)
    place[place == len(lexicon)] = 0
    known = lexicon[place] == term if len(lexicon) else np.zeros(len(term), bool)
    known |= (np.bincount(row[known], minlength=n) < FEW)[row]
    row, term = row[known], term[known]

    def hashed(row, term):
        bounds = np.searchsorted(row, np.arange(n + 1))
        return RangeHash(term).of(bounds[:-1], bounds[1:])

    result = np.zeros((n, 1 + len(SHARES) * SUBSETS), np.uint64)
    result[:, 0] = hashed(row, term)
    for k in range(1, result.shape[1]):
        draw = (term ^ np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        draw ^= draw >> np.uint64(32)
        draw *= np.uint64(0xD6E8FEB86659FD93)
        chosen = draw < np.uint64(int(SHARES[(k - 1) // SUBSETS] * 2**64))
        own = hashed(row[chosen], term[chosen])
        result[:, k] = np.where(own == 0, 0, own % np.uint64(65535) + np.uint64(1))
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1 for each pair of fingerprints: the share of equal subset hashes.

    It is taken over the smallest subsets of which at least half hold terms of
    either text; such subsets mostly hold one term, so the share is close to the
    part of all terms that both texts have.
    """
    result = np.zeros(len(a))
    open_ = np.ones(len(a), bool)
    for level in range(len(SHARES), 0, -1):
        own = slice(1 + (level - 1) * SUBSETS, 1 + level * SUBSETS)
        some = (a[:, own] | b[:, own]) != 0
        count = some.sum(1)
        use = open_ & ((count >= SUBSETS // 2) | (level == 1) & (count > 0))
        result[use] = ((a[:, own] == b[:, own]) & some).sum(1)[use] / count[use]
        open_ &= ~use
    return np.where((a == b).all(1), 1.0, result)


def as_text(prints: np.ndarray) -> list[str]:
    return [f"{own[0]:016x}" + "".join(f"{x:04x}" for x in own[1:]) for own in prints.tolist()]


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the start of another one."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


_RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(lexicon: np.ndarray, ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    changed = [edited(a, b) for a, b in zip(texts, following)]
    own, other, after = (fingerprint_texts(pa.array(x, pa.string()), lexicon) for x in (texts, changed, following))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()), pa.array(as_text(own), pa.string()),
         pa.array(as_text(other), pa.string()), pa.array(likeness(own, other)), pa.array(likeness(own, after))],
        ["doc_id", *_RESULT.replace(",", "").split()[::2]])


def compare_with_edits(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprints every text and a version whose last third comes from the next text.

    The next text is that of the next smaller ``doc_id`` (of equal ids, by a hash of the
    text; NULL last), and after the last comes the first.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256`` (of the edited text in UTF-8), ``fingerprint``, ``edited_fingerprint`` and the likeness of the
    text's fingerprint to the edited text's (``near_edited``) and to the next text's
    (``near_next``).  NULL is empty text; texts without terms have equal fingerprints;
    repeated rows follow each other; other columns are ignored; an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    lexicon = spark.sparkContext.broadcast(learn_lexicon(docs, band))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *_RESULT.replace(",", "").split()[::2], "part", "head", "tail"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs neighbours; the first text of a partition and the last, which has no
        neighbour yet, go along as ``head`` and ``tail``."""
        part, held, head = TaskContext.get().partitionId(), None, None

        def labelled(batch, heads, tails):
            n = batch.num_rows
            return pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * n, pa.int32()), pa.array(heads, pa.string()), pa.array(tails, pa.string())], names)

        for block in text_blocks(batches):
            if held is not None:
                block = pa.Table.from_batches([held, block]).combine_chunks().to_batches()[0]
            texts = block.column("text").to_pylist()
            if len(texts) > 1:
                result = _compare(lexicon.value, block.column("doc_id").slice(0, len(texts) - 1), texts[:-1], texts[1:])
                yield labelled(result, [texts[0] if head is None else None] + [None] * (len(texts) - 2), [None] * (len(texts) - 1))
                head = True
            held = block.slice(len(texts) - 1)
        if held is not None:
            text = held.column("text")[0].as_py()
            result = _compare(lexicon.value, held.column("doc_id"), [text], [""])
            yield labelled(result, [text if head is None else None], [text])

    path = Workspace(spark, "fingerprints").path("pairs")
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).orderBy(F.desc_nulls_last("doc_id"), F.xxhash64("text"))
     .mapInArrow(walk, f"doc_id {kind}, {_RESULT}, part int, head string, tail string").write.parquet(path))
    pairs = spark.read.schema(f"doc_id {kind}, {_RESULT}, part int, head string, tail string").parquet(path)

    # One row for each partition: its last text meets the first one of the next.
    parts = sorted(r["part"] for r in pairs.where("tail is not null").select("part").collect())
    follows = dict(zip(parts, parts[1:] + parts[:1]))
    after = F.create_map(*[F.lit(x) for pair in follows.items() for x in pair]) if follows else F.create_map(F.lit(0), F.lit(0))
    heads = pairs.where("head is not null").select(F.col("part").alias("next_part"), "head")
    last = pairs.where("tail is not null").select("doc_id", F.col("tail").alias("text"), after[F.col("part")].alias("next_part"))

    def close(batches):
        for block in text_blocks(batches):
            yield _compare(lexicon.value, block.column("doc_id"), block.column("text").to_pylist(), block.column("head").to_pylist())

    closed = last.join(heads, "next_part").select("doc_id", "text", "head").mapInArrow(close, f"doc_id {kind}, {_RESULT}")
    return pairs.where("tail is null").select(closed.columns).union(closed)
