"""Packing of tokenised documents into training sequences by harmonic classes.

A document's token ids are cut into pieces whose lengths are the capacity
divided by a power of two.  Class ``k`` holds the pieces of ``capacity / 2**k``
tokens, and each of its sequences takes exactly ``2**k`` of them, so a worker
fills sequences without looking at any other class or worker, and full
sequences hold no padding.  What a worker has left of a class at its end goes
into shorter sequences whose length is again a power-of-two share.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from farebox.llm.textblocks import text_blocks

#: White space as byte-level tokenizers see it; their tokens never cross from a word into it.
_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
          "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_RUNS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: A text that holds one of these is split at whole runs of white space instead of at each space.
_MIXED = [c + " " for c in _SPACE] + [" \n", "\n\n", " \0"]
#: Bytes of text split into chunks at a time; as Python strings the chunks need many times as much.
BLOCK_BYTES = 1 << 20
#: Bytes of chunks and their ids that a worker remembers before it forgets them all.
REMEMBERED = 48 << 20
#: Bytes that Python needs for a remembered chunk beside its text and ids.
_ENTRY = 160

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class ChunkEncoder(dict):
    """Token ids of texts as little-endian 32-bit bytes; a repeated chunk is encoded once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.remembered = 0

    @staticmethod
    def chunks(text: str) -> list[str]:
        """Parts of a text that can be encoded apart: most are one word with the space before it."""
        if any(pair in text for pair in _MIXED) or text.endswith(" "):
            return ["\0" + run for run in _RUNS.findall(text)]
        # Parts are keyed without their space; the first one, which has none, is marked.
        first, *rest = text.replace("\n", " \n").split(" ")
        return ["\0" + first, *rest]

    @staticmethod
    def written(chunk: str) -> str:
        """The text that a chunk stands for."""
        if chunk[:1] == "\0":
            return chunk[1:]
        return chunk if chunk[:1] == "\n" else " " + chunk

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [self.chunks(text) for text in texts]
        new = [*set().union(*split).difference(self)]
        for low in range(0, len(new), 20_000):
            part = new[low:low + 20_000]
            for chunk, e in zip(part, self.tokenizer.encode_batch_fast(
                    [self.written(c) for c in part], add_special_tokens=False)):
                self[chunk] = ids = array("I", e.ids).tobytes()
                self.remembered += _ENTRY + len(chunk) + len(ids)
        for own in split:
            yield b"".join(map(self.__getitem__, own))
        if self.remembered > REMEMBERED:
            self.clear()
            self.remembered = 0


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> ChunkEncoder:
    """One encoder for all tasks of a worker process."""
    return ChunkEncoder(tokenizer_json)


def pieces_of(length: int, capacity: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, class) of the pieces of a document: whole sequences, then halving shares."""
    at, share, k = 0, capacity, 0
    while at < length:
        while length - at < share:
            share, k = share >> 1, k + 1
        yield at, share, k
        at += share


class ClassBins:
    """The open sequence of each class of one worker, and the numbers of its sequences."""

    def __init__(self, worker: int, capacity: int):
        self.next_id = worker << 33
        self.capacity = capacity
        self.open: dict[int, list[list]] = {}

    def add(self, piece: list, k: int) -> list[list]:
        """Takes one piece and returns the rows of a sequence that it completes."""
        waiting = self.open.setdefault(k, [])
        waiting.append(piece)
        return self.close(k, 1 << k) if len(waiting) == 1 << k else []

    def close(self, k: int, count: int) -> list[list]:
        taken, self.open[k] = self.open[k][:count], self.open[k][count:]
        share = self.capacity >> k
        for place, piece in enumerate(taken):
            piece += [self.next_id, place * share]
        self.next_id += 1
        return taken

    def rest(self) -> Iterator[list]:
        """Sequences of the pieces left, each with a power of two of them."""
        for k in sorted(self.open):
            while self.open[k]:
                yield from self.close(k, 1 << (len(self.open[k]).bit_length() - 1))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens (a power of two).

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Each document ends with id 0, so an empty or NULL text is one token.  A NULL
    ``doc_id`` stays NULL, repeated rows are packed each on their own, other
    columns are ignored, and an empty table gives no rows.  One pass over the
    input without a shuffle; sequence ids follow the input's partitions.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    schema = pa.schema([(name, pa.int64()) for name in
                        ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])

    def pack_partition(batches):
        encoder = encoder_of(tokenizer_json)
        bins = ClassBins(TaskContext.get().partitionId(), capacity)

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

        for block in text_blocks(batches, limit=BLOCK_BYTES):
            rows = []
            texts = [t or "" for t in block.column("text").to_pylist()]
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids = memoryview(ids + b"\0\0\0\0")
                n = len(ids) // 4
                for at, length, k in pieces_of(n, capacity):
                    crc = zlib.crc32(ids[4 * at:4 * (at + length)])
                    rows += bins.add([doc_id, at, length, crc, n], k)
            if rows:
                yield table(rows)
        if rows := list(bins.rest()):
            yield table(rows)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(pack_partition, SCHEMA)
