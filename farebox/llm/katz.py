"""A word bigram model with Katz backoff, counted and evaluated over corpora of any size.

Counts are discounted by Good-Turing, and each history's backoff weight is the
mass its discounted bigrams leave, divided by what their words have in the
unigram model, so every distribution sums to one.  Words never seen are one
class, which gets what the discounted unigrams leave.

``log p(w | v)`` is ``log a(v) + log p(w)``, plus a correction where the bigram was
seen.  The most frequent words and bigrams, a million of each at most, are known to
every worker.  All others stay in tables on shared storage.  Bigrams of frequent words
are numbers, counted and stored in packed parts; those with a rare word are few, and
their corrections are worked out once in training, with the backoff weights of rare
histories.  Texts send their keys to the parts of the tables, which send back sums per
text.  As every such key is rare, no part has a hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from farebox.llm.textblocks import LOWER, SPACED, flat, text_blocks, word_hashes, words
from farebox.workspace import Workspace

#: Counts up to this are discounted.
DISCOUNTED = 5
#: Share of all tokens from which a word or bigram may be known to every worker, and how many are at most.
FREQUENT, KNOWN = 1e-8, 1_000_000
#: Tokens of the training texts for each part of the tables that one task holds.
PART_TOKENS = 4_000_000
END, START = np.uint64(1), np.uint64(2)

_SUMS = "block long, ids array<long>, tokens array<long>, place array<int>, known array<long>, base array<double>, score array<double>"
_REQUESTS = f"{_SUMS}, shard int, n int, keys binary, places binary"
_PAIRS = "shard int, n int, keys binary, counts binary"
_ENTRIES = "shard int, n int, keys binary, counts binary, weights binary"


@dataclass
class Model:
    """The frequent part of the model, and where the tables of all counts are."""

    tokens: int                 # N
    types: int                  # V
    words: np.ndarray           # sorted hashes of frequent words; one more number stands for a text's start
    counts: np.ndarray          # of these words, then of starts
    word_discounts: np.ndarray  # by count, 1 from DISCOUNTED + 1 on
    pair_discounts: np.ndarray
    unseen: float               # probability of the class of unseen words
    backoff: np.ndarray         # log10 of a(v) by number
    pairs: np.ndarray           # sorted frequent bigrams, and their counts
    pair_counts: np.ndarray
    least: int                  # count from which words are known to every worker
    shards: int                 # parts of the tables
    unigrams: str               # key, n: all words
    bigrams: str                # all bigrams of frequent words, one packed row for each part
    corrections: str            # key, value: bigrams with a rare word; once for each rare history also itself and its backoff

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        seen = self.word_discounts[np.minimum(counts, DISCOUNTED + 1)] * counts / (self.tokens + 1)
        return np.where(counts > 0, seen, self.unseen)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))

    def pair_probability(self, history: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.pair_discounts[np.minimum(counts, DISCOUNTED + 1)] * counts / (self.counts[history] + 1)

    def shard(self, keys: np.ndarray) -> np.ndarray:
        """The part of each bigram. A history's bigrams share one, or several in proportion to its count."""
        history, word = np.divmod(keys, len(self.words) + 1)
        return (history + word % (1 + 4 * self.shards * self.counts[history] // self.tokens)) % self.shards

    def correction(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a seen bigram adds to the backed-off log10 probability."""
        history, word = np.divmod(keys, len(self.words) + 1)
        backed_off = self.backoff[history] + np.log10(self.word_probability(self.counts[word]))
        return np.log10(self.pair_probability(history, counts)) - backed_off


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Good-Turing discounts by count, from the numbers of types with each count.

    Where few types make the estimate fall outside (0, 1), it is moved inside.
    """
    n = [0, *(of_counts.get(r, 0) for r in range(1, DISCOUNTED + 2))]
    result = np.ones(DISCOUNTED + 2)
    common = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 0.0
    for r in range(1, DISCOUNTED + 1):
        if n[r] and n[r + 1] and common < 1:
            result[r] = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
    result[1:-1] = np.clip(result[1:-1], 0.1, 0.99)
    return result


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, each text's words and one end, and the n+1 bounds of the texts."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets, SPACED)
    return np.insert(word_hashes(data, starts, ends), first[1:], END), first + np.arange(len(first))


def number_of(vocabulary: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Each token's place in the sorted vocabulary, or -1."""
    if not len(vocabulary):
        return np.full(len(tokens), -1)
    # Ascending lookups are several times as fast in a large vocabulary.
    by = np.argsort(tokens)
    place = np.empty(len(tokens), np.int64)
    place[by] = np.searchsorted(vocabulary, tokens[by])
    place[place == len(vocabulary)] = 0
    return np.where(vocabulary[place] == tokens, place, -1)


def bigram_keys(vocabulary: np.ndarray, number: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's history by number, and the key of both, -1 unless both are frequent."""
    history = np.r_[-1, number[:-1]][:len(number)]
    history[bounds[:-1]] = len(vocabulary)
    return history, np.where((history >= 0) & (number >= 0), history * (len(vocabulary) + 1) + number, -1)


def open_pairs(tokens: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of tokens that form a bigram with a rare word, their histories, and hashes of both."""
    place = np.flatnonzero(keys < 0)
    history = np.roll(tokens, 1)
    history[bounds[:-1]] = START
    return place, history[place], pair_hashes(history[place], tokens[place])


def pair_hashes(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    x = history * np.uint64(0x9E3779B97F4A7C15) + word
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def _count_open(docs: DataFrame, shared) -> DataFrame:
    """The bigrams with a rare word. They meet under that word, the second if both are rare."""
    def count(batches):
        for block in text_blocks(batches):
            tokens, bounds = token_hashes(block.column("text"))
            number = number_of(shared.value.words, tokens)
            place, history, hashes = open_pairs(tokens, bounds, bigram_keys(shared.value.words, number, bounds)[1])
            _, own, n = np.unique(hashes, return_index=True, return_counts=True)
            word, history, last = tokens[place[own]], history[own], number[place[own]] < 0
            rare, other = np.where(last, word, history), np.where(last, history, word)
            yield pa.RecordBatch.from_arrays([pa.array(rare.view(np.int64)), pa.array(other.view(np.int64)), pa.array(last), pa.array(n)],
                                             ["rare", "other", "last", "n"])

    counted = (docs.select("text").mapInArrow(count, "rare long, other long, last boolean, n long").repartition("rare")
               .groupBy("rare", "last", "other").agg(F.sum("n").alias("n"))
               .withColumn("total", F.sum("n").over(Window.partitionBy("rare", "last"))))
    return counted.select(F.expr("if(last, other, rare)").alias("history"), F.expr("if(last, rare, other)").alias("word"), "n", "total")


def _weighed(rare: DataFrame, shared) -> DataFrame:
    """Bigrams with a rare word: ``seen`` is the discounted count, ``backed`` the word's own probability.

    ``number`` is that of a frequent history or -1, ``given`` what the history takes from the correction.
    """
    def weigh(batches):
        m = shared.value
        for batch in batches:
            history, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("history", "word"))
            n, total = (batch.column(c).to_numpy() for c in ("n", "total"))
            known, number = number_of(m.words, word), number_of(m.words, history)
            number[history == START] = len(m.words)
            backed = m.word_probability(np.where(known >= 0, m.counts[known], total))
            seen = m.pair_discounts[np.minimum(n, DISCOUNTED + 1)] * n
            given = np.where(number >= 0, m.backoff[number] + np.log10(m.counts[number] + 1), 0)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (history.view(np.int64), number, pair_hashes(history, word), n, seen, backed, given))],
                ["history", "number", "key", "n", "seen", "backed", "given"])

    return rare.mapInArrow(weigh, "history long, number long, key long, n long, seen double, backed double, given double")


def _corrections(weighed: DataFrame, model: Model) -> DataFrame:
    """What each bigram with a rare word adds to the backed-off probability; the bigrams of a rare history meet."""
    known = weighed.where("number >= 0").selectExpr(
        "key", "log10(seen) - log10(backed) - given as value", "cast(null as long) as history", "cast(null as double) as backoff")
    discount = F.array(*[F.lit(float(d)) for d in model.pair_discounts])[F.least("n", F.lit(DISCOUNTED + 1)).cast("int")]
    own = Window.partitionBy("history")
    met = (weighed.where("number < 0").select("history", "key", "n", "backed").repartition("history")
           .withColumn("seen", discount * F.col("n"))
           .select("history", "key", "seen", "backed", (F.sum("n").over(own) + 1).alias("total"), F.sum("seen").over(own).alias("mass"),
                   F.sum("backed").over(own).alias("taken"), F.row_number().over(own.orderBy("key")).alias("place"))
           .withColumn("backoff", F.expr("log10((1 - mass / total) / (1 - taken))")))
    return known.union(met.selectExpr("key", "log10(seen) - log10(backed) - backoff - log10(total) as value",
                                      "if(place = 1, history, null) as history", "if(place = 1, backoff, null) as backoff"))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sums of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    by = np.argsort(keys, kind="stable")
    keys, counts = keys[by], counts[by]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _partial_counts(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of a task's texts and their counts, summed over as much as it can hold."""
    held, size = [], 0
    for block in text_blocks(batches):
        held.append(np.unique(keys_of(block.column("text")), return_counts=True))
        size += len(held[-1][0])
        if size > 4_000_000:
            yield _summed(*zip(*held))
            held, size = [], 0
    if held:
        yield _summed(*zip(*held))


def _count_words(docs: DataFrame) -> DataFrame:
    def count(batches):
        for keys, counts in _partial_counts(batches, lambda text: token_hashes(text)[0].view(np.int64)):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _count_pairs(docs: DataFrame, shared) -> DataFrame:
    """All bigrams of frequent words, one packed row for each part."""
    schema = pa.schema([("shard", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])

    def packed(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        return {"shard": shard, "n": len(keys), "keys": _pack_sorted(keys), "counts": _pack(counts)}

    def pairs_of(text):
        m = shared.value
        tokens, bounds = token_hashes(text)
        keys = bigram_keys(m.words, number_of(m.words, tokens), bounds)[1]
        return keys[keys >= 0]

    def count(batches):
        for keys, counts in _partial_counts(batches, pairs_of):
            rows = [packed(shard, keys[own], counts[own]) for shard, own in _dealt(keys, shared.value.shard(keys))]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def merge(parts: pa.Table) -> pa.Table:
        rows = parts.to_pylist()
        return pa.Table.from_pylist([packed(rows[0]["shard"], *_summed(*zip(*map(_pairs, rows))))], schema=schema)

    return docs.select("text").mapInArrow(count, _PAIRS).groupBy("shard").applyInArrow(merge, _PAIRS)


def _pairs(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a packed row."""
    return _unpack_sorted(row["keys"], row["n"]), _unpack(row["counts"], row["n"], np.int64)


def _from_pairs(packed: DataFrame, columns_of, schema: str) -> DataFrame:
    """Columns made from the keys and counts of each packed row; ``schema`` names them."""
    names = [column.split()[0] for column in schema.split(", ")]

    def rows(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns_of(*_pairs(row)))], names)

    return packed.mapInArrow(rows, schema)


def _least(of_counts: dict[int, int], tokens: int) -> int:
    """The count from which keys are known to every worker."""
    least, known = max(of_counts, default=0) + 1, 0
    for n in sorted(of_counts, reverse=True):
        known += of_counts[n]
        if known > KNOWN or n < FREQUENT * tokens:
            break
        least = n
    return least


def train(docs: DataFrame) -> Model:
    """Counts the words and bigrams of every ``text``; NULL is empty text, which is one end."""
    spark = docs.sparkSession
    space = Workspace(spark, "language-model")

    def of_counts(rows: DataFrame, types: str = "1") -> dict[int, int]:
        """How many keys have each count; different counts are few, as they add up to the tokens."""
        found = rows.groupBy("n").agg(F.expr(f"sum({types})").alias("types")).toArrow()
        return dict(zip(found.column("n").to_pylist(), found.column("types").to_pylist()))

    _count_words(docs).write.parquet(space.path("words"))
    unigrams = spark.read.parquet(space.path("words"))
    total = unigrams.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                         F.coalesce(F.max(F.when(F.col("key") == int(END), F.col("n"))), F.lit(0)).alias("texts")).first()
    word_discounts = discounts(numbers := of_counts(unigrams))
    least = _least(numbers, total["n"])
    found = unigrams.where(F.col("n") >= least).select("key", "n").toArrow()
    keys, counts = found.column("key").to_numpy().view(np.uint64), found.column("n").to_numpy()
    by = np.argsort(keys)
    vocabulary, counts = keys[by], np.r_[counts[by], total["texts"]].astype(np.int64)
    lost = sum(n * r * (1 - word_discounts[r]) for r, n in numbers.items() if r <= DISCOUNTED)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total["n"] // PART_TOKENS)
    model = Model(total["n"], total["v"], vocabulary, counts, word_discounts, np.ones(DISCOUNTED + 2), (lost + 1) / (total["n"] + 1),
                  np.zeros(len(counts)), np.zeros(0, np.int64), np.zeros(0, np.int64), least, shards,
                  space.path("words"), space.path("bigrams"), space.path("corrections"))
    known = spark.sparkContext.broadcast(model)
    _count_pairs(docs, known).write.parquet(model.bigrams)
    bigrams = spark.read.parquet(model.bigrams)
    _count_open(docs, known).write.parquet(space.path("rare-bigrams"))
    rare = spark.read.parquet(space.path("rare-bigrams"))
    numbers = of_counts(_from_pairs(bigrams, lambda keys, n: np.unique(n, return_counts=True), "n long, types long"), "types")
    model.pair_discounts = discounts(Counter(numbers) + Counter(of_counts(rare)))
    least = _least(numbers, total["n"])
    shared = spark.sparkContext.broadcast(model)

    def masses(keys, n):
        m = shared.value
        history, word = np.divmod(keys, len(m.words) + 1)
        first = np.flatnonzero(np.r_[True, history[1:] != history[:-1]][:len(keys)])
        return history[first], *(np.add.reduceat(x, first) for x in (m.pair_probability(history, n), m.word_probability(m.counts[word])))

    mass = (_from_pairs(bigrams, masses, "v long, seen double, backed double")
            .groupBy("v").agg(F.sum("seen").alias("seen"), F.sum("backed").alias("backed")).toArrow())
    more = (_weighed(rare, shared).where("number >= 0").groupBy("number")
            .agg(F.sum("seen").alias("seen"), F.sum("backed").alias("backed")).toArrow())
    left, backed_off = np.ones(len(model.counts)), np.ones(len(model.counts))
    left[mass.column("v").to_numpy()] -= mass.column("seen").to_numpy()
    backed_off[mass.column("v").to_numpy()] -= mass.column("backed").to_numpy()
    v = more.column("number").to_numpy()
    left[v] -= more.column("seen").to_numpy() / (model.counts[v] + 1)
    backed_off[v] -= more.column("backed").to_numpy()
    model.backoff = np.log10(left / backed_off)
    found = _from_pairs(bigrams, lambda keys, n: (keys[n >= least], n[n >= least]), "key long, n long").toArrow()
    keys, counts = found.column("key").to_numpy(), found.column("n").to_numpy()
    model.pairs, model.pair_counts = keys[np.argsort(keys)], counts[np.argsort(keys)]
    _corrections(_weighed(rare, spark.sparkContext.broadcast(model)), model).write.parquet(model.corrections)
    return model


def _pack(values: np.ndarray) -> bytes:
    """Compressed with the first bytes of all values together, then the second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(n)


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(_unpack(data, n, np.int64), dtype=np.int64)


def _requests(model: Model, block: pa.RecordBatch, number: int) -> Iterator[dict]:
    """One row with what the frequent part says of a block's texts, which any shard passes on, then one for
    each shard with open keys."""
    tokens, bounds = token_hashes(block.column("text"))
    n = block.num_rows
    row = np.repeat(np.arange(n), np.diff(bounds))
    word = number_of(model.words, tokens)
    history, keys = bigram_keys(model.words, word, bounds)
    frequent = word >= 0
    counts = model.counts[word[frequent]]
    base = np.bincount(row[frequent], model.base(counts), n).astype(float)
    score = np.bincount(row[frequent], np.log10(model.word_probability(counts)), n).astype(float)
    score += np.bincount(row, np.where(history >= 0, model.backoff[history], 0), n)
    place = number_of(model.pairs, keys)
    met = place >= 0
    score += np.bincount(row[met], model.correction(keys[met], model.pair_counts[place[met]]), n)
    yield {"block": number, "ids": block.column("doc_id").to_pylist(), "tokens": np.diff(bounds), "place": np.arange(n),
           "known": np.bincount(row[frequent], minlength=n), "base": base, "score": score, "shard": 3 * (number % model.shards)}
    rare_pair = (keys >= 0) & ~met
    place, _, hashes = open_pairs(tokens, bounds, keys)
    for kind, own, values in ((0, row[~frequent], tokens[~frequent].view(np.int64)), (1, row[rare_pair], keys[rare_pair]),
                              (2, row[place], hashes)):
        for shard, some in _dealt(values, model.shard(values) if kind == 1 else values % model.shards):
            yield {"block": number, "shard": 3 * shard + kind, "n": len(some),
                   "keys": _pack_sorted(values[some]), "places": _pack(own[some].astype(np.int32))}


def _dealt(keys: np.ndarray, shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that keys fall to, and their places in ascending order of the keys."""
    by = np.argsort(keys)
    by = by[np.argsort(shard[by].astype(np.uint16 if shard.max(initial=0) < 1 << 16 else np.int64), kind="stable")]
    shard = shard[by]
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][:len(shard)])
    for a, b in zip(cuts, np.r_[cuts[1:], len(shard)]):
        yield int(shard[a]), by[a:b]


def _packed(entries: DataFrame, shards: int, most: int = 1_000_000) -> DataFrame:
    """Table rows (``kind``, ``key``, ``n``, ``value``), packed by shard up to ``most`` at a time."""
    def pack(batches):
        held = []

        def rows():
            kind, key, n, value = (np.concatenate(x) for x in zip(*held))
            found = []
            for k in (0, 2):
                own = np.flatnonzero(kind == k)
                for shard, some in _dealt(key[own], key[own] % shards):
                    some = own[some]
                    found.append({"shard": 3 * shard + k, "n": len(some), "keys": _pack_sorted(key[some]),
                                  "counts": _pack(n[some]), "weights": pa.compress(value[some].tobytes(), codec="zstd", asbytes=True)})
            return pa.RecordBatch.from_pylist(found, schema=schema)

        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in ("kind", "key", "n", "value")])
            if sum(len(x[0]) for x in held) >= most:
                yield rows()
                held.clear()
        if held:
            yield rows()

    schema = pa.schema([("shard", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("weights", pa.binary())])
    return entries.mapInArrow(pack, _ENTRIES)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of every row's whole text, with its end.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (additively smoothed unigrams) and ``score`` (the backoff model).
    NULL is empty text.  Repeated rows are scored alike, NULL ids stay NULL, other
    columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def ask(batches):
        for number, block in enumerate(text_blocks(batches)):
            rows = list(_requests(shared.value, block, (number << 32) + TaskContext.get().partitionId()))
            yield pa.RecordBatch.from_pylist(rows, schema=request_schema)

    lists = {"ids": pa.int64(), "tokens": pa.int64(), "place": pa.int32(), "known": pa.int64(), "base": pa.float64(), "score": pa.float64()}
    sums = [("block", pa.int64()), *((name, pa.list_(kind)) for name, kind in lists.items())]
    request_schema = pa.schema([*sums, ("shard", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("places", pa.binary())])
    asked = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(ask, _REQUESTS)

    def answer(requests: pa.Table, table: pa.Table) -> pa.Table:
        m, rows = shared.value, []
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))] + [
            (*_pairs(r), np.frombuffer(pa.decompress(r["weights"], 8 * r["n"], codec="zstd", asbytes=True)) if r["weights"] else np.zeros(0))
            for r in table.to_pylist()]
        keys, counts, values = (np.concatenate(x) for x in zip(*parts))
        if len(values):
            # A word's count and its weight as a history are rows of their own.
            keys, place = np.unique(keys, return_inverse=True)
            counts, values = np.bincount(place, counts, len(keys)).astype(np.int64), np.bincount(place, values, len(keys))
        for r in requests.to_pylist():
            if r["ids"] is not None:
                rows.append({name: r[name] for name, _ in sums})
                continue
            own, place = _unpack_sorted(r["keys"], r["n"]), _unpack(r["places"], r["n"], np.int32)
            found = number_of(keys, own)
            some, at = np.unique(place, return_inverse=True)
            met = found >= 0
            if r["shard"] % 3:
                gain = m.correction(own[met], counts[found[met]]) if r["shard"] % 3 == 1 else values[found[met]]
                rows.append({"block": r["block"], "place": some, "score": np.bincount(at[met], gain, len(some))})
            else:
                # Every word is also the history of what follows it.
                n, backoff = np.zeros(len(own), np.int64), np.zeros(len(own))
                n[met], backoff[met] = counts[found[met]], values[found[met]]
                known, base, value = (np.bincount(at, x, len(some)) for x in (n > 0, m.base(n), np.log10(m.word_probability(n)) + backoff))
                rows.append({"block": r["block"], "place": some, "known": known.astype(np.int64), "base": base, "score": value})
        return pa.Table.from_pylist(rows, schema=pa.schema(sums))

    def combine(parts: pa.Table) -> pa.Table:
        ids, tokens = (pc.list_flatten(parts.column(name)) for name in ("ids", "tokens"))

        def total(rows: pa.Table, name: str) -> np.ndarray:
            place, values = (pc.list_flatten(rows.column(c)).to_numpy() for c in ("place", name))
            return np.bincount(place, values, len(ids))

        # Bigrams add to the score only.
        words = parts.filter(pc.is_valid(parts.column("known")))
        return pa.table([ids, tokens, pa.array(total(words, "known").astype(np.int64)), pa.array(total(words, "base")),
                         pa.array(total(parts, "score"))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    # Only the rare keys are looked up here, and those of a shard meet its part of the tables.
    rare = spark.read.parquet(model.unigrams).where(F.col("n") < model.least)
    corrections = spark.read.parquet(model.corrections)
    entries = (rare.selectExpr("0 as kind", "key", "n", "0D as value")
               .union(corrections.where("history is not null").selectExpr("0 as kind", "history", "0L as n", "backoff"))
               .union(corrections.selectExpr("2 as kind", "key", "0L as n", "value")))
    pairs = spark.read.parquet(model.bigrams).selectExpr("3 * shard + 1 as shard", "n", "keys", "counts", "cast(null as binary) as weights")
    tables = _packed(entries, model.shards).union(pairs)
    answers = asked.groupBy("shard").cogroup(tables.groupBy("shard")).applyInArrow(answer, _SUMS)
    return answers.groupBy("block").applyInArrow(combine, "doc_id long, n_tokens long, n_known long, base_score double, score double")
