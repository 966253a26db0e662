"""Toxicity scores from a lexicon that tolerates misspellings and tells quotation from abuse.

The lexicon is learned from labelled texts: whole words and word stems that
occur in toxic texts, in varied surroundings, and hardly ever in clean ones.
Its trie is intersected with a Levenshtein automaton once, which gives one
transition table; every word of a block of text then walks that table side by
side.  Each match counts by kind: exact, misspelled, or inside a quotation, as
the words around it show.  A small logistic regression turns the counts of a
text into its score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farebox.llm.textblocks import ALNUM, LOWER, flat, text_blocks, words

#: Shortest stem that can enter the lexicon, and shortest term whose misspellings count.
STEM_LENGTH = 4
FUZZY_LENGTH = 5
#: Words before and after a match that are searched for quotation marks.
WINDOW = 8
EXACT, MISSPELLED, QUOTED = 0, 1, 2
_OPENING = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}


@dataclass
class Lexicon:
    """Terms and the transition table of all their spellings within one edit."""

    terms: list[str]
    table: np.ndarray     # state x byte class -> state; state 0 is dead
    classes: np.ndarray   # byte -> class
    kind: np.ndarray      # state -> 0 no match, 1 exact, 2 misspelled


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray   # bias, exact, misspelled, quoted


def build_lexicon(terms: list[str], ordinary: frozenset[str] = frozenset()) -> Lexicon:
    """Compiles ``terms``; one that ends in ``*`` is a stem and matches any ending.

    A misspelling is one byte inserted, left out or replaced after the first
    byte.  A spelling in ``ordinary`` is a word of its own and no misspelling.
    """
    nodes: list[dict[int, int]] = [{}]
    final: dict[int, str] = {}
    for term in terms:
        node, stem = 0, term.endswith("*")
        for byte in term.rstrip("*").encode():
            if byte not in nodes[node]:
                nodes.append({})
                nodes[node][byte] = len(nodes) - 1
            node = nodes[node][byte]
        final[node] = "stem" if stem else "word" if len(term) >= FUZZY_LENGTH else "short"
    avoided: list[dict[int, int]] = [{}]
    whole = set()
    for word in ordinary:
        node = 0
        for byte in word.encode():
            if byte not in avoided[node]:
                avoided.append({})
                avoided[node][byte] = len(avoided) - 1
            node = avoided[node][byte]
        whole.add(node)

    alphabet = sorted({b for n in [*nodes, *avoided] for b in n})
    classes = np.zeros(256, np.int64)
    classes[alphabet] = np.arange(1, len(alphabet) + 1)

    def closed(pairs: set) -> frozenset:
        """With the nodes reached by leaving out one byte of a term."""
        return frozenset(pairs | {(m, 1) for n, edits in pairs if not edits and n for m in nodes[n].values()})

    def step(state: tuple, byte: int | None) -> tuple:
        pairs, other = state
        new = set()
        for node, edits in pairs:
            if byte in nodes[node]:
                new.add((nodes[node][byte], edits))
            if not edits and node:
                new.add((node, 1))
                new.update((m, 1) for m in nodes[node].values())
        return closed(new), avoided[other].get(byte, -1) if other >= 0 else -1

    def kind_of(state: tuple) -> int:
        pairs, other = state
        found = {edits for node, edits in pairs if final.get(node) in (("word",) if edits else ("word", "short", "stem"))}
        return 1 if 0 in found else 2 if found and other not in whole else 0

    def has_stem(state: tuple) -> bool:
        return any(not edits and final.get(node) == "stem" for node, edits in state[0])

    # State 1 takes every ending after a stem; state 2 starts.
    start = (frozenset({(0, 0)}), 0)
    number, queue = {start: 2}, [start]
    rows, kinds = {}, {0: 0, 1: 1}
    for state in queue:
        row = np.zeros(len(alphabet) + 1, np.int32)
        kinds[number[state]] = kind_of(state)
        for i, byte in enumerate([None, *alphabet]):
            after = step(state, byte)
            if has_stem(after):
                row[i] = 1
            elif after[0]:
                if after not in number:
                    number[after] = len(number) + 2
                    queue.append(after)
                row[i] = number[after]
        rows[number[state]] = row
    table = np.zeros((len(number) + 2, len(alphabet) + 1), np.int32)
    table[1] = 1
    for k, row in rows.items():
        table[k] = row
    return Lexicon(list(terms), table, classes, np.array([kinds[k] for k in range(len(table))], np.int8))


def match_words(lexicon: Lexicon, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the words that match, and whether each is misspelled."""
    found, kinds = [], []
    active = np.arange(len(starts))
    states = np.full(len(starts), 2, np.int32)
    at = 0
    while len(active):
        over = starts[active] + at >= ends[active]
        if over.any():
            done, how = active[over], lexicon.kind[states[over]]
            found.append(done[how > 0])
            kinds.append(how[how > 0])
            active, states = active[~over], states[~over]
        states = lexicon.table[states, lexicon.classes[data[starts[active] + at]]]
        stem = states == 1
        found.append(active[stem])
        kinds.append(np.ones(stem.sum(), np.int8))
        alive = states > 1
        active, states, at = active[alive], states[alive], at + 1
    found, kinds = np.concatenate(found or [active]), np.concatenate(kinds or [active])
    order = np.argsort(found)
    return found[order], kinds[order] == 2


def is_quoted(before: str, after: str) -> bool:
    """Whether a quotation opens in the text before a match and closes in the text after it."""
    for opening, closing in _OPENING.items():
        if opening == closing:
            if before.count(opening) % 2 and closing in after:
                return True
        elif before.rfind(opening) > before.rfind(closing) and closing in after:
            return True
    return False


def count_matches(lexicon: Lexicon, column: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
    """Per text the number of exact, misspelled and quoted matches, and the matched words."""
    data, offsets = flat(column)
    lower = LOWER[data]
    starts, ends, first = words(lower, offsets, ALNUM)
    hits, misspelled = match_words(lexicon, lower, starts, ends)
    rows = np.searchsorted(first, hits, "right") - 1
    counts = np.zeros((len(column), 3), np.int64)
    matched: list[list[str]] = [[] for _ in range(len(column))]
    text = data.tobytes()
    for hit, row, fuzzy in zip(hits.tolist(), rows.tolist(), misspelled.tolist()):
        low, high = max(hit - WINDOW, first[row]), min(hit + WINDOW, first[row + 1] - 1)
        # One byte more on either side, for a mark at the window's edge.
        before = text[max(starts[low] - 3, offsets[row]):starts[hit]].decode("utf-8", "ignore")
        after = text[ends[hit]:min(ends[high] + 3, offsets[row + 1])].decode("utf-8", "ignore")
        counts[row, QUOTED if is_quoted(before, after) else MISSPELLED if fuzzy else EXACT] += 1
        matched[row].append(text[starts[hit]:ends[hit]].decode("utf-8", "replace"))
    return counts, matched


def probabilities(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(weights[0] + np.log1p(counts) @ weights[1:])))


def _fit(counts: np.ndarray, toxic: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Logistic regression with a small penalty; more matches never lower a score."""
    x = np.c_[np.ones(len(counts)), np.log1p(counts)]
    weights = np.array([-2.0, 2.0, 1.0, 0.0])
    for _ in range(steps if len(counts) else 0):
        error = 1 / (1 + np.exp(-x @ weights)) - toxic
        weights -= 0.5 * (x.T @ error / len(x) + 0.0005 * weights * [0, 1, 1, 1])
        weights[1:] = np.maximum(weights[1:], 0)
    return weights


def _term_rows(batches):
    """From texts with ``toxic``: terms with one word before them per toxic text, and counts over clean texts."""
    for block in text_blocks(batches):
        data, offsets = flat(block.column("text"))
        data = LOWER[data]
        starts, ends, first = words(data, offsets, ALNUM)
        text = data.tobytes()
        names, contexts, clean = [], [], Counter()
        for row, toxic in enumerate(block.column("toxic").to_pylist()):
            own, previous = {}, ""
            for i in range(first[row], first[row + 1]):
                word = text[starts[i]:ends[i]].decode("utf-8", "replace")
                if len(word) >= STEM_LENGTH and word not in own:
                    own[word] = previous
                    for n in range(STEM_LENGTH, len(word) + 1):
                        own.setdefault(word[:n] + "*", previous)
                previous = word
            if toxic:
                names += own
                contexts += own.values()
            else:
                clean.update(own.keys())
        yield pa.RecordBatch.from_arrays([
            pa.array(names + list(clean), pa.string()),
            pa.array(contexts + [None] * len(clean), pa.string()),
            pa.array([0] * len(names) + list(clean.values()), pa.int64())], ["term", "context", "clean"])


def learn_terms(labelled: DataFrame, n_toxic: int, n_clean: int, least: int = 3) -> tuple[list[str], frozenset[str]]:
    """The lexicon's terms, and clean words that are no misspellings of them.

    A term must stand after ``least`` different words in as many toxic texts (2 %
    of them if that is more), so copies of one text count once, and be at least
    20 times as frequent there as in clean texts.  Both results are bounded by the
    number and length of the labelled texts.
    """
    found = (labelled.mapInArrow(_term_rows, "term string, context string, clean long")
             .groupBy("term").agg(F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")))
    needed = max(least, n_toxic // 50)
    rate = 20 * n_toxic / max(1, n_clean)
    rows = found.where((F.col("toxic") >= needed) & (F.col("toxic") >= rate * F.col("clean"))).collect()
    toxic = {r["term"]: r["toxic"] for r in rows}
    chosen: dict[str, int] = {}
    for term in sorted(toxic, key=lambda t: (len(t.rstrip("*")), t.endswith("*"), -toxic[t], t)):
        # A longer term replaces its stem if it explains most of the stem's texts.
        stems = [term.rstrip("*")[:n] + "*" for n in range(STEM_LENGTH, len(term.rstrip("*")) + 1)]
        held = next((s for s in stems if s in chosen and s != term), None)
        if term.endswith("*") and toxic[term] < 1.5 * chosen.get(term[:-1], 0):
            continue
        if held is None:
            chosen[term] = toxic[term]
        elif toxic[term] >= 0.7 * chosen[held]:
            del chosen[held]
            chosen[term] = toxic[term]
    terms = sorted(chosen)
    near = build_lexicon(terms)

    def near_clean(batches):
        for block in text_blocks(batches):
            data, offsets = flat(block.column("text"))
            data = LOWER[data]
            starts, ends, _ = words(data, offsets, ALNUM)
            hits, fuzzy = match_words(near, data, starts, ends)
            text = data.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(
                sorted({text[starts[i]:ends[i]].decode("utf-8", "replace") for i in hits[fuzzy]}), pa.string())], ["word"])

    ordinary = (labelled.where("toxic = 0").select("text").mapInArrow(near_clean, "word string")
                .distinct().collect())
    return terms, frozenset(r["word"] for r in ordinary)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> Model:
    """Learns from texts (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``: 0 or 1).

    It takes ``most_rows`` labelled texts at most.  The sample is fixed by a hash of
    ``doc_id``, a quarter of it toxic where the labels hold as many.  Half of it gives
    the lexicon, the other half the weights.  Rows without a label or an id are left
    out, and of texts that share an id the first in order counts; without labelled
    rows no word is toxic.
    """
    # Ids are matched first, so that only the sampled texts ever move.
    known = (labels.where("toxic is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
             .select("doc_id", F.col("toxic").cast("int").alias("toxic"),
                     F.xxhash64(F.lit("sample"), "doc_id").alias("place")))
    toxic, clean = (known.where(f"toxic = {k}").orderBy("place").limit(n)
                    for k, n in ((1, most_rows // 4), (0, most_rows - most_rows // 4)))
    sample = (docs.select("doc_id", "text").join(F.broadcast(toxic.union(clean)), "doc_id")
              .groupBy("doc_id", "place", "toxic").agg(F.min("text").alias("text")).persist())
    try:
        for_terms, for_weights = sample.where("place % 2 = 0"), sample.where("place % 2 != 0")
        n = {r["toxic"]: r["count"] for r in for_terms.groupBy("toxic").count().collect()}
        terms, ordinary = learn_terms(for_terms.select("text", "toxic"), n.get(1, 0), n.get(0, 0))
        lexicon = build_lexicon(terms, ordinary)

        def features(batches):
            for block in text_blocks(batches):
                counts, _ = count_matches(lexicon, block.column("text"))
                yield pa.RecordBatch.from_arrays([*map(pa.array, counts.T), block.column("toxic")],
                                                 ["exact", "misspelled", "quoted", "toxic"])

        rows = (for_weights.select("text", "toxic")
                .mapInArrow(features, "exact long, misspelled long, quoted long, toxic int").collect())
    finally:
        sample.unpersist()
    table = np.array(rows, float).reshape(-1, 4)
    return Model(lexicon, _fit(table[:, :3], table[:, 3]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``matches`` (the matched words) of every row's whole text.

    NULL and empty texts have no matches and get the score of such texts.
    Repeated rows are scored alike, other columns are ignored, and an empty
    table gives no rows.
    """
    def score_batches(batches):
        for block in text_blocks(batches):
            counts, matched = count_matches(model.lexicon, block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(probabilities(model.weights, counts)),
                 pa.array(matched, pa.list_(pa.string()))], ["doc_id", "score", "matches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score_batches, f"doc_id {kind}, score double, matches array<string>")


def keep_civil(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose score is below ``threshold``."""
    def keep(batches):
        for block in text_blocks(batches):
            counts, _ = count_matches(model.lexicon, block.column("text"))
            yield block.filter(pa.array(probabilities(model.weights, counts) < threshold))

    return docs.mapInArrow(keep, docs.schema)
