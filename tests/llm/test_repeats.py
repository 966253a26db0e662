"""Repeated text against brute force over all windows."""

import re

import pytest

from farebox.llm.line_dedup import remove_repeated_lines
from farebox.llm.substring_dedup import FMIndex, remove_repeated_words
from farebox.llm.suffix_dedup import remove_repeated_bytes
from pyspark.sql import functions as F


def ordered(documents, pairs):
    """Distinct documents in their order: by id, NULL first, then by the hash of the text."""
    rows = documents(pairs).select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).distinct().collect()
    return [(r.doc_id, r.text or "") for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.h))]


def brute(docs, split, length):
    seen, out = set(), {}
    for doc_id, text in docs:
        units = split(text)
        gone = [False] * len(units)
        for i in range(len(units) - length + 1):
            window = tuple(units[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        out[doc_id, text] = units, gone
    return out


@pytest.mark.parametrize("length", [1, 5, 20])
def test_repeated_words(documents, odd_texts, length):
    expected = brute(ordered(documents, odd_texts), lambda t: re.findall("[^\x20\x09-\x0D]+", t), length)
    want = sorted((str(i), len(u), sum(g), " ".join(w for w, x in zip(u, g) if not x)) for (i, _), (u, g) in expected.items())
    got = remove_repeated_words(documents(odd_texts), length).distinct().collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == want


@pytest.mark.parametrize("length", [7, 100])
def test_repeated_bytes(documents, odd_texts, length):
    expected = brute(ordered(documents, odd_texts), lambda t: t.encode(), length)
    want = sorted((str(i), len(u), sum(g), len(re.findall("1+", "".join("01"[x] for x in g))), bytes(b for b, x in zip(u, g) if not x))
                  for (i, _), (u, g) in expected.items())
    got = remove_repeated_bytes(documents(odd_texts), length).distinct().collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_every_row_comes_back(documents, odd_texts):
    docs = documents(odd_texts)
    assert remove_repeated_words(docs).count() == remove_repeated_bytes(docs).count() == len(odd_texts)
    assert remove_repeated_words(docs.limit(0)).count() == remove_repeated_bytes(docs.limit(0)).count() == 0


def test_backward_search_counts_occurrences():
    import numpy as np
    codes = np.random.default_rng(1).integers(1, 4, 300)
    index = FMIndex(codes)
    for pattern in ([1], [2, 3], [3, 1, 2, 1]):
        low, high = np.array([0]), np.array([index.matrix.n])
        for code in reversed(pattern):
            low, high = index.extend(np.array([code]), low, high)
        found = sum(codes[i:i + len(pattern)].tolist() == pattern for i in range(len(codes)))
        assert high[0] - low[0] == found


def test_shared_lines_are_removed_wherever_they_stand(documents):
    passage = "\n".join(f"shared line number {i} of a notice" for i in range(30))
    own = lambda k: "\n".join(f"own line {i} of text {k}" for i in range(10))
    docs = documents([(1, passage), (2, own(2) + "\n" + passage + "\n" + own(3)), (3, own(4)), (4, None), (5, ""), (6, passage)])
    cut = remove_repeated_lines(docs)
    assert cut.schema == docs.schema
    got = {r.doc_id: r.text for r in cut.collect()}
    assert got[1] == passage and got[3] == own(4) and got[4] is None and got[5] == "" and got[6] == ""
    left = got[2].split("\n")
    assert [x for x in left if x.startswith("own")] == (own(2) + "\n" + own(3)).split("\n")
    assert sum(x.startswith("shared") for x in left) < 12
    assert remove_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 4])
def test_a_repeated_row_is_not_its_own_repeat(documents, parts):
    first = "\n".join(f"line {i} of a text whose row comes twice" for i in range(20))
    docs = documents([(1, first), (1, first), (2, first), (None, first[::-1]), (None, first[::-1])]).repartition(parts)
    want = {(1, first), (2, ""), (None, first[::-1])}
    assert {(r.doc_id, r.text) for r in remove_repeated_lines(docs).collect()} == want
    assert {(r.doc_id, bytes(r.kept).decode()) for r in remove_repeated_bytes(docs).collect()} == want
    assert {(r.doc_id, r.kept) for r in remove_repeated_words(docs).collect()} == {(i, " ".join(t.split())) for i, t in want}
