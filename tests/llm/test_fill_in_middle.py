"""Fill-in-the-middle texts against a plain version over regular expressions."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from farebox.llm.fill_in_middle import rearrange, restored


def _plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_the_plain_version_and_restores_every_text(documents, odd_texts):
    # Made-up texts with markers, parts of markers, digits only, emoji and line breaks.
    pairs = odd_texts + [(80, "holds <S> itself"), (81, "<P"), (82, "a<S<P M>"), (83, "😀é\n\r\n1234"), (84, "7" * 70000),
                         (85, "x" * 70000 + " y"), *[(100 + i, "één two, 3\n" * i) for i in range(60)]]
    docs = documents(pairs)
    done = rearrange(docs)
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted((tuple(r) for r in done.collect()), key=key) == sorted((_plain_version(*p) for p in pairs), key=key)
    back = done.select("doc_id", restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted((tuple(r) for r in back), key=key) == sorted(((i, t or "") for i, t in pairs), key=key)


def test_empty_table(documents):
    assert rearrange(documents([])).collect() == []


@pytest.mark.parametrize("share, kind", [(0.01, ArrayContainer), (0.5, BitmapContainer), (1.0, RunContainer)])
def test_every_kind_of_container_finds_all_members(share, kind):
    inside = np.random.default_rng(1).random(150_000) < share
    positions = BoundarySet(inside)
    assert isinstance(positions.containers[0], kind)
    assert len(positions) == inside.sum()
    assert (positions.select(np.arange(len(positions))) == np.flatnonzero(inside)).all()
