"""Quality scores: statistics against a plain count, and accuracy on texts the model never saw."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebox.llm import quality


def _plain_statistics(text):
    data = (text or "").encode()
    words = data.translate(bytes(32 if b in (9, 10, 11, 12, 13) else b for b in range(256))).split(b" ")
    words = [w for w in words if w]
    solid = [b for b in data if b not in (9, 10, 11, 12, 13, 32)]
    letter = lambda b: b >= 128 or chr(b).isalpha()
    stops = b".,;:?'\"()-"
    n, size, letters = max(1, len(words)), max(1, len(solid)), sum(map(letter, solid))
    return [np.log1p(len(words)), len(solid) / n, letters / size, sum(65 <= b < 91 for b in solid) / max(1, letters),
            sum(48 <= b < 58 for b in solid) / size, sum(b in stops for b in solid) / size,
            sum(33 <= b < 127 and not letter(b) and not 48 <= b < 58 and b not in stops for b in solid) / size,
            len(set(words)) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            sum(not any(letter(b) or 48 <= b < 58 for b in w) for w in words) / n,
            data.count(b"\n") / n, sum(b >= 128 for b in solid) / size]


def test_statistics_match_a_plain_count(odd_texts):
    texts = [t for _, t in odd_texts] + ["A a a | | B2\n", "...", None, ""]
    found = quality.describe(pa.array(texts, pa.string()))
    assert found == pytest.approx(np.array([_plain_statistics(t) for t in texts]))


@pytest.fixture(scope="module")
def labelled_texts():
    """Made-up texts: plain sentences, and bad ones that shout, repeat a word or are full of signs."""
    rnd = random.Random(3)
    syllables = ["ba", "ko", "ri", "mu", "té", "sal", "ven"]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 4)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(rnd.randint(5, 80))]
        bad = i % 3 == 0
        if bad:
            words = rnd.choice([[w.upper() + "!!" for w in words], words[:1] * len(words), [w + "%$" for w in words]])
        rows.append((i, " ".join(words) + ".", int(not bad)))
    return rows


def test_held_out_texts_are_told_apart(spark, documents, labelled_texts):
    docs = documents([(i, t) for i, t, _ in labelled_texts] + [(None, None), (9000, ""), (9001, None), (9001, None)])
    # Labels of ids without a text, without an id, and without a label take no part.
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled_texts if i % 4] + [(7777, 1), (None, 1), (9000, None)],
                                   "doc_id long, label int")
    statistics = quality.document_statistics(docs)
    scores = quality.score(statistics, quality.train(statistics, labels)).collect()
    assert len(scores) == len(labelled_texts) + 4
    assert all(0 <= r.score <= 1 for r in scores)
    held_out = {i: y for i, _, y in labelled_texts if i % 4 == 0}
    right = sum((r.score >= 0.5) == held_out[r.doc_id] for r in scores if r.doc_id in held_out)
    assert right >= 0.95 * len(held_out)


def test_no_labels_and_no_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, label int")
    statistics = quality.document_statistics(documents([(1, "a text"), (2, None)]))
    assert [r.score for r in quality.score(statistics, quality.train(statistics, none)).collect()] == [0.5, 0.5]
    empty = quality.document_statistics(documents([]))
    assert quality.score(empty, quality.train(empty, none)).collect() == []


def test_isotonic_steps_rise_and_pool_neighbours():
    shares = quality.isotonic(np.array([1, 2, 2, 1]), np.array([0, 2, 1, 1]))
    assert shares.tolist() == [0, 0.75, 0.75, 1]


def test_random_features_approximate_the_gaussian_kernel():
    kernel = quality.random_features(np.zeros(12), np.ones(12), 20_000, 3.0)
    x = np.random.default_rng(2).normal(size=(5, 12))
    batch = pa.RecordBatch.from_arrays(list(map(pa.array, x.T)), quality.STATISTICS)
    z = kernel.of(batch)[:, 1:]
    exact = np.exp(-((x[:, None] - x[None]) ** 2).sum(-1) / (2 * 3.0**2))
    assert np.abs(z @ z.T - exact).max() < 0.05
