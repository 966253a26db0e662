"""Scores of the backoff model against a plain one over dictionaries."""

import math
import random
from collections import Counter

import pytest

from farebox.llm import katz


def plain_scores(texts: list[str], asked: list[str]) -> list[float]:
    """Katz backoff from counts of all words and bigrams; a text starts after None and ends with ''."""
    def pairs(text):
        words = [*text.lower().split(), ""]
        return list(zip([None, *words], words))

    bigrams = Counter(p for text in texts for p in pairs(text))
    unigrams, histories = Counter(), Counter()
    for (v, w), n in bigrams.items():
        unigrams[w] += n
        histories[v] += n
    one, two = (katz.discounts(Counter(c.values())) for c in (unigrams, bigrams))
    total = sum(unigrams.values()) + 1
    p = {w: one[min(n, 6)] * n / total for w, n in unigrams.items()}
    unseen = 1 - sum(p.values())
    # An end is a history of nothing, and texts start anew.
    after = {v: [(w, n) for (u, w), n in bigrams.items() if u == v] for v in histories}
    seen = {(v, w): two[min(n, 6)] * n / (histories[v] + 1) for v in after for w, n in after[v]}
    weight = {v: (1 - sum(seen[v, w] for w, _ in own)) / (1 - sum(p[w] for w, _ in own)) for v, own in after.items()}
    return [sum(math.log10(seen.get((v, w)) or weight.get(v, 1) * p.get(w, unseen)) for v, w in pairs(text)) for text in asked]


@pytest.mark.parametrize("frequent", [1e-6, 0.01, 0.05])
def test_scores_match_a_plain_model(documents, monkeypatch, frequent):
    # The bound only says where counts are kept, not which are used.
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice(["a b", "C", f"r{rnd.randint(0, 40)} s{rnd.randint(0, 9)}"]) for _ in range(30)) for _ in range(50)] + [""]
    asked = texts[:9] + ["r1 s1 never r2 r3 a", "", "s3"]
    got = {r.doc_id: r.score for r in katz.score(documents(list(enumerate(asked))), katz.train(documents(list(enumerate(texts))))).collect()}
    assert [got[i] for i in range(len(asked))] == pytest.approx(plain_scores(texts, asked))


def test_the_most_frequent_words_are_known_to_every_worker(documents, monkeypatch):
    monkeypatch.setattr(katz, "KNOWN", 12)
    rnd = random.Random(5)
    texts = [" ".join(f"w{int(rnd.paretovariate(0.7)) % 60}" for _ in range(40)) for _ in range(60)]
    model = katz.train(documents(list(enumerate(texts))))
    assert 6 < len(model.words) <= 12 and 0 < len(model.pairs) <= 12
    got = {r.doc_id: r.score for r in katz.score(documents(list(enumerate(texts))), model).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(plain_scores(texts, texts))


def test_a_small_share_of_a_large_corpus_is_enough_to_be_known():
    # Words by count: 1.7 million are met once, half a million twice, 80,000 often.
    assert katz._least({1: 1_700_000, 2: 500_000, 90: 80_000}, 100_000_000) == 2


def test_bigrams_of_a_common_word_are_stored_in_several_parts(documents, monkeypatch):
    monkeypatch.setattr(katz, "PART_TOKENS", 100)
    texts = [" ".join(f"the n{i * 20 + j}" for j in range(20)) for i in range(50)]
    model = katz.train(documents(list(enumerate(texts))))
    parts = [r.n for r in documents([]).sparkSession.read.parquet(model.bigrams).select("n").collect()]
    assert sum(parts) == len({p for text in texts for p in zip(["<", *text.split()], [*text.split(), ">"])})
    assert max(parts) < sum(parts) / 4
