"""Toxicity, near-duplicates, benchmark passages, fingerprints, language model, packing and URLs."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from farebox.llm import decontaminate, imatch, katz, packing, simhash_dedup, toxicity, url_filter

LOWER = {i: i + 32 for i in range(65, 91)}


def test_simhash_groups_match_all_pairs(documents, odd_texts):
    pairs = odd_texts + [(100 + k, " ".join(["same", "words", "again"] * 60 + [str(k)] * (k % 3))) for k in range(30)]
    prints = {}
    for doc_id, text in pairs:
        w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        prints[doc_id, text] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {p: {p} for p in prints.values()}
    for a in group:
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    least = {p: min((i for (i, _), q in prints.items() if q in group[p] and i is not None), default=None) for p in group}
    got = simhash_dedup.near_duplicates(documents(pairs)).collect()
    assert sorted(map(str, ((r.doc_id, r.fingerprint, r.component_id) for r in got))) == sorted(
        str((i, f"{prints[i, t]:016x}", least[prints[i, t]])) for i, t in pairs)
    assert simhash_dedup.near_duplicates(documents([])).count() == 0


def test_simhash_of_a_long_text_needs_little_memory():
    words = [f"w{i % 150_000}" for i in range(200_000)]
    texts = pa.array(["a b", " ".join(words), None, "a b c d e"])
    tracemalloc.start()
    try:
        got = simhash_dedup.block_fingerprints(texts, shingle=4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 250 * len(words)

    hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)], np.uint64)
    want = sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
    assert got.tolist()[1:3] == [want, 0]


def test_any_four_equal_bytes_hold_a_posting():
    from itertools import combinations
    triples = [set(t) for t in simhash_dedup.position_triples()]
    assert len(triples) == 20 and all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


@pytest.mark.parametrize("pass_words", [4_000_000, 30])
def test_benchmark_passages(spark, documents, monkeypatch, pass_words):
    monkeypatch.setattr(decontaminate, "PASS_WORDS", pass_words)
    item = "one two three four five six seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame([("b", item), ("a", "Short Item"), (None, item), ("c", None), ("b", item), ("d", "...")],
                                      "item_id string, text string")
    near = item.replace("six seven", "seven six")
    docs = documents([(1, "x " + item.upper() + " y"), (2, "a short, item!"), (3, near), (4, None), (5, ""), (6, "one two three"), (1, "clean")])
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.n_near > 0, r.item_ids) for r in decontaminate.find_passages(docs, benchmark).collect())
    assert got == [(1, 1, 0, False, []), (1, 14, 12, False, ["b"]), (2, 3, 2, False, ["a"]), (3, 12, 0, True, []),
                   (4, 0, 0, False, []), (5, 0, 0, False, []), (6, 3, 0, False, [])]
    kept = decontaminate.keep_clean(docs, benchmark)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6]
    assert decontaminate.find_passages(docs, benchmark.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0


def test_proximity_does_not_depend_on_which_words_are_missing(spark, documents):
    words = [f"w{i}" for i in range(10)]
    benchmark = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    texts = {}
    for i in range(10):
        for j in range(i, 10):
            texts[10 * i + j] = " ".join("other" if k in (i, j) else w for k, w in enumerate(words))
    texts[100] = " ".join("other" if k in (1, 4, 7) else w for k, w in enumerate(words))
    texts[101] = " ".join(words)
    texts[102] = "w2 w1 w0 w5 w4 w3 w8 w7 w6 w9"
    # Alone in its block or not, a text has the same matches.
    for parts in (1, 60):
        found = decontaminate.find_passages(documents(texts.items()).repartition(parts), benchmark).collect()
        assert {r.doc_id: r.n_near for r in found} == {i: int(i not in (100, 101)) for i in texts}


def test_misspelled_terms_match_and_ordinary_words_do_not():
    lexicon = toxicity.build_lexicon(["rascal", "vill*"], frozenset({"rascals"}))
    import pyarrow as pa
    texts = ["you RASCAL", "you rascall", "you rascals", "villain", "rasal", "He said \"you rascal\" to me", "vial", None, ""]
    counts, matched = toxicity.count_matches(lexicon, pa.array(texts))
    assert counts.tolist() == [[1, 0, 0], [0, 1, 0], [0, 0, 0], [1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0], [0, 0, 0]]


def test_toxicity_on_held_out_texts(spark, documents):
    # The insults and the sentences around them are made up for this test.
    rnd = random.Random(2)
    words = ["".join(rnd.choices("aeioulmnrst", k=5)) for _ in range(400)]
    rows = []
    for i in range(900):
        text = rnd.choices(words, k=30)
        if i % 5 == 0:
            for insult in rnd.sample(["blorgface", "zumpthead", "grackwit"], 2):
                text.insert(rnd.randrange(30), insult)
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    labels = spark.createDataFrame([(i, toxic, "de", 1) for i, _, toxic in rows[:600]] + [(None, 1, "", 1), (5, None, "", 1)],
                                   "doc_id long, toxic int, text string, place int")
    model = toxicity.train(documents([r[:2] for r in rows]), labels)
    got = {r.doc_id: r.score for r in toxicity.score(documents([r[:2] for r in rows[600:]] + [(None, None)]), model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[600:]]) > 0.95 and got[None] < 0.5
    assert toxicity.keep_civil(documents([(1, "grackwit blorgface"), (2, None), (3, "")]), model).count() == 2
    nothing = toxicity.train(documents([(1, "any text")]), labels.limit(0))
    assert toxicity.score(documents([(1, "any text")]), nothing).first().score < 0.5


def test_language_model_sums_to_one_and_beats_single_words(spark, documents, monkeypatch):
    rnd = random.Random(3)
    names = ["w%d" % i for i in range(30)]
    def text():
        out = [rnd.choice(names)]
        while len(out) < 40:
            out.append(names[(names.index(out[-1]) * 7 + rnd.randint(1, 3)) % 30])
        return " ".join(out)
    texts = [(i, text()) for i in range(60)] + [(60, None), (61, ""), (61, "")]
    # A high bound sends most keys through the count tables.
    for frequent in (1e-6, 0.02):
        monkeypatch.setattr(katz, "FREQUENT", frequent)
        model = katz.train(documents(texts))
        one = {w: s for w, s in ((r.doc_id, r.score) for r in katz.score(
            documents([(k, w) for k, w in enumerate(names + ["unseen"])] + [(99, "")]), model).collect())}
        ends = {r.doc_id: r.score for r in katz.score(documents([(k, f"w3 {w}") for k, w in enumerate(names + ["unseen"])]), model).collect()}
        assert len(one) == 32 and len(ends) == 31
        probability = model.unseen + float(np.sum(model.word_probability(model.counts[:-1])))
        if frequent == 1e-6:
            assert probability == pytest.approx(1)
            history = len(model.words)
            following = np.arange(len(model.words))
            keys = history * (len(model.words) + 1) + following
            seen = dict(zip(model.pairs.tolist(), model.pair_counts.tolist()))
            total = 10 ** model.backoff[history] * (model.unseen + sum(
                float(model.word_probability(model.counts[[w]])[0]) for w in following if keys[w] not in seen))
            total += sum(float(model.pair_probability(np.array([history]), np.array([seen[k]]))[0]) for k in keys if k in seen)
            assert total == pytest.approx(1)
        fresh = katz.score(documents([(i, text()) for i in range(20)]), model).collect()
        assert all(r.score > r.base_score and r.n_tokens == 41 for r in fresh)


def test_rare_words_are_predicted_from_their_history(documents, monkeypatch):
    rnd = random.Random(4)
    texts = [(i, " ".join(rnd.choice(["a b", "c", f"r{rnd.randint(0, 40)} s{rnd.randint(0, 9)}"]) for _ in range(30))) for i in range(50)]
    fresh = documents(texts[:5] + [(100, "r1 s1 never r2 r3 a"), (101, ""), (102, "s3")])
    scores = []
    # The bound only says where counts are kept, not which are used.
    for frequent in (1e-6, 0.01, 0.05):
        monkeypatch.setattr(katz, "FREQUENT", frequent)
        scores.append({r.doc_id: r.score for r in katz.score(fresh, katz.train(documents(texts))).collect()})
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])


def test_fingerprints_of_edited_texts(documents, odd_texts):
    pairs = [(i, t) for i, t in dict(odd_texts).items() if i is not None]
    got = {r.doc_id: r for r in imatch.compare_with_edits(documents(pairs), band=(0.0, 1.0)).collect()}
    order = sorted(((i, t or "") for i, t in pairs), reverse=True)
    for k, (doc_id, text) in enumerate(order):
        n = len(text) // 3
        edited = text[:len(text) - n] + order[(k + 1) % len(order)][1][:n]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc_id].near_next <= 1
    by_text = {}
    for doc_id, text in order:
        assert by_text.setdefault(text, got[doc_id].fingerprint) == got[doc_id].fingerprint
    assert np.mean([r.near_edited for r in got.values()]) > np.mean([r.near_next for r in got.values()])
    assert imatch.compare_with_edits(documents([])).count() == 0
    assert imatch.compare_with_edits(documents([(1, "abc")])).first().edited_sha256 == hashlib.sha256(b"aba").hexdigest()


def test_packing_round_trip(documents, odd_texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    pairs = [(i, t) for i, t in enumerate([t for _, t in odd_texts] + ["<|endoftext|> a   b\n\n\nc \n", "x <|endoftext|> y",
                                                                        "one  <|endoftext|><|endoftext|>  two", "\0 \0", " x", "it's  "])]
    rows = packing.pack(documents(pairs), path, 64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in pairs:
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    assert packing.pack(documents([]), path).count() == 0


def test_url_rules_and_held_out_urls(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = ["http://A.Example.com/en/1?x=/en/", "https://www.example.com/en/", "http://example.com", "x.com/en/", None, "ftp://b.com/#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = url_filter.labelled_urls(spark)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, labelled, rules).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[2][:3] == ("example.com", "", None) and got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5] == ("b.com", "/", "com/", "allow")
    # Two of three labelled URLs train the model, the others test it.
    rows = [(i, r.url, r.blocked) for i, r in enumerate(labelled.collect())]
    table = spark.createDataFrame(rows, "page_id long, url string, blocked int")
    judged = url_filter.judge(table.where("page_id % 3 = 0"), table.where("page_id % 3 != 0"), {}).collect()
    truth = {i: "block" if b else "allow" for i, _, b in rows}
    assert np.mean([r.verdict == truth[r.page_id] for r in judged]) >= 0.75
