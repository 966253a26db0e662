"""Repeated lines against brute force over all runs of lines."""

import random

from farebox.llm.line_dedup import remove_repeated_lines


def brute_force(texts: list[list[str]], least: int) -> dict[int, list[str]]:
    """The lines outside all runs of two or more, with ``least`` bytes, that occurred before."""
    seen, kept = set(), {}
    for i, lines in enumerate(texts):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 2, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(line.encode()) for line in run) >= least:
                    if run in seen:
                        gone.update(range(a, b))
                    seen.add(run)
        kept[i] = [line for k, line in enumerate(lines) if k not in gone]
    return kept


def test_every_repeated_run_of_lines_goes(documents):
    rnd = random.Random(8)
    own = lambda: [f"own line {rnd.random()}" for _ in range(rnd.randint(0, 4))]
    passages = [[f"line {i} of notice {k} " + "é" * rnd.choice([0, 9, 70]) for i in range(k % 5 + 2)] for k in range(40)]
    texts = []
    for i in range(120):
        texts.append(own() + rnd.choice(passages) + own() + rnd.choice(passages) + own() + ["a line alone"])
    texts += [[rnd.choice(["", "}", "x" * 30, "y" * 70]) for _ in range(25)] + ["z" * (i % 3 * 20 + 1)] for i in range(60)]
    texts += [["b" * 60] * 6, ["a"], ["", "", "b" * 60, "b" * 60, "", "c"]]
    docs = documents([(i, "\n".join(lines)) for i, lines in enumerate(texts)]).repartition(5)
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs, least=60).collect()}
    want = brute_force(texts, 60)
    for i, text in got.items():
        # A removed end leaves the break before it.
        assert text in ("\n".join(want[i]), "\n".join(want[i]) + "\n"), i


def test_short_repeats_stay(documents):
    texts = ["start\n\n\nbody one", "start\n\n\nbody two", "f(\n  a(\n    b\n  )\n)\n}\n}", "g(\n  c(\n    d\n  )\n)\n}\n}", None, ""]
    docs = documents(list(enumerate(texts)))
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == dict(enumerate(texts))
