import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, tag string, row int, marks int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) pairs, with extra columns whose names the operators use themselves."""
    def make(pairs):
        rows = [(i, t, "en", "test", None if t is None else len(t), 0.5, "x", 7, None) for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: copies, shared passages, loops, empty, NULL, blank and very long ones, and a repeated row."""
    rnd = random.Random(5)
    letters = ["ab", "cd", "ef", "gh", "É", "ij", "kl"]
    word = lambda: "".join(rnd.choice(letters) for _ in range(rnd.randint(1, 4)))
    text = lambda n: "".join(word() + rnd.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))
    shared = text(40)
    long = text(6000)
    pairs = [(i, text(rnd.randint(1, 80))) for i in range(20, 40)]
    pairs += [(3, shared), (5, text(9) + shared + text(7)), (4, shared.upper()), (50, shared + shared), (51, "ha " * 70),
              (52, "ha " * 90 + shared), (60, ""), (61, None), (62, " \n\t "), (63, "a"), (70, long), (71, long[:20000]),
              (None, text(30)), (None, shared), (5, "another text under the same id"), (3, shared)]
    return pairs
