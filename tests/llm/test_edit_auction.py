"""Cheapest edits against a plain search over all edits."""

import random
from functools import lru_cache

import pytest

from farebox.llm import edit_auction as auction

_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_search(codes: bytes) -> tuple[int, str]:
    """The cheapest and then smallest edits by trying every edit of every message."""
    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(codes) and last in ("", "a") else []
        add = lambda cost, letter, rest: options.append((cost + rest[0], letter + rest[1]))
        if inserted < 2:
            add(3, "I", best(i, _NEXT[last], inserted + 1))
        if i < len(codes):
            role, fault = "sua?"[codes[i] % 4], codes[i] // 4
            add(4, "D", best(i + 1, last, 0))
            if fault < 2:
                add(3 + 3 * fault, "R", best(i + 1, _NEXT[last], 0))
                if role == _NEXT[last] or (role, last) == ("s", ""):
                    add(3 * fault, "K", best(i + 1, role, 0))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("part", [1, 3, 12])
def test_matches_a_plain_search(monkeypatch, part):
    monkeypatch.setattr(auction, "PART", part)
    rnd = random.Random(part)
    conversations = [b"", bytes([2]), bytes([1]), bytes([0]), bytes([3] * 5)]
    for _ in range(1500):
        usual = rnd.choice([[1, 2], [0, 1, 2, 5, 6], range(12)])
        conversations.append(bytes(rnd.choice(usual) for _ in range(rnd.randint(0, 30))))
    assert auction.cheapest_edits(conversations) == [plain_search(c) for c in conversations]
