"""Conversation repair against a plain version in Python."""

import hashlib
import random
import re

import pytest

from farebox.llm.conversations import repair, repaired_messages
from tests.llm.test_edit_auction import plain_search

_FOLLOWS = {"": "user", "s": "user", "u": "assistant", "a": "user"}
SCHEMA = "conv_id long, turn long, role string, text string, digest string, kind int, place int"


def _plain_repair(conv_id, messages):
    """Report and repaired messages of one conversation."""
    messages = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in messages]
    messages.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), hashlib.md5(m[2].encode()).digest()))
    blank = duplicate = truncated = 0
    codes, seen = [], set()
    for _, role, text in messages:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = 0
        if not visible:
            blank, fault = blank + 1, 2
        elif (role, text) in seen:
            duplicate, fault = duplicate + 1, 2
        elif visible[-1] not in ".!?":
            truncated, fault = truncated + 1, 1
        seen.add((role, text))
        codes.append(("sua".index(role[0]) if role[:1] in ("s", "u", "a") else 3) + 4 * fault)
    turns = [m[0] for m in messages if m[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    cost, audit = plain_search(bytes(codes))
    repaired, rest, last = [], iter(messages), ""
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(rest)
        if edit != "D":
            role = role if edit == "K" else _FOLLOWS[last]
            last = role[0]
            repaired.append((conv_id, len(repaired), turn, role, text, edit))
    digest = hashlib.sha256("\n".join(f"{m[3]}:{m[4]}" for m in repaired).encode()).hexdigest()
    return (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, digest), repaired


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat messages: legal, damaged, without roles, texts, turns or ids, and one of 200 messages."""
    rnd = random.Random(8)
    rows = []
    for conv_id in [None, *range(60)]:
        for k in range(rnd.randint(1, 9)):
            role = rnd.choice(["user", "assistant"]) if rnd.random() < 0.3 else ["user", "assistant"][k % 2]
            rows.append((conv_id, rnd.choice([k, k, k, k + 1, None]), rnd.choice([role] * 9 + ["system", "tool", "", None]),
                         rnd.choice(["Yes.", f"Line {k}!\n", f"é {k}?", "cut of", " \t", "", None])))
    rows += [(100, k, ["user", "assistant"][k % 2], f"Message {k % 150}" + ".,"[k % 5 == 0]) for k in range(200)]
    return rows + rows[:5]


def test_report_and_messages_match_a_plain_version(spark, conversations):
    table = spark.createDataFrame([(*row, "x", 1, 2) for row in conversations], SCHEMA)
    grouped = {}
    for conv_id, *message in conversations:
        grouped.setdefault(conv_id, []).append(message)
    reports, messages = zip(*(_plain_repair(*item) for item in grouped.items()))
    by_id = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert sorted((tuple(r) for r in repair(table).collect()), key=by_id) == sorted(reports, key=by_id)
    assert (sorted((tuple(r) for r in repaired_messages(table).collect()), key=by_id)
            == sorted((m for own in messages for m in own), key=by_id))


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair(none).collect() == [] and repaired_messages(none).collect() == []
