"""Repair of damaged conversations.

A legal conversation is empty, or an optional system message and then user and
assistant in turns, ending with the assistant.  Blank and repeated messages are
deleted, and the cheapest further edits make the order legal (``edit_auction``).

Faults and edits are worked out on rows without texts: a message is one byte there.
The texts move once, to where their conversation's edits wait for them, and pass by in
order, so that no task ever holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from farebox.llm.edit_auction import FINE, TRUNCATED, UNFIT, cheapest_edits

#: Conversations whose edits are sought together.
GROUP = 20_000
_SPACE = " \t\n\x0b\f\r"
_FOLLOWS = {"": "user", "s": "user", "u": "assistant", "a": "user"}
_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _messages(conversations: DataFrame) -> DataFrame:
    """The messages with a digest of their text; a NULL role or text counts as one space."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                                F.unhex(F.md5(text.cast("binary"))).alias("digest"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def _fault(text: Column) -> Column:
    """'blank', 'truncated' if the last visible character ends no sentence, or NULL."""
    end = F.rtrim(text, F.lit(_SPACE))
    return F.when(end == "", "blank").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")


def find_edits(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last
    one), ``blank``, ``duplicate`` and ``truncated`` (messages by their first fault),
    ``illegal`` (neighbours in a wrong order), ``cost`` and ``audit``: K for each message
    kept, R for one with a new role, D for one deleted, I for one inserted, in order.
    """
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    faults = _messages(conversations).select("conv_id", "turn", "role", "digest", _fault(F.col("text")).alias("fault"))
    faults = faults.withColumn("fault", F.when((F.row_number().over(same) > 1) & ~F.col("fault").eqNullSafe("blank"),
                                               "duplicate").otherwise(F.col("fault")))

    def plan(batches):
        conversations = groupby(_rows(batches), key=lambda row: row[0])
        waiting, codes = [], []
        for conv_id, rows in conversations:
            counts = {"blank": 0, "duplicate": 0, "truncated": 0}
            code, first, last, distinct, illegal, before = bytearray(), None, None, 0, 0, None
            for _, turn, role, _, fault in rows:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                if fault:
                    counts[fault] += 1
                initial = role[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                kind = FINE if not fault else TRUNCATED if fault == "truncated" else UNFIT
                code.append(("sua".index(initial) if initial and initial in "sua" else 3) + 4 * kind)
            waiting.append([conv_id, last - first + 1 - distinct if distinct else 0, *counts.values(), illegal])
            codes.append(bytes(code))
            if len(codes) == GROUP:
                yield _table(waiting, codes)
                waiting, codes = [], []
        if codes:
            yield _table(waiting, codes)

    def _table(waiting, codes):
        rows = [[*row, *edits] for row, edits in zip(waiting, cheapest_edits(codes))]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), [key] + [pa.int64()] * 6 + [pa.string()])],
            ["conv_id", *_REPORT, "audit"])

    key = _arrow_type(conversations)
    return _in_order(faults).mapInArrow(
        plan, f"conv_id {_type(conversations)}, " + ", ".join(f"{name} long" for name in _REPORT) + ", audit string")


def _type(conversations: DataFrame) -> str:
    return conversations.schema["conv_id"].dataType.simpleString()


def _arrow_type(conversations: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(conversations.schema["conv_id"].dataType)


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _with_edits(conversations: DataFrame) -> DataFrame:
    """All messages in order, each conversation's after a row with its report and edits."""
    edits = find_edits(conversations).select("conv_id", F.lit(0).alias("kind"), F.col("audit").alias("text"), *_REPORT)
    return _in_order(edits.unionByName(_messages(conversations).withColumn("kind", F.lit(1)), allowMissingColumns=True),
                     "kind").select("conv_id", "kind", "turn", "role", "text", *_REPORT)


def _edited(audit: str, messages: Iterator[tuple]) -> Iterator[tuple[str, int | None, str, str]]:
    """Edit, turn, role and text of each message of the repaired conversation."""
    last = ""
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(messages)[2:5]
        if edit == "D":
            continue
        if edit != "K":
            role = _FOLLOWS[last]
        last = role[:1]
        yield edit, turn, role, text


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The messages of all repaired conversations.

    Returns ``conv_id``, ``place`` (from 0), ``turn`` (NULL for an inserted message),
    ``role``, ``text`` and ``edit`` (K, R or I).  See ``repair`` for odd input.
    """
    def write(batches):
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            audit = next(rows)[4]
            block = []
            for place, (edit, turn, role, text) in enumerate(_edited(audit, rows)):
                block.append((conv_id, place, turn, role, text, edit))
                if len(block) == 1000:
                    yield _block(block)
                    block = []
            if block:
                yield _block(block)

    def _block(rows):
        kinds = [key, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["conv_id", "place", "turn", "role", "text", "edit"])

    key = _arrow_type(conversations)
    return _with_edits(conversations).mapInArrow(
        write, f"conv_id {_type(conversations)}, place long, turn long, role string, text string, edit string")


def repair(conversations: DataFrame) -> DataFrame:
    """The report of ``find_edits`` with ``repaired_sha256``, the digest of each repaired conversation.

    The digest is over its ``role:text`` lines, joined by line breaks.  Messages
    (``conv_id``, ``turn``, ``role``, ``text``) are taken by turn, NULL first, and within a
    turn by role and a digest of their text.  A NULL role or text counts as one space, so
    such a text is blank; a role that is no system, user or assistant can't be kept;
    repeated rows are duplicates; rows without a ``conv_id`` form one conversation.
    Other columns are ignored, and an empty table gives no rows.
    """
    def summarise(batches):
        done = []
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            _, _, _, _, audit, *report = next(rows)
            digest, between = hashlib.sha256(), b""
            for _, _, role, text in _edited(audit, rows):
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            done.append((conv_id, *report, audit, digest.hexdigest()))
            if len(done) == 1000:
                yield _block(done)
                done = []
        if done:
            yield _block(done)

    def _block(rows):
        kinds = [key] + [pa.int64()] * 6 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["conv_id", *_REPORT, "audit", "repaired_sha256"])

    key = _arrow_type(conversations)
    return _with_edits(conversations).mapInArrow(
        summarise, f"conv_id {_type(conversations)}, " + ", ".join(f"{name} long" for name in _REPORT)
        + ", audit string, repaired_sha256 string")
