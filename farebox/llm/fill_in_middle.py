"""Fill-in-the-middle training texts.

A text is cut at two of its unit boundaries into prefix, middle and suffix, which
are written in another order with a marker before each, so that a model learns to
write what stands between two given parts.  A unit is a run of letters A-Z or any
other single character.  The unit boundaries of a block of texts form one
compressed set, which returns both cuts of every text by rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from farebox.llm.boundaries import BoundarySet
from farebox.llm.textblocks import flat, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each byte is the last one of a unit."""
    n = len(data)
    ends = np.ones(n, bool)
    # The byte after a unit's last one starts a character, and two letters never part inside a text.
    ends[:-1] = ((data[1:] & 0xC0) != 0x80) & ~(_LETTER[data[1:]] & _LETTER[data[:-1]])
    ends[offsets[1:][offsets[1:] > 0] - 1] = True
    return ends


def cut_offsets(data: np.ndarray, offsets: np.ndarray, one: np.ndarray, other: np.ndarray):
    """Units of each text, and the byte offsets after ``one`` and ``other`` modulo one more than that, in order."""
    ends = unit_ends(data, offsets)
    boundaries = BoundarySet(ends)
    first = np.r_[0, np.cumsum(ends)][offsets]
    n = np.diff(first)
    cuts = []
    for units in np.sort([one % (n + 1), other % (n + 1)], axis=0):
        cut = offsets[:-1].copy()
        some = units > 0
        cut[some] = boundaries.select(first[:-1][some] + units[some] - 1) + 1
        cuts.append(cut)
    return n, *cuts


def rearrange(docs: DataFrame, salt: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each row's text with its middle moved to the end.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``.  Form ``psm`` is prefix, suffix, middle; ``spm`` puts the suffix
    first, for ``suffix_first_percent`` of the texts; ``plain`` is the unchanged text,
    for ``plain_percent`` of them and for every text that is empty or holds a marker,
    with NULL lengths.  Cuts and form follow from a hash of ``salt`` and ``doc_id``
    alone, so any run gives the same result.  A NULL text is empty, a NULL ``doc_id``
    counts as an empty one, repeated rows get equal results, other columns are ignored,
    and an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(salt + ":"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]

    def write(batches):
        for block in text_blocks(batches):
            data, offsets = flat(block.column("text"))
            one, other, third, fourth = (block.column(f"draw{k}").to_numpy() for k in range(4))
            n, low, high = cut_offsets(data, offsets, one, other)
            characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            text = data.tobytes()
            plain = (n == 0) | (third % 100 >= 100 - plain_percent)
            suffix_first = fourth % 100 < suffix_first_percent
            output = []
            for row, (start, a, b, end) in enumerate(zip(offsets.tolist(), low.tolist(), high.tolist(), offsets[1:].tolist())):
                whole = text[start:end]
                if plain[row] or any(marker in whole for marker in _MARKERS):
                    plain[row] = True
                    output.append(whole)
                elif suffix_first[row]:
                    output.append(b"".join([b"<S>", text[b:end], b"<P>", text[start:a], b"<M>", text[a:b]]))
                else:
                    output.append(b"".join([b"<P>", text[start:a], b"<S>", text[b:end], b"<M>", text[a:b]]))
            form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()),
                pa.array(characters[low] - characters[offsets[:-1]], pa.int64(), mask=plain),
                pa.array(characters[high] - characters[low], pa.int64(), mask=plain),
                pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *draws).mapInArrow(
        write, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "<[PSM]>", -1)
    first, second, middle = parts[1], parts[2], parts[3]
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))
