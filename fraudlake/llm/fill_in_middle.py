"""Fill-in-the-middle training texts: a middle part moves to the end, behind marks.

A text is a list of units, here its lines. Both cuts are drawn as ranks in that
list, and an indexable skip list turns a rank into a code point: each link of an
express lane knows how many units and how many code points it passes.
"""

from __future__ import annotations

import hashlib
import re
import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fraudlake.llm.texts import map_slices, text_rows

#: Links of a lane that one link of the next lane passes.
STRIDE = 8
NEWLINE = 10


class Marks(NamedTuple):
    """What stands before the three parts; no mark may begin within another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class SkipList:
    """Finds where a unit starts, given the code points of each unit, without passing all units."""

    def __init__(self, widths: np.ndarray) -> None:
        self.length = len(widths)
        self.lanes = [(np.ones(len(widths), np.int64), widths.astype(np.int64))]
        while len(self.lanes[-1][0]) > STRIDE:
            firsts = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(passed, firsts) for passed in self.lanes[-1]))

    def start(self, rank: int) -> int:
        """The code point at which unit ``rank`` starts; for the number of units, the end of the text."""
        unit = point = link = 0
        for units, points in reversed(self.lanes):
            link *= STRIDE
            while link < len(units) and unit + units[link] <= rank:
                unit, point, link = unit + int(units[link]), point + int(points[link]), link + 1
        return point


def line_widths(text: str) -> np.ndarray:
    """Code points of every line, its line feed included; what follows the last line feed is a line unless empty."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == NEWLINE) + 1
    if text and not text.endswith("\n"):
        ends = np.append(ends, len(text))
    return np.diff(ends, prepend=0)


def rearranged(text: str, key: str, rate: int, spm: int, marks: Marks) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the new text; ``key`` decides all draws."""
    lines = SkipList(line_widths(text))
    first, second, form_draw, order_draw = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    if not text or any(mark in text for mark in marks) or form_draw % 100 >= rate:
        return lines.length, "plain", None, None, text
    start, end = (lines.start(rank) for rank in sorted(draw % (lines.length + 1) for draw in (first, second)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order_draw % 100 < spm:
        return lines.length, "spm", start, end - start, f"{marks.suffix}{suffix}{marks.prefix}{prefix}{marks.middle}{middle}"
    return lines.length, "psm", start, end - start, f"{marks.prefix}{prefix}{marks.suffix}{suffix}{marks.middle}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 0, rate: int = 100, spm: int = 50, marks: Marks = Marks(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Turn ``rate`` percent of the texts into fill-in-the-middle examples.

    Returns one row per row of ``docs``: the id, ``n`` (lines), ``form``,
    ``prefix_chars``, ``middle_chars`` (code points) and ``output``. In form
    ``psm`` the order is prefix, suffix, middle; in ``spm``, which ``spm``
    percent of the examples get, suffix, prefix, middle. Other texts stay as
    they are, with form ``plain`` and no sizes: those not drawn, null texts (as
    empty ones), empty ones, and those that contain a mark. Draws depend on
    ``seed`` and the id only, so repeated ids get the same draws, and null ids
    count as one id.
    """
    if any(mark.rfind(other[0]) > 0 for mark in marks for other in marks):
        raise ValueError("a mark must not begin within another")

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        ids = part.column("id").to_pylist()
        rows = [rearranged(text, f"{seed}:{'' if key is None else key}", rate, spm, marks) for key, text in zip(ids, part.column("text").to_pylist(), strict=True)]
        columns = zip(*rows, strict=True) if rows else [()] * 5
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(column, kind) for column, kind in zip(columns, types, strict=True))], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return map_slices(text_rows(docs, id_col, text_col), work, "id long, n long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The original text of an example: its three parts in their old order."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
