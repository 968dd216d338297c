"""Finding benchmark passages in texts, also with a few edits.

By the q-gram lemma, a passage of ``m`` characters and a copy with at most ``e``
edits share at least ``m - q + 1 - e * q`` q-grams, and these lie within ``e``
diagonals of each other (place in the text minus place in the passage). Shared
q-grams are counted in overlapping bands of diagonals; bands that reach the
bound are verified by an alignment within the band. Upper and lower case count
as the same.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from fraudlake.llm.shingles import utf8
from fraudlake.llm.texts import map_slices, text_rows

#: Length of a q-gram in bytes, and edits allowed per byte of a passage.
Q, EDIT_SHARE = 12, 0.05
#: Bits that address the first, coarse test of a q-gram.
_FILTER_BITS = 20


@dataclass(frozen=True)
class Passages:
    """Benchmark passages with an index of their q-grams: sorted hashes, and where each occurs."""

    ids: np.ndarray
    texts: list[bytes]
    hashes: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    coarse: np.ndarray


def one_case(texts: pa.Array) -> pa.Array:
    """The texts in lower case, character by character; by way of upper case, so that all forms of a letter become one."""
    return pc.utf8_lower(pc.utf8_upper(texts))


def _borders(data: np.ndarray) -> np.ndarray:
    """Where characters start in UTF-8 bytes, with the end of the last."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def qgrams(data: np.ndarray) -> np.ndarray:
    """A hash for the ``Q`` bytes from each place on."""
    count = max(0, len(data) - Q + 1)
    values = np.zeros(count, np.uint64)
    for place in range(0, Q, 4):
        word = data[place : place + count].astype(np.uint32)
        for more in range(1, min(4, Q - place)):
            word |= data[place + more : place + more + count].astype(np.uint32) << np.uint32(8 * more)
        values = (values ^ word) * np.uint64(0x9E3779B97F4A7C15 + 2 * place)
        values ^= values >> np.uint64(32)
    return values


def index_passages(ids: list[int], texts: list[str]) -> Passages:
    """Index the passages that are long enough to be told from chance (three q-grams at least)."""
    stripped = one_case(pa.array([(text or "").strip() for text in texts], pa.string())).to_pylist()
    kept = [(i, text.encode()) for i, text in zip(ids, stripped, strict=True) if len(text.encode()) >= 3 * Q]
    grams = [qgrams(np.frombuffer(text, np.uint8)) for _, text in kept]
    hashes = np.concatenate(grams) if grams else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams]) if grams else np.empty(0, np.int64)
    place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.empty(0, np.int64)
    order = np.argsort(hashes, kind="stable")
    coarse = np.zeros(1 << _FILTER_BITS, bool)
    coarse[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return Passages(np.array([i for i, _ in kept], np.int64), [text for _, text in kept], hashes[order], owner[order], place[order], coarse)


def banded_distance(passage: bytes, text: bytes, start: int, edits: int) -> tuple[int, int]:
    """Least edits that turn ``passage`` into a piece of ``text`` starting within ``edits`` of ``start``, and where that ends."""
    width = 2 * edits + 1
    places = start - edits + np.arange(width)
    data = np.frombuffer(text, np.uint8)
    row = np.where((places >= 0) & (places <= len(data)), 0, edits + 1)
    steps = np.arange(width)
    for number, char in enumerate(passage):
        at = places + number
        inside = (at >= 0) & (at < len(data))
        same = inside & (data[np.clip(at, 0, max(0, len(data) - 1))] == char) if len(data) else np.zeros(width, bool)
        across = row + np.where(same, 0, 1) + np.where(inside, 0, edits + 1)
        skipped = np.append(row[1:], edits + 1) + 1
        row = np.minimum(across, skipped)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > edits:
            return edits + 1, start
    best = int(row.argmin())
    return int(row[best]), start - edits + best + len(passage)


def find_passages(data: np.ndarray, passages: Passages) -> list[tuple[int, int, int, int]]:
    """``(passage, start, end, edits)`` in bytes for every passage found in the bytes of one text, which ``one_case`` has gone over."""
    grams = qgrams(data)
    spots = np.flatnonzero(passages.coarse[(grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
    return _align(data, grams[spots], spots, passages)


def _align(data: np.ndarray, grams: np.ndarray, spots: np.ndarray, passages: Passages) -> list[tuple[int, int, int, int]]:
    low, high = np.searchsorted(passages.hashes, grams), np.searchsorted(passages.hashes, grams, side="right")
    times = high - low
    if not times.any():
        return []
    entry = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
    owner, diagonal = passages.owner[entry], np.repeat(spots, times) - passages.place[entry]
    order = np.lexsort((diagonal, owner))
    owner, diagonal = owner[order], diagonal[order]
    found = []
    for passage in np.unique(owner):
        lines = diagonal[np.searchsorted(owner, passage) : np.searchsorted(owner, passage, side="right")]
        text = passages.texts[passage]
        edits = int(EDIT_SHARE * len(text))
        bound = max(1, len(text) - Q + 1 - edits * Q)
        # A band starts at each hit and covers the diagonals that edits can reach.
        reach = np.searchsorted(lines, lines + edits, side="right") - np.arange(len(lines))
        done = -1
        for hit in np.flatnonzero(reach >= bound):
            centre = int(lines[hit + reach[hit] // 2])
            if centre > done:
                distance, end = banded_distance(text, data.tobytes(), centre, max(1, 2 * edits))
                if distance <= edits:
                    found.append((int(passages.ids[passage]), max(0, centre), end, distance))
                    done = centre + edits
    return found


def _search(passages: Passages) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        source, source_offsets = utf8(part.column("text"))
        data, offsets = utf8(one_case(part.column("text")))
        grams = qgrams(data)
        spots = np.flatnonzero(passages.coarse[(grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        grams = grams[spots]
        ranges = np.searchsorted(spots, offsets)
        rows: list[tuple[int, ...]] = []
        for row in np.flatnonzero(np.diff(ranges)):
            start, end = offsets[row], offsets[row + 1]
            mine = slice(ranges[row], ranges[row + 1])
            whole = spots[mine] + Q <= end
            found = _align(data[start:end], grams[mine][whole], spots[mine][whole] - start, passages)
            if found:
                # A letter's two cases may differ in bytes, but characters keep their number.
                here, there = _borders(data[start:end]), _borders(source[source_offsets[row] : source_offsets[row + 1]])
                rows += [(row, item, *there[np.searchsorted(here, (first, min(last, here[-1])))].tolist(), edits) for item, first, last, edits in found]
        columns = [list(column) for column in zip(*rows, strict=True)] or [[]] * 5
        ids = part.column("id").take(pa.array(columns[0], pa.int64()))
        return pa.RecordBatch.from_arrays([ids, *(pa.array(column, pa.int64()) for column in columns[1:])], ["id", "item_id", "start", "end", "edits"])

    return work


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", most_bytes: int = 64 << 20
) -> DataFrame:
    """Benchmark passages in the texts, with up to ``EDIT_SHARE`` edits per byte.

    Returns a row for each occurrence: the text's id, ``item_id``, ``start`` and
    ``end`` in UTF-8 bytes, and ``edits``, with upper and lower case as the same. The passages are searched for in rounds
    of at most ``most_bytes`` bytes, so a benchmark of any size fits each task.
    Null texts and passages under three q-grams have no occurrences.
    """
    items = benchmark.filter(benchmark[text_col].isNotNull()).select(benchmark[item_col].cast("long").alias("item"), benchmark[text_col].alias("passage"))
    rounds = max(1, -(-(items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0) // most_bytes))
    rows, found = text_rows(docs, id_col, text_col), None
    for number in range(rounds):
        part = items.filter(F.pmod(F.xxhash64("item"), F.lit(rounds)) == number).collect()
        passages = index_passages([row.item for row in part], [row.passage for row in part])
        here = map_slices(rows, _search(passages), 'id long, item_id long, start long, `end` long, edits long')
        found = here if found is None else found.union(here)
    return found.withColumnRenamed("id", id_col)
