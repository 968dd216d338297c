"""Removing passages that repeat across texts or within one, by content-defined chunks.

A gear rolling hash over the last 32 bytes decides where a chunk ends, so chunk
borders depend on the text around them only: an insertion changes the chunks it
touches and no others. Chunks are compared by a digest of the chunk and the one
before it. A passage counts as
repeated where successive chunks that all occur elsewhere add up to a minimum
length; it stays where it occurs first, in the first text that holds it, and is
cut everywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fraudlake.llm.shingles import mix, utf8
from fraudlake.llm.texts import by_ids, map_slices, slices, stored, text_rows

#: Bytes that the rolling hash covers.
WINDOW = 32
#: A chunk ends where this many bits of the rolling hash are zero: 32 bytes on average.
END_BITS = 5
#: Least length in bytes of a repeated passage, as far as whole chunks cover it.
LEAST_BYTES = 48

_RANDOM = np.random.Generator(np.random.PCG64(20260302))
_GEAR = _RANDOM.integers(0, 2**32, 256, dtype=np.uint32)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_ODD_BASE = 0x9E3779B97F4A7C15


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end in texts that lie one after another; every text ends a chunk, and no chunk ends inside a character."""
    rolling = _GEAR[data]
    step = 1
    while step < WINDOW:
        rolling[step:] += rolling[:-step] << np.uint32(step)
        step *= 2
    ends = np.flatnonzero(rolling >> np.uint32(32 - END_BITS) == 0) + 1
    # Nearer to a text's start, the hash also covers the text before it.
    ends = ends[ends - offsets[np.searchsorted(offsets, ends) - 1] >= WINDOW]
    characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ends = characters[np.searchsorted(characters, ends)]
    return np.unique(np.concatenate((ends, offsets[1:][np.diff(offsets) > 0])))


def chunk_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each chunk, from its bytes and their places in it."""
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    values = mix((_BYTE[data] + place.astype(np.uint64) * np.uint64(_ODD_BASE)))
    return mix(np.add.reduceat(values, starts)) if len(starts) else np.empty(0, np.uint64)


def _chunks(part: pa.RecordBatch) -> pa.RecordBatch:
    """Per text, the digests of its chunks and where each ends."""
    data, offsets = utf8(part.column("text"))
    ends = chunk_ends(data, offsets)
    starts = np.concatenate(([0], ends[:-1]))[: len(ends)]
    first = np.searchsorted(starts, offsets).astype(np.int32)
    digests = chunk_digests(data, starts, ends)
    # With the chunk before it in its digest, a common short chunk alone is no repeat.
    before = np.concatenate((np.zeros(1, np.uint64), digests[:-1]))[: len(digests)]
    before[first[:-1][np.diff(first) > 0]] = 0
    digests = mix(digests * np.uint64(3) + before).view(np.int64)
    places = (ends - np.repeat(offsets[:-1], np.diff(first))).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(first), pa.array(values)) for values in (digests, places)]
    return pa.RecordBatch.from_arrays([part.column("id"), *lists], ["id", "digests", "ends"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join repeated chunks of each text to passages, and cut those that an earlier text or an earlier place holds."""
    for batch in batches:
        for part in slices(batch):
            rows = []
            for row in part.to_pylist():
                data = row["text"].encode()
                known = {chunk["at"]: (chunk["first"], chunk["digest"]) for chunk in row["repeated"]}
                seen = set()
                ends = row["ends"]
                passages: list[list] = []  # start, end, removed pieces, first holders
                start, open_ = 0, None
                for at, end in enumerate(ends):
                    if at in known:
                        if open_ is None:
                            open_ = [start, end, [], set()]
                            passages.append(open_)
                        open_[1] = end
                        first, digest = known[at]
                        if first != row["id"] or digest in seen:
                            open_[2].append((start, end))
                            open_[3].add(first)
                        seen.add(digest)
                    else:
                        open_ = None
                    start = end
                passages = [p for p in passages if p[1] - p[0] >= LEAST_BYTES]
                if passages:
                    kept, done = [], 0
                    for start, end in (piece for p in passages for piece in p[2]):
                        kept.append(data[done:start])
                        done = end
                    kept.append(data[done:])
                    rows.append({
                        "id": row["id"],
                        "n_passages": len(passages),
                        "repeated_bytes": sum(p[1] - p[0] for p in passages),
                        "removed_bytes": len(data) - sum(map(len, kept)),
                        "first_ids": sorted(set().union(*(p[3] for p in passages))),
                        "text": b"".join(kept).decode(),
                    })
            yield pa.RecordBatch.from_pylist(rows, _CUT)


_CUT = pa.schema([("id", pa.int64()), ("n_passages", pa.int64()), ("repeated_bytes", pa.int64()), ("removed_bytes", pa.int64()), ("first_ids", pa.list_(pa.int64())), ("text", pa.string())])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts that hold a passage which occurs more than once, in other texts or in the same, with all but its first occurrence cut.

    Returns the id, ``n_passages``, ``repeated_bytes`` (in passages that occur
    elsewhere), ``removed_bytes``, ``first_ids`` (the texts that keep what was
    removed here) and ``text`` (what is left). Texts without repeats, null texts
    and empty ones have no row. Ids must be unique.
    """
    rows = text_rows(docs, id_col, text_col)
    chunks = stored(map_slices(rows, _chunks, "id long, digests array<long>, ends array<int>"))
    single = chunks.select("id", F.posexplode("digests").alias("at", "digest"))
    shared = single.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("times")).filter("times > 1").select("digest", "first")
    repeated = stored(single.join(shared, "digest").groupBy("id").agg(F.collect_list(F.struct("at", "first", "digest")).alias("repeated")))
    found = chunks.select("id", "ends").join(repeated, "id").join(by_ids(rows, repeated.select("id"), "left_semi"), "id").select("id", "text", "ends", "repeated")
    schema = "id long, n_passages long, repeated_bytes long, removed_bytes long, first_ids array<long>, text string"
    return found.mapInArrow(_cut, schema).withColumnRenamed("id", id_col)
