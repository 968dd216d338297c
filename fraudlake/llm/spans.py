"""Spans of findings in texts: (start, end) in code points, end exclusive, by kind."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable

import pyarrow as pa

Spans = list[tuple[int, int]]


def listed(found: dict[str, Spans]) -> str:
    """``kind:start:end`` for every span, by start and then in the order of the kinds."""
    rows = sorted((start, order, kind, end) for order, (kind, spans) in enumerate(found.items()) for start, end in spans)
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in rows)


def without_overlap(new: Spans, known: dict[str, Spans]) -> Spans:
    """The spans of ``new``, leftmost first, that touch neither a known span nor one another."""
    taken = sorted(span for spans in known.values() for span in spans)
    kept: Spans = []
    for start, end in sorted(new):
        at = bisect_left(taken, (end, end))
        if (not kept or kept[-1][1] <= start) and all(other[1] <= start for other in taken[max(0, at - len(known)) : at]):
            kept.append((start, end))
    return kept


def span_columns(base: Callable[[str], dict[str, Spans]], more: Callable[[str, dict[str, Spans]], dict[str, Spans]]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Work on a slice: spans of the plain patterns, and those with what the method adds."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        plain, everything = [], []
        for text in part.column("text").to_pylist():
            found = base(text)
            plain.append(found)
            added = more(text, found)
            everything.append(listed({kind: spans + added.get(kind, []) for kind, spans in found.items()} | {kind: spans for kind, spans in added.items() if kind not in found}))
        kinds = list(base(""))
        counts = [pa.array([len(found[kind]) for found in plain], pa.int64()) for kind in kinds]
        digests = [hashlib.sha256(listed(found).encode()).hexdigest() for found in plain]
        return pa.RecordBatch.from_arrays([part.column("id"), *counts, pa.array(digests, pa.string()), pa.array(everything, pa.string())], ["id", *(f"n_{kind}" for kind in kinds), "base_sha256", "spans"])

    return work
