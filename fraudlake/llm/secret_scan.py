"""Finding secrets in texts: by their form, and by the entropy of their characters.

Long runs of key-like characters are scanned with a sliding window. The Shannon
entropy of the window is kept up to date from character counts, one character
in and one out, and compared with a threshold for the window's character class.
An allow list takes out parts that look random but are no secrets; what is left
beside them is still scanned.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from fraudlake.llm.spans import Spans, span_columns, without_overlap
from fraudlake.llm.texts import map_slices, text_rows

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_KEYWORD = re.compile(r"[:=]")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Characters in a window, and the least entropy in bits of a secret for each character class.
WINDOW = 20
THRESHOLDS = {"hex": 2.9, "alphanumeric": 3.6, "base64": 3.8}
#: Parts of a string that are no secrets: UUIDs and placeholders.
HARMLESS = re.compile(r"(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])|examples?|samples?|placeholder|x{4,}|0{4,}|1234567", re.I)
#: Strings that are no secrets as a whole: dates and times, versions, words joined by hyphens or slashes.
ORDINARY = re.compile(r"[0-9/_+=-]++|(?:[A-Za-z]*+[0-9]{0,4}+[/_=+-]++)*+[A-Za-z]*+[0-9]{0,4}+")
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
_BITS = [0.0] + [count * math.log2(count) for count in range(1, WINDOW + 1)]


def plain_spans(text: str) -> dict[str, Spans]:
    """Secrets by form: leftmost matches per kind that do not overlap, failing ones dropped."""
    assigned = [match.span() for match in _ASSIGN.finditer(text) if len(match[1]) >= 8] if _KEYWORD.search(text) else []
    access = [match.span() for match in _ACCESS.finditer(text) if match.end() - match.start() >= 16]
    return {"assign": assigned, "access": access, "hex": [match.span() for match in _HEX.finditer(text)]}


def _random_part(value: str) -> tuple[int, int] | None:
    """From the first to the last window of ``value`` whose entropy reaches its class's threshold."""
    counts: dict[str, int] = {}
    kinds = [0, 0, 0]  # digits; letters beyond f; others
    kind = lambda char: 0 if char in "0123456789" else 2 if char in "+/_=-" else 1 if char.lower() > "f" else None
    weight, first, last = 0.0, None, 0
    for place, char in enumerate(value):
        for changed, step in ((char, 1), (value[place - WINDOW], -1)) if place >= WINDOW else ((char, 1),):
            before = counts.get(changed, 0)
            counts[changed] = before + step
            weight += (_BITS[before + step] if before + step <= WINDOW else (before + step) * math.log2(before + step)) - (_BITS[before] if before <= WINDOW else before * math.log2(before))
            if (group := kind(changed)) is not None:
                kinds[group] += step
        if place >= WINDOW - 1 and kinds[0] >= 2:
            threshold = THRESHOLDS["base64" if kinds[2] else "alphanumeric" if kinds[1] else "hex"]
            if math.log2(WINDOW) - weight / WINDOW >= threshold:
                first = place - WINDOW + 1 if first is None else first
                last = place + 1
    return None if first is None else (first, last)


def random_spans(text: str, known: dict[str, Spans]) -> dict[str, Spans]:
    """Strings that look random, without allowed ones and those known by form."""
    found = []
    for match in _CANDIDATE.finditer(text):
        value, places = match[0], range(*match.span())
        if ORDINARY.fullmatch(value):
            continue
        if harmless := [part.span() for part in HARMLESS.finditer(value)]:
            edges = [0, *(edge for span in harmless for edge in span), len(value)]
            kept = [place for start, end in zip(edges[::2], edges[1::2], strict=True) for place in range(start, end)]
            value, places = "".join(value[place] for place in kept), [match.start() + place for place in kept]
        part = _random_part(value)
        if part and not ORDINARY.fullmatch(value, *part):
            found.append((places[part[0]], places[part[1] - 1] + 1))
    return {"entropy": without_overlap(found, known)} if found else {}


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every text: one row per row of ``docs``.

    ``n_assign, n_access, n_hex`` and ``base_sha256`` tell of the matches by
    form; ``spans`` lists these and the random strings as ``kind:start:end``.
    Null and empty texts have none. Other columns of ``docs`` are left out.
    """
    schema = "id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_slices(text_rows(docs, id_col, text_col), span_columns(plain_spans, random_spans), schema).withColumnRenamed("id", id_col)


def redacted(text: Column, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of every secret; null stays null."""

    def hide(value: str | None) -> str | None:
        if value is None:
            return None
        known = plain_spans(value)
        parts, done = [], 0
        for start, end in sorted(span for spans in (*known.values(), *random_spans(value, known).values()) for span in spans):
            if start >= done:
                parts += [value[done:start], mark]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    @F.pandas_udf("string")
    def hidden(values: pd.Series) -> pd.Series:
        return values.map(hide)

    return hidden(text)
