"""Finding personal data in texts, also where it is disguised.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers as
written. Then disguises are undone: look-alike letters, invisible characters,
spelled digits, and "at" and "dot" written out. The rewritten text remembers
for each character where it came from, so that what is found in it maps back to
the source text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from fraudlake.llm.spans import Spans, span_columns, without_overlap
from fraudlake.llm.texts import map_slices, text_rows

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Spans:
    """Matches of a local part, "@" and a dotted domain, found from each "@" in linear time."""
    found, floor = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        floor = at + 1
        if domain:
            found.append((start, domain.end()))
            floor = domain.end()
        at = text.find("@", floor)
    return found


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(digit) * (1 + place % 2), 10)) for place, digit in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> dict[str, Spans]:
    """Personal data as written: leftmost matches per kind that do not overlap, failing ones dropped."""
    ips, cards, phones = [], [], []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            ips.append(match.span())
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            cards.append(match.span())
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                phones.append(match.span())
    return {"email": _emails(text), "ip": ips, "card": cards, "phone": phones}


#: Letters of other scripts that look like Latin ones, with their Latin counterparts.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХЅІЈавекморстухѕіјΑΒΕΖΗΙΚΜΝΟΡΤΥΧορν", "ABEKMHOPCTYXSIJabekmopctyxsijABEZHIKMNOPTYXopv", strict=True))
#: Digits spelled in English, German, French and Spanish.
SPELLED = {
    **dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True)),
    **dict(zip("null eins zwei drei vier fünf sechs sieben acht neun".split(), "0123456789", strict=True)),
    **dict(zip("zéro un deux trois quatre cinq six sept huit neuf".split(), "0123456789", strict=True)),
    **dict(zip("cero uno dos tres cuatro cinco seis siete ocho nueve".split(), "0123456789", strict=True)),
}
#: Top-level domains that end an address written with a bare "at" and "dot".
ENDINGS = "com|org|net|edu|gov|info|io|de|fr|es|uk|eu"

_DIGIT = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + r"|[0-9])"
_ODD = "[​-‍⁠﻿­！-～" + "".join(LOOKALIKES) + "]"
_AT = r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
_DOT = r"\s*[\[({<]\s*(?:dot|punkt|point|punto|\.)\s*[\])}>]\s*"
_WORD = r"[A-Za-z0-9-]+"
_BARE = rf"\s+at\s+{_WORD}(?:(?:\s+dot\s+|\.){_WORD})*\s+dot\s+(?:{ENDINGS})\b"
# A number of up to three digits written one by one, or of any length in figures.
_NUMBER = rf"(?:{_DIGIT}(?:[\s,-]+{_DIGIT}){{1,2}}|[0-9]++|{_DIGIT})"
_DOTTED = rf"{_NUMBER}(?:\.{_NUMBER})*(?:\s+dot\s+{_NUMBER}(?:\.{_NUMBER})*)+"
_ODDITY = re.compile(_ODD)
_BARE_DOT = re.compile(r"\sdot\s")
_WORDS = re.compile(r"\w+")
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|dot|punkt|point|punto|\.)\s*[\])}>]", re.I)
_SPELLED_OR_DIGIT = frozenset(SPELLED) | frozenset("0123456789")
_REWRITTEN = re.compile(rf"(?P<odd>{_ODD})|(?P<at>{_AT})|(?P<dot>{_DOT})|(?P<bare>{_BARE})|\b(?P<dotted>{_DOTTED})\b|\b(?P<digits>{_DIGIT}(?:[\s,-]+{_DIGIT}){{2,}})\b", re.I)
_PIECE = re.compile(rf"(?P<at>\s+at\s+)|(?P<dot>\s+dot\s+)|(?P<digit>{_DIGIT})|(?P<gap>[\s,-]+)|(?P<rest>.)", re.I | re.S)


def _disguised(text: str) -> bool:
    """Whether the text may hold anything that ``undisguise`` rewrites; cheap, as most texts do not."""
    if (not text.isascii() and _ODDITY.search(text)) or _BRACKETED.search(text):
        return True
    lower = text.lower()
    if "dot" in lower and _BARE_DOT.search(lower):
        return True
    return b"\1\1\1" in bytes(map(_SPELLED_OR_DIGIT.__contains__, _WORDS.findall(lower)))


def undisguise(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and for each of its characters where its source starts and ends."""
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def put(value: str, start: int, end: int) -> None:
        out.append(value)
        starts.append(start)
        ends.append(end)

    def copy(start: int, end: int) -> None:
        out.extend(text[start:end])
        starts.extend(range(start, end))
        ends.extend(range(start + 1, end + 1))

    done = 0
    for match in _REWRITTEN.finditer(text):
        copy(done, match.start())
        done = match.end()
        kind = match.lastgroup
        if kind == "odd":
            char = match[0]
            if "！" <= char <= "～":
                put(chr(ord(char) - 0xFEE0), match.start(), done)
            elif char in LOOKALIKES:
                put(LOOKALIKES[char], match.start(), done)
        elif kind in ("at", "dot"):
            put("@" if kind == "at" else ".", match.start(), done)
        else:
            for piece in _PIECE.finditer(text, match.start(), done):
                if piece.lastgroup in ("at", "dot"):
                    put("@" if piece.lastgroup == "at" else ".", *piece.span())
                elif kind == "bare" or piece.lastgroup == "rest":
                    copy(*piece.span())
                elif piece.lastgroup == "digit":
                    put(SPELLED.get(piece[0].lower(), piece[0]), *piece.span())
    copy(done, len(text))
    return "".join(out), starts, ends


def disguised_spans(text: str, known: dict[str, Spans]) -> dict[str, Spans]:
    """Personal data that shows only without its disguise, in places of the source text."""
    if not _disguised(text):
        return {}
    clear, starts, ends = undisguise(text)
    found = {kind: [(starts[a], ends[b - 1]) for a, b in spans if clear[a:b] != text[starts[a] : ends[b - 1]]] for kind, spans in plain_spans(clear).items()}
    added: dict[str, Spans] = {}
    # Cards last: digits after "+" are a phone number, also where they would pass for a card.
    for kind, spans in sorted(found.items(), key=lambda item: item[0] == "card"):
        added[kind] = without_overlap(spans, known | {f"+{other}": more for other, more in added.items()})
    return added


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text: one row per row of ``docs``.

    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` tell of the plain
    matches; ``spans`` lists these and the disguised ones as ``kind:start:end``.
    Null and empty texts have none. Other columns of ``docs`` are left out.
    """
    schema = "id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return map_slices(text_rows(docs, id_col, text_col), span_columns(plain_spans, disguised_spans), schema).withColumnRenamed("id", id_col)
