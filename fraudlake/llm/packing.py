"""Packing tokenised texts into training sequences of a fixed length.

Texts are cut into pieces no longer than a sequence, without loss. The pieces of
a buffer are packed by best-fit decreasing: from the longest on, each goes to
the open sequence with the least room that still takes it. A segment tree over
the possible amounts of room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from fraudlake.llm.texts import slices, text_rows

#: Tokens that a task packs at a time; bounds its memory, and far more than a sequence.
BUFFER_TOKENS = 2 << 20
#: Distinct words whose token ids a task remembers.
KEPT_WORDS = 400_000
#: How byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BestFit:
    """Sequences by the room they have left, with a segment tree for "least room of at least n"."""

    def __init__(self, length: int) -> None:
        self.size = 1 << length.bit_length()
        self.filled = bytearray(2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, room: int, sequence: int) -> None:
        self.bins[room].append(sequence)
        node = room + self.size
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` for the least room that is at least ``least``."""
        node = least + self.size
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.size
        sequence = self.bins[room].pop()
        if not self.bins[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node //= 2
                self.filled[node] = 0
        return room, sequence


def pack(lengths: list[int], length: int) -> list[list[int]]:
    """Numbers of the pieces in each sequence; every piece fits, and all are placed once."""
    fit, sequences = BestFit(length), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room, at = fit.take(lengths[piece]) or (length, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(piece)
        if room > lengths[piece]:
            fit.put(room - lengths[piece], at)
    return sequences


def byte_level_encoder(ranks_file: bytes) -> Callable[[list[str]], list[np.ndarray]]:
    """Encode texts with a byte-level vocabulary; words that recur are looked up.

    A single space always starts a new unit of ``PATTERN``, so a text without
    successive spaces can be encoded word by word.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    starts = np.zeros(max(ranks.values()) + 1, bool)
    starts[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[np.ndarray]:
        parts = [[] if "  " in text else text.split(" ")[1:] for text in texts]
        if len(known) > KEPT_WORDS:
            known.clear()
        if new := [word for word in set().union(*parts).difference(known) if word and not word[0].isspace()]:
            # In a row, each new word begins with its only token that starts with a space.
            ids = np.array(encoding.encode_ordinary(" " + " ".join(new)), np.int32)
            data, cuts = ids.tobytes(), [*(4 * np.flatnonzero(starts[ids])).tolist(), 4 * len(ids)]
            known.update(zip(new, [data[start:end] for start, end in pairwise(cuts)], strict=True))
        encoded = []
        for text, words in zip(texts, parts, strict=True):
            first = encoding.encode_ordinary(text[: text.index(" ")] if words else text)
            try:
                rest = b"".join([known[word] for word in words])
            except KeyError:  # other white space next to a space
                first, rest = encoding.encode_ordinary(text), b""
            encoded.append(np.frombuffer(np.array(first, np.int32).tobytes() + rest, np.int32))
        return encoded

    return encode


_PACKED = pa.schema([("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())), ("cu_seqlens", pa.list_(pa.int32())), ("ids", pa.binary()), ("positions", pa.binary())])


def _sequences(buffer: list[tuple[int, int, np.ndarray]], length: int, padding: int) -> pa.RecordBatch:
    """Rows of the id matrix for the pieces ``(text id, place in the text, token ids)`` of a buffer."""
    columns: list[list] = [[] for _ in _PACKED]
    for numbers in pack([len(piece[2]) for piece in buffer], length):
        pieces = [buffer[number] for number in numbers]
        sizes = [len(piece[2]) for piece in pieces]
        ids, positions = np.full(length, padding, "<i4"), np.zeros(length, "<i4")
        ids[: sum(sizes)] = np.concatenate([piece[2] for piece in pieces])
        positions[: sum(sizes)] = np.concatenate([np.arange(size) for size in sizes])
        for column, value in zip(columns, ([p[0] for p in pieces], [p[1] for p in pieces], np.cumsum([0, *sizes]), ids.tobytes(), positions.tobytes()), strict=True):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _PACKED, strict=True)], schema=_PACKED)


def packed_sequences(docs: DataFrame, ranks_file: bytes, end_of_text: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of all texts, packed into rows of ``length`` ids.

    ``ranks_file`` is the content of a byte-level vocabulary in tiktoken's format.
    Each text ends with ``end_of_text``, also an empty or null one. A row holds
    ``ids`` and ``positions`` as little-endian 32-bit integers (positions start
    again with each piece; the rest of a row is padded with ``end_of_text``),
    ``cu_seqlens`` (where pieces start and the last ends), and for each piece its
    text (``doc_ids``) and its first token's place there (``offsets``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(ranks_file)
        buffer: list[tuple[int, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for part in slices(batch):
                for key, ids in zip(part.column("id").to_pylist(), encode(part.column("text").to_pylist()), strict=True):
                    ids = np.append(ids, np.int32(end_of_text))
                    buffer += [(key, start, ids[start : start + length]) for start in range(0, len(ids), length)]
                    held += len(ids)
                if held >= BUFFER_TOKENS:
                    yield _sequences(buffer, length, end_of_text)
                    buffer, held = [], 0
        if buffer:
            yield _sequences(buffer, length, end_of_text)

    return text_rows(docs, id_col, text_col).mapInArrow(run, "doc_ids array<long>, offsets array<int>, cu_seqlens array<int>, ids binary, positions binary")
