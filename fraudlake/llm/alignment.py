"""How the tokens of two vocabularies lie over one another in the same texts.

Both vocabularies split the bytes of a text. ``merge_asof`` finds, for every
token's start, the other side's token that covers it. Both directions together
give all pairs of tokens that overlap; where two tokens start together, a group
of tokens ends on both sides.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

from fraudlake.llm.packing import PATTERN
from fraudlake.llm.texts import map_slices, sent_if_small, stored, text_rows

MARK = "▁"
#: Distinct words whose token ids a task remembers.
KEPT_WORDS = 250_000
#: Bytes that a pair of ids with its counts takes in memory.
PAIR_BYTES = 24
#: Texts with one of these cannot be encoded word by word: a space next to white space, or the mark.
_WHOLE = re.compile(rf" (\s|\Z)|{MARK}")
_BYTE = sentencepiece_model_pb2.ModelProto.SentencePiece.Type.BYTE

_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int32())])


class Vocabulary:
    """Encodes texts that begin with a space, and knows the bytes of each token."""

    def __init__(self, encode: Callable[[str], list[int]], values: list[bytes]) -> None:
        self.encode, self.values = encode, values
        self.sizes = np.array([len(value) for value in values], np.int64)
        self.spaced = np.array([value[:1] == b" " for value in values])

    def ids(self, text: str) -> np.ndarray | None:
        """The ids of a text; none if their bytes are not those of the text."""
        ids = self.encode(text)
        return np.array(ids, np.int32) if b"".join(map(self.values.__getitem__, ids)) == text.encode() else None

    def words(self, words: list[str]) -> list[bytes] | None:
        """The ids of words, each with one space before it, from a single call."""
        ids = self.ids(" " + " ".join(words))
        starts = np.flatnonzero(self.spaced[ids]).tolist() if ids is not None else []
        return [ids[start:end].tobytes() for start, end in pairwise([*starts, len(ids)])] if len(starts) == len(words) else None


def byte_level(definition: bytes) -> Vocabulary:
    """A byte-level vocabulary from the content of a ``tokenizers`` JSON file; ids must follow the order of its merges."""
    model = json.loads(definition)["model"]
    merged = [model["vocab"]["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    # Each byte is shown as a printable character: itself, or one from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(code): code for code in shown} | {chr(0x100 + i): code for i, code in enumerate(sorted(set(range(256)) - set(shown)))}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items()}
    encoding = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(encoding.encode_ordinary, sorted(ranks, key=ranks.get))


def sentence_pieces(model_file: bytes) -> Vocabulary:
    """A SentencePiece vocabulary, which adds the leading space by itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    pieces = sentencepiece_model_pb2.ModelProto.FromString(model_file).pieces
    values = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(MARK, " ").encode() for p in pieces]
    return Vocabulary(lambda text: processor.encode(text[1:]), values)


class Pair:
    """Encodes texts with both vocabularies; words that recur are looked up."""

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self.sides = (a, b)
        # Where a piece spans the space between words, they depend on their neighbours.
        self.by_word = not any(b" " in value.lstrip(b" ") for value in b.values)
        self.known: dict[str, tuple[bytes, bytes]] = {}
        # Every id as text, followed by one of the marks between ids.
        self.size = max(len(a.values), len(b.values))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids on both sides; none for empty texts and those that one side does not keep byte by byte."""
        parts = [text.split(" ") if self.by_word and text and not _WHOLE.search(f" {text}") else [] for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        found = [side.words(new) if new else [] for side in self.sides]
        if None not in found:
            self.known.update(zip(new, zip(*found, strict=True), strict=True))
        encoded = []
        for text, words in zip(texts, parts, strict=True):
            if words and None not in found:
                encoded.append(tuple(np.frombuffer(b"".join(ids), np.int32) for ids in zip(*map(self.known.__getitem__, words), strict=True)))
            else:
                ids = [side.ids(f" {text}") if text else None for side in self.sides]
                encoded.append((np.empty(0, np.int32),) * 2 if any(side is None for side in ids) else tuple(ids))
        return encoded


def _covering(starts: pd.DataFrame, tokens: pd.DataFrame) -> np.ndarray:
    """For every start, the number of the token of the same text that covers it."""
    return pd.merge_asof(starts, tokens.assign(token=np.arange(len(tokens))), on="start", by="text")["token"].to_numpy(np.int64)


def _counted_pairs(text: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, pair: Pair, texts: int) -> pa.Array:
    """Per text, the distinct pairs of linked ids and how often each is linked."""
    sizes = [len(side.values) for side in pair.sides]
    keys, links = np.unique((text * sizes[0] + ids_a) * sizes[1] + ids_b, return_counts=True)
    owner, ids = np.divmod(keys, sizes[0] * sizes[1])
    columns = [pa.array(values.astype(np.int32)) for values in (ids // sizes[1], ids % sizes[1], links)]
    ends = np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(_PAIR)))


def _written_groups(ids: list[np.ndarray], firsts: list[np.ndarray], pair: Pair, counts: np.ndarray) -> pa.Array:
    """Per text, its groups of tokens: in each the ids of one side, then those of the other."""
    place = np.concatenate([2 * np.cumsum(first) + side for side, first in enumerate(firsts)])
    order = np.argsort(place, kind="stable")
    place = place[order]
    # The mark after a token: within a side, between the sides, or at the end of a group.
    mark = np.full(len(place), 2)
    mark[:-1] = np.where(place[1:] == place[:-1], 0, 1 + place[:-1] % 2)
    written = list(map(pair.written.__getitem__, (mark * pair.size + np.concatenate(ids)[order]).tolist()))
    return pa.array(["".join(written[start:end])[:-1] for start, end in pairwise(np.append(0, np.cumsum(counts)).tolist())], pa.string())


def align(pair: Pair, encoded: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """Per text: tokens on both sides, groups, links, the groups in writing, and the counted pairs of ids."""
    texts = len(encoded)
    ids, counts, tokens = [], [], []
    for side, vocabulary in enumerate(pair.sides):
        ids.append(np.concatenate([both[side] for both in encoded] or [np.empty(0, np.int32)]))
        counts.append(np.array([len(both[side]) for both in encoded], np.int64))
        sizes = vocabulary.sizes[ids[side]]
        # Both sides have the same bytes, so places can be counted through all texts.
        tokens.append(pd.DataFrame({"start": np.cumsum(sizes) - sizes, "text": np.repeat(np.arange(texts), counts[side])}))
    over_a, over_b = _covering(tokens[0], tokens[1]), _covering(tokens[1], tokens[0])
    (start_a, text_a), (start_b, text_b) = ((side["start"].to_numpy(), side["text"].to_numpy()) for side in tokens)
    # Tokens that start together find each other in both directions and are one link.
    first_a, first_b = start_b[over_a] == start_a, start_a[over_b] == start_b
    later = ~first_b
    linked = np.append(text_a, text_b[later]), np.append(ids[0], ids[0][over_b[later]]), np.append(ids[1][over_a], ids[1][later])
    numbers = (*counts, np.bincount(text_a[first_a], minlength=texts), np.bincount(linked[0], minlength=texts))
    return [*(pa.array(values, pa.int64()) for values in numbers), _written_groups(ids, [first_a, first_b], pair, sum(counts)), _counted_pairs(*linked, pair, texts)]


@lru_cache(maxsize=1)
def _pair(a_file: bytes, b_file: bytes) -> Pair:
    """Kept between the tasks of a worker, with the words it knows."""
    return Pair(byte_level(a_file), sentence_pieces(b_file))


def aligned_tokens(docs: DataFrame, a_file: bytes, b_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a SentencePiece one (B) in every text.

    ``a_file`` is the content of a ``tokenizers`` JSON file, ``b_file`` that of a
    SentencePiece model; each text gets a space before it. Returns one row per
    row of ``docs``: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens that overlap), ``groups`` (``a1,a2|b1;a3|b2``:
    ids between the places where tokens of both sides end) and ``pairs`` (each
    linked pair of ids with its number of links in the text). Null and empty
    texts have no tokens, nor have those whose tokens give other bytes on one
    side. Repeated and null ids do no harm.
    """

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        pair = _pair(a_file, b_file)
        columns = align(pair, pair.encode(part.column("text").to_pylist()))
        return pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    schema = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<a:int,b:int,links:int>>"
    return map_slices(text_rows(docs, id_col, text_col), work, schema).withColumnRenamed("id", id_col)


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Weigh each text's links by how many texts hold the same pair of ids.

    Adds ``n_best``, the links whose pair is the most frequent one of its A id
    (ties included), and ``count_sum``, the sum over all links. The frequent
    pairs are sent to all tasks while they are few; beyond that, pairs are
    shuffled to them.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    linked = rows.select("row", F.inline("pairs"))
    counts = stored(linked.groupBy("a", "b").agg(F.count("*").alias("texts")))
    most = counts.groupBy("a").agg(F.max("texts").alias("most"))
    # Pairs of a single text count 1 without a row here, unless their A id has no better one.
    frequent = counts.join(most, "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("best")).filter("texts > 1 or best")
    weighed = linked.join(sent_if_small(frequent, F.lit(PAIR_BYTES)), ["a", "b"], "left")
    sums = weighed.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.coalesce("texts", F.lit(1))).alias("count_sum"))
    return rows.join(sums, "row", "left").drop("row", "pairs").fillna(0, ["n_best", "count_sum"])
