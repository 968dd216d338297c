"""SentencePiece encoding and decoding.

Every text is encoded whole by the SentencePiece library. Where no piece of the
vocabulary spans the end of a word, long texts go to it in runs of whole words,
which give the same ids and bound its memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from fraudlake.llm.texts import slices, text_rows

MARK = "▁"
#: Characters after which a run of words ends with its last word.
RUN_CHARS = 1 << 15
#: Kinds of pieces, as the protobuf numbers them.
_UNKNOWN, _CONTROL, _BYTE = 2, 3, 6
_WORD_END = re.compile("[^ ](?= )")


class PieceCodec:
    """Encodes texts with the SentencePiece library, and decodes ids by a table of its pieces.

    ``mismatches`` counts texts that the library decodes to something else.
    """

    def __init__(self, model_file: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        spec = model.normalizer_spec
        self.marked = bool(spec.add_dummy_prefix)
        plain = self.marked and not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
        self.by_word = plain and not any(re.search(f"[^{MARK}]{MARK}", piece.piece) for piece in model.pieces)
        if self.by_word:
            # Runs of words come with their own space markers.
            spec.add_dummy_prefix = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        special = {_BYTE: lambda piece: bytes([int(piece[3:5], 16)]), _CONTROL: lambda piece: b"", _UNKNOWN: lambda piece: model.trainer_spec.unk_surface.encode()}
        self.values = [special.get(piece.type, lambda text: text.replace(MARK, " ").encode())(piece.piece) for piece in model.pieces]
        self.mismatches = 0

    def _runs(self, text: str) -> Iterator[str]:
        """The text as the library gets it, cut at ends of words if it is long."""
        start = 0
        if self.by_word and text:
            text = f" {text}".replace(MARK, " ")
            while end := _WORD_END.search(text, start + RUN_CHARS):
                yield text[start : end.end()]
                start = end.end()
        yield text[start:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        return [np.concatenate([np.array(self.library.encode(run), np.int32) for run in self._runs(text)]) for text in texts]

    def is_exact(self, ids: np.ndarray, text: str) -> bool:
        """Whether ids stand for just this text; where they do not, the library has the last word."""
        found = self.decode(ids)
        if found == text:
            return True
        by_library = self.library.decode(ids.tolist())
        by_library = by_library[1:] if self.by_word and by_library.startswith(" ") else by_library
        self.mismatches += by_library != found
        return by_library == text

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for: pieces in a row, byte pieces as UTF-8, without the first marker."""
        text = b"".join(map(self.values.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.marked and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _codec(model_file: bytes) -> PieceCodec:
    """Kept between the tasks of a worker."""
    return PieceCodec(model_file)


def encoded_pieces(docs: DataFrame, model_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The SentencePiece ids of every text: one row per row of ``docs``.

    Returns the id, ``pieces`` (the ids, none for null and empty texts),
    ``n_pieces`` and ``exact`` (whether the decoded ids give the text again).
    ``model_file`` is the content of a SentencePiece model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                ids = codec.encode(texts)
                sizes = np.array([len(values) for values in ids])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.concatenate(ids)))
                exact = [codec.is_exact(values, text) for values, text in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, pa.array(sizes, pa.int64()), pa.array(exact)], ["id", "pieces", "n_pieces", "exact"])

    return text_rows(docs, id_col, text_col).mapInArrow(run, "id long, pieces array<int>, n_pieces long, exact boolean").withColumnRenamed("id", id_col)


def decoded_texts(encoded: DataFrame, model_file: bytes, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """The texts that lists of ids stand for; null lists give empty texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], np.int32)) for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select(encoded[id_col].cast("long").alias("id"), encoded[pieces_col].alias("pieces")).mapInArrow(run, "id long, text string").withColumnRenamed("id", id_col)
