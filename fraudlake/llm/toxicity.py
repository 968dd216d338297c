"""A toxicity score from class-conditional Kneser-Ney language models.

Two models give the probability of each word after the word before it, in toxic
and in ordinary texts. Each subtracts a discount from the counts of word pairs
and gives the freed mass to the words of its class, counted by how many
different words they follow. Their discount in turn goes to a distribution that
both classes share: in how many texts of the whole corpus a word occurs. So rare
expressions say little, however they are spread over the labelled texts. A
text's score is the difference of its two log-likelihoods per word, calibrated
to a probability on labelled texts that the models have not counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fraudlake.llm.shingles import mix, word_hashes
from fraudlake.llm.texts import map_slices, sent_if_small, slices, text_rows

#: Absolute discount of counts where too few of them are 1 and 2 to estimate it.
DISCOUNT = 0.75
#: Labelled texts that the models are fitted to, about; with more labels, an even sample by hashed id.
FITTED_TEXTS = 10_000
#: Parts of the labelled texts that are set aside in turn for the calibration.
PARTS = 4
#: Word pairs whose probabilities are worked out at once.
BLOCK_PAIRS = 1 << 18
#: Bytes of a label and its id.
LABEL_BYTES = 12
#: A word this much likelier (natural logarithm) in toxic texts, whatever stands before it, is a strong sign by what exceeds this.
STRONG = 2.5
#: What stands before the first word of a text.
START = np.uint64(1)
#: Text punctuation that is no part of a word.
_PUNCTUATION = r"[!-/:-@\[-`{-~¡¿«»„“”‚‘’…]+"
#: What a text is scored by.
SIGNALS = "id long, mean double, share double, strong double"


@dataclass(frozen=True)
class LanguageModels:
    """Log-probability differences (toxic less ordinary), looked up by sorted hashes.

    ``after`` is what a word adds to the difference of an unknown successor.
    """

    words: np.ndarray
    differences: np.ndarray
    after: np.ndarray
    pairs: np.ndarray
    pair_differences: np.ndarray

    def score(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The difference for every word of some texts, after the word before it and alone.

        Words of no labelled text count for neither class.
        """
        if not len(self.words):
            return np.zeros(len(words)), np.zeros(len(words))
        at, known = _find(self.words, words)
        alone = np.where(known, self.differences[at], 0)
        before = _before(words, starts)
        context, known_context = _find(self.words, before)
        backed_off = alone + np.where(known & known_context, self.after[context], 0)
        pair, known_pair = _find(self.pairs, _pair(before, words))
        return np.where(known_pair, self.pair_differences[pair], backed_off), alone


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the weights of the calibration."""

    models: LanguageModels
    weights: tuple[float, ...]


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values stand in a sorted table, and whether they do."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _before(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The word before each word of some texts."""
    before = np.roll(words, 1)
    before[starts[:-1][starts[:-1] < starts[1:]]] = START
    return before


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _words(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text", F.regexp_replace(F.lower("text"), _PUNCTUATION, " "))


def _word_lists(part: pa.RecordBatch) -> pa.RecordBatch:
    """Each labelled text as the hashes of its words."""
    words, starts = word_hashes(part.column("text"))
    lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(words.view(np.int64)))
    return pa.RecordBatch.from_arrays([lists, part.column("toxic"), part.column("part")], ["words", "toxic", "part"])


@dataclass(frozen=True)
class LabelledTexts:
    """The sample of labelled texts that the models are fitted to: word hashes one after another, and where each text starts."""

    words: np.ndarray
    starts: np.ndarray
    toxic: np.ndarray
    part: np.ndarray

    def of_part(self, number: int) -> LabelledTexts:
        chosen = self.part == number
        lengths = np.diff(self.starts)
        return LabelledTexts(self.words[np.repeat(chosen, lengths)], np.concatenate(([0], np.cumsum(lengths[chosen]))), self.toxic[chosen], self.part[chosen])


def _collected(labelled: DataFrame) -> LabelledTexts:
    """The words of all given texts; there are about ``FITTED_TEXTS`` of them, whatever the size of the corpus."""
    rows = map_slices(labelled.select("text", "toxic", "part"), _word_lists, "words array<long>, toxic int, part int").toArrow()
    lists = [chunk for chunk in rows.column("words").chunks if len(chunk)]
    words = np.concatenate([chunk.flatten().to_numpy() for chunk in lists] or [np.empty(0, np.int64)])
    lengths = np.concatenate([chunk.value_lengths().to_numpy() for chunk in lists] or [np.empty(0, np.int64)])
    return LabelledTexts(words.view(np.uint64), np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), rows.column("toxic").to_numpy(), rows.column("part").to_numpy())


@dataclass(frozen=True)
class PairCounts:
    """How often each word pair occurs in each class and part of the labelled texts, and in how many texts of the whole corpus each word does.

    A pair is the places of both words in the sorted ``vocabulary``, in one
    number. ``rows`` has the place in the sorted ``pairs`` that each of the ``counts`` belongs to.
    """

    vocabulary: np.ndarray
    texts: np.ndarray
    pairs: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    toxic: np.ndarray
    part: np.ndarray

    def of_class(self, toxic: int, without: int | None) -> np.ndarray:
        """Occurrences of each pair in the texts of a class, one part left out."""
        chosen = self.toxic == toxic
        if without is not None:
            chosen &= self.part != without
        return np.bincount(self.rows[chosen], self.counts[chosen], len(self.pairs)).astype(np.int32)


def _pair_counts(docs: DataFrame, sample: LabelledTexts) -> PairCounts:
    """Count the word pairs of the sample, and the texts of ``docs`` with each of its words."""
    vocabulary = np.union1d(sample.words, START)
    texts = np.zeros(len(vocabulary), np.int64)
    shared = docs.select("text").mapInArrow(_texts_with(vocabulary), "word int, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).toArrow()
    texts[shared.column("word").to_numpy()] = shared.column("texts").to_numpy()
    # One number for both words, the class and the part, sorted in place: the sample is the largest thing in memory.
    found = np.searchsorted(vocabulary, _before(sample.words, sample.starts))
    found *= len(vocabulary)
    found += np.searchsorted(vocabulary, sample.words)
    found *= 2 * PARTS
    found += np.repeat((sample.toxic * PARTS + sample.part).astype(np.int8), np.diff(sample.starts))
    found.sort()
    first = np.flatnonzero(np.diff(found, prepend=-1))
    counts, found = np.diff(first, append=len(found)).astype(np.int32), found[first]
    group = (found % (2 * PARTS)).astype(np.int8)
    found //= 2 * PARTS
    new = np.diff(found, prepend=-1) > 0
    before, word = np.divmod(found[new], len(vocabulary))
    return PairCounts(vocabulary, texts, before << 32 | word, np.cumsum(new, dtype=np.int32) - 1, counts, group // PARTS, group % PARTS)


def _texts_with(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many texts of a task each word of a sorted vocabulary occurs, by its place there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch):
                words, starts = word_hashes(part.column("text"))
                at, known = _find(vocabulary, words)
                owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
                np.add.at(texts, np.unique(owner[known] * len(vocabulary) + at[known]) % len(vocabulary), 1)
        met = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(texts[met])], ["word", "texts"])

    return count


def _discount(counts: np.ndarray) -> float:
    """The usual estimate of a discount: the share of ones among ones and twice the twos."""
    ones, twos = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return ones / (ones + 2 * twos) if ones and twos else DISCOUNT


def _language_models(found: PairCounts, without: int | None = None) -> LanguageModels:
    """Both models from the pairs of all parts, or of all but one."""
    size = len(found.vocabulary)
    classes = [found.of_class(toxic, without) for toxic in (1, 0)]
    if not all(counts.any() for counts in classes):
        return LanguageModels(*(np.empty(0, kind) for kind in (np.uint64, np.float32, np.float32, np.uint64, np.float32)))
    met = classes[0] + classes[1] > 0
    before, word = (found.pairs[met] >> 32).astype(np.int32), (found.pairs[met] & 0xFFFFFFFF).astype(np.int32)
    known = np.bincount(word, minlength=size) > 0
    texts = np.where(known, found.texts, 0)
    differences, after, pair_differences = np.zeros(size), np.zeros(size), np.zeros(len(word))
    for sign, counts in zip((1, -1), classes, strict=True):
        counts = counts[met]
        seen = counts > 0
        total, successors = np.bincount(before, counts, size), np.bincount(before[seen], minlength=size)
        # How many different words stand before each word.
        kinds = np.bincount(word[seen], minlength=size)
        discount, word_discount = _discount(counts), _discount(kinds)
        left = np.where(total > 0, discount * successors / np.maximum(total, 1), 1)
        alone = (np.maximum(kinds - word_discount, 0) + word_discount * np.count_nonzero(kinds) * texts / texts.sum()) / kinds.sum()
        for start in range(0, len(word), BLOCK_PAIRS):
            at = slice(start, start + BLOCK_PAIRS)
            first, second = before[at], word[at]
            pair_differences[at] += sign * np.log(np.maximum(counts[at] - discount, 0) / np.maximum(total[first], 1) + left[first] * alone[second])
        differences[known] += sign * np.log(alone[known])
        after += sign * np.log(left)
    keys = _pair(found.vocabulary[before], found.vocabulary[word])
    order = np.argsort(keys)
    known[before] = True
    return LanguageModels(found.vocabulary[known], differences[known].astype(np.float32), after[known].astype(np.float32), keys[order], pair_differences[order].astype(np.float32))


def _text_signals(models: LanguageModels, words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Per text: the log-likelihood difference per word, and the strong signs per word and in all."""
    found, alone = models.score(words, starts)
    sums = [np.concatenate(([0.0], np.cumsum(values, dtype=np.float64))) for values in (found, np.maximum(alone - STRONG, 0))]
    # Sums over a text without strong signs may differ by a rounding error.
    total, strong = (np.where(np.diff(starts) > 0, values[starts[1:]] - values[starts[:-1]], 0) for values in sums)
    strong, length = np.maximum(strong, 0), np.maximum(np.diff(starts), 1)
    return [total / length, np.sqrt(strong / length), np.log1p(strong)]


def _signals(models: LanguageModels) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = _text_signals(models, *word_hashes(part.column("text")))
        return pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, found)], ["id", "mean", "share", "strong"])

    return work


def _probability(weights: tuple[float, ...], columns: tuple[str, ...] = ("mean", "share", "strong")) -> Column:
    linear = F.lit(weights[0])
    for weight, column in zip(weights[1:], columns, strict=True):
        linear = linear + F.lit(weight) * F.col(column)
    return 1 / (1 + F.exp(-linear))


def _calibrate(signals: np.ndarray, toxic: np.ndarray, steps: int = 12) -> tuple[float, ...]:
    """Logistic weights of the signals (a row per labelled text) by Newton's method.

    No signal of toxicity may count against it: the models know the texts that
    they have counted far better than others, so a negative weight would turn on
    the texts labelled ordinary.
    """
    inputs = np.column_stack((np.ones(len(signals)), signals))
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps if len(signals) else 0):
        p = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (toxic - p) - 0.01 * weights
        curve = (inputs.T * (p * (1 - p))) @ inputs + 0.01 * np.eye(len(weights))
        free = (weights > 0) | (slope > 0)
        free[0] = True
        before = weights
        weights = np.zeros(len(before))
        weights[free] = before[free] + np.linalg.solve(curve[np.ix_(free, free)], slope[free])
        weights[1:] = np.maximum(weights[1:], 0)
        if np.abs(weights - before).max() < 1e-4:
            break
    return tuple(map(float, weights))


def _even_sample(labels: DataFrame, size: int) -> DataFrame:
    """About ``size`` labels, chosen by hashed id; all of them, if there are no more."""
    steps = 1 << 30
    share = size / max(labels.count(), size)
    return labels.filter(F.pmod(F.xxhash64(F.lit("fitted"), "id"), F.lit(steps)) < int(share * steps))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", fitted_texts: int = FITTED_TEXTS) -> ToxicityModel:
    """Learn from texts of ``docs`` that ``labels`` marks 1 (toxic) or 0; null labels do not count.

    Word pairs are counted in about ``fitted_texts`` labelled texts, which bounds
    the models and what the driver reads; the counts that both classes share come from all of ``docs``.
    The calibration scores each quarter of the labelled texts with models of the
    other three. With one class only, every text scores the same.
    """
    marked = labels.filter(labels[label_col].isin(0, 1)).groupBy(labels[id_col].cast("long").alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    texts = text_rows(docs, id_col, text_col)
    # Few labels are sent to the texts, which then need not be shuffled.
    labelled = _words(texts.join(sent_if_small(_even_sample(marked, fitted_texts), F.lit(LABEL_BYTES)), "id"))
    part = F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(PARTS)).cast("int")
    sample = _collected(labelled.withColumn("part", part))
    # What the collected rows took is of no more use to Arrow.
    pa.default_memory_pool().release_unused()
    counts = _pair_counts(_words(texts), sample)
    signals, toxic = [], []
    for n in range(PARTS):
        left_out = sample.of_part(n)
        signals.append(np.column_stack(_text_signals(_language_models(counts, without=n), left_out.words, left_out.starts)))
        toxic.append(left_out.toxic)
    weights = _calibrate(np.concatenate(signals), np.concatenate(toxic))
    return ToxicityModel(_language_models(counts), weights)


def toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row of ``docs``.

    Null and empty texts get the score of a text without any sign.
    """
    rows = _words(text_rows(docs, id_col, text_col))
    signals = map_slices(rows, _signals(model.models), SIGNALS)
    return signals.select(F.col("id").alias(id_col), _probability(model.weights).alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
