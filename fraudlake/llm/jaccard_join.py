"""Exact self-join of texts by the Jaccard similarity of their word n-grams.

Grouped prefix join: all n-grams are put in one order, frequent ones last, and
two similar sets then share an n-gram among their first few (their prefix).
Texts with the same set become one class; classes with the same set size and
the same prefix become one group, so that only groups are paired. Group pairs
are filtered by size and by the place of the shared n-gram, then expanded to
their classes and verified on the whole sets.

The order follows a table of approximate n-gram frequencies of fixed size. Its
errors change only how many pairs need verifying, never which ones are found.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from fraudlake.llm.components import connected_components
from fraudlake.llm.shingles import mix, shingle_sets
from fraudlake.llm.texts import by_ids, map_slices, slices, stored, text_rows

#: Cells of the frequency table, the blocks it is summed in, and partial sums per block.
CELLS, BLOCKS, PARTIALS = 1 << 20, 64, 64
#: 64-bit words of parity bits kept for each set.
WORDS = 8
#: Bytes of sets that a task keeps while it verifies pairs.
KEPT_BYTES = 64 << 20


def _sum_blocks(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    total = np.zeros(CELLS // BLOCKS, np.uint64)
    for packed in rows.column("counts"):
        total += np.frombuffer(zlib.decompress(packed.as_py()), np.uint64)
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([0], pa.int32()), "counts": [zlib.compress(total.tobytes(), 1)]})


def frequency_ranks(rows: DataFrame, n: int) -> np.ndarray:
    """A rank from 0 (usual) up to 255 (most frequent) for each of ``CELLS`` cells of n-gram hashes.

    Counts every n-gram of every text; the result has the same size for any input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint64)
        seen = 0
        for batch in batches:
            for part in slices(batch):
                seen += part.num_rows
                values = np.concatenate(shingle_sets(part.column("text"), n))
                total += np.bincount((values >> np.uint64(44)).astype(np.int64), minlength=CELLS).astype(np.uint64)
        if seen:
            packed = [zlib.compress(block.tobytes(), 1) for block in total.reshape(BLOCKS, -1)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "part": pa.array([int(total.sum()) % PARTIALS] * BLOCKS, pa.int32()), "counts": packed})

    schema = "block int, part int, counts binary"
    sums = rows.select("text").mapInArrow(count, schema)
    for keys in (("block", "part"), ("block",)):
        sums = sums.groupBy(*keys).applyInArrow(_sum_blocks, schema)
    table = np.zeros((BLOCKS, CELLS // BLOCKS))
    for row in sums.collect():
        table[row.block] = np.frombuffer(zlib.decompress(bytes(row.counts)), np.uint64)
    table = table.ravel()
    surplus = np.maximum(table - np.median(table), 0) / max(1.0, float(np.sqrt(np.median(table))))
    return np.minimum(255, 8 * np.log2(1 + surplus)).astype(np.uint8)


def _features(ranks: np.ndarray, n: int, percent: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Per text: set size, two sums that identify the set, parity bits of its hashes, the prefix in frequency order, and a sum that identifies it."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        sizes, sums, bits, prefixes, prefix_sums = [], ([], []), [], [], []
        for values in shingle_sets(part.column("text"), n):
            size = len(values)
            order = (ranks[(values >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (values >> np.uint64(8))
            length = size - -(-percent * size // 100) + 1 if size else 0
            first = np.argpartition(order, length - 1)[:length] if length < size else np.arange(size)
            first = first[np.lexsort((values[first], order[first]))]
            sizes.append(size)
            for found, salt in zip(sums, (0x5851F42D4C957F2D, 0x14057B7EF767814F), strict=True):
                found.append(mix(values ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64))
            odd = np.bincount((values & np.uint64(64 * WORDS - 1)).astype(np.int64), minlength=64 * WORDS) & 1
            bits.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            prefixes.append(values[first].view(np.int64))
            prefix_sums.append(mix(values[first]).sum(dtype=np.uint64).astype(np.int64))
        ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
        flat = np.concatenate(prefixes) if prefixes else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(sizes, pa.int64()), pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()), pa.array(bits, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(prefix_sums, pa.int64())],
            ["id", "size", "sum_a", "sum_b", "bits", "prefix", "prefix_sum"],
        )

    return work


def _overlaps(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs of texts that are similar enough on their whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for batch in batches:
            for part in slices(batch, "text_b"):
                if held > KEPT_BYTES:
                    sets.clear()
                    held = 0
                ids = {side: part.column(side).to_pylist() for side in "ab"}
                for side, column in ids.items():
                    new = {key: row for row, key in enumerate(column) if key not in sets}
                    texts = part.column(f"text_{side}")
                    for key, row in new.items():
                        sets[key] = shingle_sets(texts.slice(row, 1), n)[0]
                        held += sets[key].nbytes
                keep = []
                for a, b in zip(ids["a"], ids["b"], strict=True):
                    both = np.concatenate((sets[a], sets[b]))
                    both.sort()
                    common = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * common >= percent * (len(both) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _shared_ngrams(groups: DataFrame) -> DataFrame:
    """Prefix n-grams that several groups hold, each with the smallest holder and the next larger one."""
    tokens = groups.select("lead", "size", F.posexplode("prefix").alias("at", "token"))
    holders = Window.partitionBy("token").orderBy("size", "lead")
    return (
        tokens.withColumn("next", F.lead("lead").over(holders))
        .withColumn("smallest", F.first("lead").over(holders))
        .filter("next is not null or smallest <> lead")
    )


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and parity bits of two sets, ``a`` and ``b``, allow enough overlap."""
    unlike = sum(F.bit_count(F.col("bits_a")[word].bitwiseXOR(F.col("bits_b")[word])) for word in range(WORDS))
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    # Bits that differ show n-grams that only one of the sets has.
    return (100 * small >= percent * large) & (F.coalesce(unlike, F.lit(0)) <= small + large - 2 * _needed(percent))


def _needed(percent: int) -> Column:
    return F.ceil(F.lit(percent) * (F.col("size_a") + F.col("size_b")) / (100 + percent))


def _sides(rows: DataFrame, *columns: str) -> list[DataFrame]:
    return [rows.select(*(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab"]


def _near_pairs(shared: DataFrame, leads: DataFrame, percent: int) -> DataFrame:
    """Each holder of a shared n-gram with the smallest and the next holder, where they may be similar."""
    near = shared.select(F.col("lead").alias("lead_a"), F.explode(F.array("next", "smallest")).alias("lead_b")).filter("lead_a <> lead_b").distinct()
    a, b = _sides(leads, "lead", "size", "bits")
    return near.join(a, "lead_a").join(b, "lead_b").filter(_may_be_similar(percent)).select(F.least("lead_a", "lead_b").alias("a"), F.greatest("lead_a", "lead_b").alias("b"))


def _open_pairs(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups that may be similar enough and are not known to be in one component."""
    placed = shared.select("token", "lead", "at").join(groups.select("lead", "component"), "lead")
    # Most shared n-grams lie within one component by now, and only few rows must carry what the filters need.
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count_if(F.col("component").isNull()).alias("unknown")).filter("unknown > 0 or low <> high")
    sides = placed.drop("component").join(mixed.select("token"), "token", "left_semi").join(groups, "lead")
    # Where the n-grams before are the same too, a pair was made there already, as both prefixes have one order.
    sides = sides.withColumn("before", F.lag("token").over(Window.partitionBy("lead").orderBy("at")))
    a, b = _sides(stored(sides), "token", "lead", "size", "at", "bits", "component", "before")
    return a.join(
        b,
        (F.col("token_a") == F.col("token_b"))
        & (F.struct("size_a", "lead_a") < F.struct("size_b", "lead_b"))
        & F.coalesce(F.col("component_a") != F.col("component_b"), F.lit(True))
        & (F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b")) >= _needed(percent))
        & _may_be_similar(percent)
        & F.coalesce(F.col("before_a") != F.col("before_b"), F.lit(True)),
    ).select("lead_a", "lead_b").distinct()


def _verified(pairs: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar enough."""
    pairs = pairs.distinct().checkpoint()
    a, b = _sides(by_ids(rows, pairs.select(F.explode(F.array("a", "b")).alias("id")), "left_semi"), "id", "text")
    found = pairs.join(b, F.col("b") == F.col("id_b")).join(a, F.col("a") == F.col("id_a")).select("a", "b", "text_a", "text_b")
    return found.mapInArrow(_overlaps(n, percent), "a long, b long").checkpoint()


def ngram_jaccard_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by n-gram sets of at least ``percent`` percent Jaccard similarity.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (set size),
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``n_copies`` (other rows with the same set). Null texts and texts without
    words have no n-grams and no links. Ids must be unique and not null.

    A large group of near copies has a link for almost every pair. Holders of a
    shared n-gram are therefore first compared with the smallest and the next
    holder only; afterwards only pairs from different components are left.
    """
    rows = text_rows(docs, id_col, text_col)
    schema = "id long, size long, sum_a long, sum_b long, bits array<long>, prefix array<long>, prefix_sum long"
    features = stored(map_slices(rows, _features(frequency_ranks(rows, n), n, percent), schema))
    same = ["size", "sum_a", "sum_b"]
    classes = features.filter("size > 0").groupBy(*same, "prefix_sum").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    # Classes with the same size and prefix form a group, led by the smallest id.
    classes = stored(classes.withColumn("lead", F.min("rep").over(Window.partitionBy("size", "prefix_sum"))))
    leads = by_ids(features, classes.filter("rep = lead").select(F.col("lead").alias("id")), "left_semi").withColumnRenamed("id", "lead")
    shared = stored(_shared_ngrams(leads))

    members = classes.filter("rep <> lead").select(F.col("lead").alias("a"), F.col("rep").alias("b"))
    links = _verified(members.union(_near_pairs(shared, leads, percent)), rows, n, percent)
    found = connected_components(links.toDF("src", "dst"))

    placed = classes.select("lead", "rep").join(found, F.col("rep") == F.col("node"), "left").select("lead", "rep", F.coalesce("component", "rep").alias("component")).checkpoint()
    # A group has a component and bits of its own only where all its classes agree.
    whole = placed.groupBy("lead").agg(F.count("*").alias("classes"), F.min("component").alias("low"), F.max("component").alias("high"))
    groups = leads.join(whole, "lead").select("lead", "size", F.when(F.col("classes") == 1, F.col("bits")).alias("bits"), F.when(F.col("low") == F.col("high"), F.col("low")).alias("component"))
    within = groups.filter("component is null").select(F.col("lead").alias("lead_a"), F.col("lead").alias("lead_b"))
    a, b = (side.withColumnRenamed(f"rep_{name}", name) for side, name in zip(_sides(placed, "lead", "rep", "component"), "ab", strict=True))
    rest = _open_pairs(shared, groups, percent).union(within).join(a, "lead_a").join(b, "lead_b").filter("component_a <> component_b and (lead_a <> lead_b or a < b)")
    links = links.union(_verified(rest.select("a", "b"), rows, n, percent))

    components = connected_components(links.toDF("src", "dst"))
    named = classes.join(components, classes.rep == components.node, "left").select(*same, "copies", F.coalesce("component", "rep").alias("component"))
    return features.join(named, same, "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"), F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_copies")
    )
