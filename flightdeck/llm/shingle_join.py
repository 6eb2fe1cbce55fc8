"""Exact similarity join of texts on their sets of word shingles.

Two sets of ``r`` and ``s`` shingles reach a Jaccard similarity only if they
differ in few elements, a bound that grows with ``r + s``. The universe of
shingles is cut by hash into segments, and sets of about one size use the same
cut. By the pigeonhole principle, with more segments than differences one
segment holds the same elements in both sets. A segment that is also looked up
with each of its elements left out (its one-deletion neighbourhood) counts
twice, so fewer and larger segments do. How many segments get neighbourhoods
is chosen for each band of sizes by its cost: keys to shuffle against chance
meetings, which grow with the square of the sets.

Sets that share a key are candidates. A bit sketch, which never shows more
differences than there are, rules most out, and the rest are compared whole.
Each set first meets the one that is lowest under most of its keys, then the
lowest of its other keys; only sets that this leaves in different groups are
compared with each other, in tiles. Only keys and sketches are stored for all
texts; the few sets compared whole are made again from their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flightdeck.llm.groups import linked_groups, lowest_linked
from flightdeck.llm.storage import stored
from flightdeck.llm.words import text_blocks
from flightdeck.session import checkpoint_dir

#: Width of a band of sizes: its largest size over its smallest.
BAND_GROWTH = 1.6
#: Cost of comparing two sketches, in keys shuffled.
PAIR_COST = 0.05
#: Bits of a sketch: so many for each element or up to twice as many, within these bounds.
BITS_PER_ELEMENT, LEAST_BITS, MOST_BITS = 4, 64, 1 << 15
#: Sizes that bands are planned for, and documents whose ids tasks hold at once.
LARGEST, HELD_IDS = 1 << 31, 1_000_000
#: Sets under one key that one task compares at once, and rows of a tile.
SLICE, TILE = 2048, 256

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Hashes of a text's distinct shingles in ascending order; a text of fewer words is one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1 :]
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(starts)))


def sketch_of(elements: np.ndarray) -> np.ndarray:
    """Bits that each element turns over, so that two sketches differ in no more bits than their sets in elements."""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_ELEMENT * len(elements) - 1).bit_length()))
    turned = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(turned.astype(np.uint8), bitorder="little")


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch as it would be with ``size`` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` elements: segments of the universe, and how many of them get neighbourhoods."""

    low: int
    high: int
    segments: int
    neighbourhoods: int


def most_differences(sizes: int, percent: int) -> int:
    """Elements in which two sets with ``sizes`` elements together may differ."""
    return sizes * (100 - percent) // (100 + percent)


def plan_bands(counts: dict[int, int], percent: int) -> list[Band]:
    """Bands for sets of any size, each with the cheapest complete allocation for ``counts``, the expected number of sets by size."""
    bands, low = [], 1
    while low < LARGEST:
        high = max(int(low * BAND_GROWTH), -(-low * 100 // percent))
        wanted = most_differences(2 * high, percent) + 1
        sets = sum(n for size, n in counts.items() if low * percent <= 100 * size and size <= high)
        doubled = np.arange(wanted // 2 + 1) if sets else np.zeros(1, np.int64)
        segments = wanted - doubled
        held = np.sqrt(low * high) / segments
        meetings = np.exp(-2 * held) * (segments + doubled * held * 2)
        cost = sets * (segments + doubled * held) + PAIR_COST * sets**2 / 2 * meetings
        best = int(cost.argmin())
        bands.append(Band(low, high, int(segments[best]), int(doubled[best])))
        low = high + 1
    return bands


def segment_keys(elements: np.ndarray, bands: list[Band], percent: int) -> np.ndarray:
    """Keys of a set in its own band and, if larger sets there may be similar, in the next.

    A set uses no more segments than it takes to meet the largest set that may
    be similar; they come first, so that two sets always use the smaller one's.
    """
    size, keys = len(elements), [np.zeros(0, np.uint64)]
    wanted = most_differences(size + size * 100 // percent, percent) + 1
    for number, band in enumerate(bands):
        if band.low * percent > 100 * size:
            break
        if size > band.high or wanted == 1:
            continue
        used = min(band.segments, max(wanted - band.neighbourhoods, -(-wanted // 2)))
        bounds = np.array([(i << 64) // band.segments for i in range(min(used + 1, band.segments))], np.uint64)
        at = np.append(np.searchsorted(elements, bounds), size)[: used + 1]
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(elements)])
        sums = running[at[1:]] - running[at[:-1]]
        segment = np.arange(used)
        if doubled := min(used, band.neighbourhoods):
            inside = np.repeat(segment[:doubled], np.diff(at[: doubled + 1]))
            sums = np.concatenate([sums, sums[inside] - elements[: len(inside)]])
            segment = np.concatenate([segment, inside])
        keys.append((sums ^ ((segment + (number << 40)).astype(np.uint64) * _MIX)) * _MIX)
    return np.concatenate(keys)


def _hashed(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)))


def _node(elements: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).view(np.int64))


def _sets(documents: DataFrame, shingle: int, bands: list[Band], percent: int) -> DataFrame:
    """Every document (id, text) with the size of its set ``n``, a hash of the whole set as ``node``, ``sketch`` and ``keys``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(1)):
                sets = [shingle_set(text, shingle) for text in block]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(block)), pa.array(list(map(len, sets)), pa.int64()), pa.array(list(map(_node, sets)), pa.int64()),
                        pa.array([sketch_of(s).tobytes() if len(s) else b"" for s in sets], pa.binary()), _hashed([segment_keys(s, bands, percent) for s in sets]),
                    ],
                    ["id", "n", "node", "sketch", "keys"],
                )
                at += len(block)

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(build, f"id {id_type}, n long, node long, sketch binary, keys array<long>")


def _whole_sets(documents: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The ``elements`` of the ``wanted`` sets (node, own), made again from the documents ``own``; many are looked for in all documents."""
    if wanted.count() <= HELD_IDS:
        documents = documents.join(F.broadcast(wanted.select("own").distinct()), F.col("id").eqNullSafe(F.col("own")), "left_semi")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                sets = [shingle_set(text, shingle) for text in block]
                yield pa.RecordBatch.from_arrays([pa.array(list(map(_node, sets)), pa.int64()), _hashed(sets)], ["node", "elements"])

    made = documents.select("text").mapInArrow(build, "node long, elements array<long>")
    return stored(made.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]), "compared-sets")


def _near_pairs(left: list, right: list | None, percent: int) -> list[tuple[int, int]]:
    """Pairs (node, node) from different groups whose sketches allow similarity, between the sides or within ``left``."""
    sides = [left, left if right is None else right]
    if not all(sides):
        return []
    size = min(len(member["sketch"]) for side in sides for member in side)
    sketches, counts, groups, nodes = zip(
        *(
            (
                np.stack([folded(np.frombuffer(m["sketch"], np.uint8), size) for m in side]).view(np.uint64),
                *(np.array([m[name] for m in side], np.int64) for name in ("n", "root", "node")),
            )
            for side in sides
        ),
        strict=True,
    )
    pairs = []
    for i in range(0, len(left), TILE):
        for j in range(i if right is None else 0, len(sides[1]), TILE):
            x, y = slice(i, i + TILE), slice(j, j + TILE)
            differing = sum(np.bitwise_count(a[:, None] ^ b[None, :]).astype(np.int64) for a, b in zip(sketches[0][x].T, sketches[1][y].T, strict=True))
            near = differing <= (counts[0][x][:, None] + counts[1][y][None, :]) * (100 - percent) // (100 + percent)
            a, b = np.nonzero(near & (groups[0][x][:, None] != groups[1][y][None, :]))
            pairs += zip(nodes[0][x][a].tolist(), nodes[1][y][b].tolist(), strict=True)
    return pairs


def _within_keys(members: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) of different groups among ``members`` (key, node, root, n, sketch) of each key; large keys are cut into slices."""
    counts = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = counts.where("low <> high").select("key", F.ceil(F.col("size") / SLICE).alias("slices"))
    mixed = stored(mixed, "keys-of-several-groups")
    other = F.col("other")
    member = F.struct("node", "root", "n", "sketch")
    met = (
        members.join(mixed, "key")
        .withColumn("own", F.pmod(F.xxhash64("node"), "slices"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
        .groupBy("key", F.least("own", other).alias("first"), F.greatest("own", other).alias("last"))
        .agg(F.collect_list(F.when(F.col("own") <= other, member)).alias("left"), F.collect_list(F.when(F.col("own") > other, member)).alias("right"))
        .select("left", F.when(F.col("first") != F.col("last"), F.col("right")).alias("right"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [pair for left, right in zip(batch.column(0), batch.column(1), strict=True) for pair in _near_pairs(left.as_py(), right.as_py(), percent)]
            yield pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in pairs], pa.int64()) for side in (0, 1)], ["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def _similar(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose sets are similar, compared whole."""
    first, second = (whole.select(F.col("node").alias(side), F.col("elements").alias(f"set_{side}")) for side in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - common
    return stored(pairs.join(first, "a").join(second, "b").where(100 * common >= percent * either).select("a", "b"), "similar-sets")


def _sketched(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sketches allow similarity."""

    def near(sides: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for first, second, sizes in sides:
            verdicts = []
            for a, b, most in zip(first, second, sizes.to_pylist(), strict=True):
                a, b = (np.frombuffer(s.as_buffer(), np.uint8) for s in (a, b))
                size = min(len(a), len(b))
                verdicts.append(int(np.bitwise_count(folded(a, size) ^ folded(b, size)).sum()) <= most_differences(most, percent))
            yield pa.array(verdicts, pa.bool_())

    first, second = (nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    return pairs.join(first, "a").join(second, "b").where(arrow_udf(near, "boolean")("sketch_a", "sketch_b", F.col("n_a") + F.col("n_b"))).select(pairs.columns)


def similar_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Documents are linked when their sets of distinct word shingles have a
    Jaccard similarity of ``percent`` or more. Words are runs without ASCII
    white space, A-Z in lower case; a text with fewer words than a shingle is
    one shingle. A null text, or one without words, has no shingles and is
    linked with nothing. Rows that share an id count as one document each; a
    null id never names a component unless all its ids are null.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    documents = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spaces = F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    expected = documents.where("text is not null").groupBy(F.floor(F.log(spaces) * 16).alias("size")).count().collect()
    bands = plan_bands({int(math.exp(row["size"] / 16)): row["count"] for row in expected}, percent)

    sets = stored(_sets(documents, shingle, bands, percent).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    filled = sets.where("n > 0")
    nodes = stored(filled.groupBy("node").agg(F.min("row").alias("row"), F.min("id").alias("own"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "distinct-sets")
    rows = nodes.select("row")
    distinct = filled.join(F.broadcast(rows) if rows.count() <= HELD_IDS else rows, "row", "left_semi")
    keyed = distinct.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("key")
    members = stored(keyed.join(shared, "key"), "shared-keys")
    members = members.join(members.groupBy("key").agg(F.min("node").alias("low")), "key").where("node <> low")

    met = members.groupBy(F.col("low").alias("a"), F.col("node").alias("b")).agg(F.count(F.lit(1)).alias("keys"))
    near = stored(_sketched(met, nodes, percent), "near-sets")
    wanted = lambda pairs: nodes.join(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "node", "left_semi").select("node", "own")
    whole = _whole_sets(documents, wanted(near), shingle)
    closest = near.groupBy("b").agg(F.max_by("a", F.struct("keys", "a")).alias("a")).select("a", "b")
    links = _similar(closest, whole, percent)
    roots = stored(linked_groups(links), "linked-sets")
    for within_keys in (False, True):
        grouped = nodes.select("node", "n", "sketch").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        if within_keys:
            candidates = _within_keys(members.select("key", "node").join(grouped, "node"), percent).distinct()
        else:
            first, second = (grouped.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab")
            candidates = near.select("a", "b").join(first, "a").join(second, "b").where("root_a <> root_b").select("a", "b")
        candidates = stored(candidates, "pairs-of-groups")
        if candidates.isEmpty():
            continue
        more = _similar(candidates, _whole_sets(documents, wanted(candidates), shingle) if within_keys else whole, percent)
        if not more.isEmpty():
            links = links.union(more)
            roots = stored(linked_groups(links), "linked-sets")
    first = lowest_linked(nodes.select("node", "own"), roots)
    found = sets.join(first, (sets["node"] == first["node"]) & (sets["n"] > 0), "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("component_id"))
