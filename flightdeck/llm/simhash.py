"""Near-duplicate texts by SimHash: fingerprints of word shingles, linked when few bits differ.

Fingerprints are compared exactly. Cut into ``radius + 2`` blocks, two
fingerprints within the radius agree on at least two whole blocks, so only
those that share such a pair of blocks meet. There they are compared in tiles:
sorted by population count, with numpy exclusive-or and bit counts, skipping
tile pairs whose population counts differ by more than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flightdeck.llm.groups import linked_groups, lowest_linked
from flightdeck.llm.storage import stored
from flightdeck.llm.words import text_blocks
from flightdeck.session import checkpoint_dir

BITS = 64
SEED = 42
#: Fingerprints under one key that one task compares at once; a key with more is cut into slices.
SLICE = 4096
#: Rows of a tile.
TILE = 1024


def text_fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text, as an unsigned number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends + 1 - lengths
    if len(words) >= shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 16):
        pieces = map(joined.__getitem__, map(slice, starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """SimHash of a text's word shingles, repeats included, as a long holding the 64 bits.

    A-Z are lower-cased; a text with fewer words than a shingle hashes as one
    shingle; a null text or one without words gives 0.
    """

    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [text_fingerprint(text, shingle) for block in text_blocks(batch) for text in block]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return arrow_udf(fingerprints, "long")(text)


def _block_keys(fingerprint: Column, radius: int) -> Column:
    """A key for each pair of blocks, holding the pair's number and both blocks."""
    bounds = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(bounds, bounds[1:], strict=False)]
    return F.array(*(F.xxhash64(F.lit(k), a, b) for k, (a, b) in enumerate(combinations(blocks, 2))))


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the two sides (or within ``left``) that join all that lie within the radius.

    A tile pair gives a link from each fingerprint to one other of its group
    there, not every pair within the group.
    """
    order = lambda x: x[np.argsort(np.bitwise_count(x), kind="stable")]
    left = order(left)
    other = left if right is None else order(right)
    a, b = [left[:0]], [left[:0]]
    for i in range(0, len(left), TILE):
        x = left[i : i + TILE]
        low, high = int(np.bitwise_count(x[0])), int(np.bitwise_count(x[-1]))
        for j in range(i if right is None else 0, len(other), TILE):
            y = other[j : j + TILE]
            if int(np.bitwise_count(y[0])) - high > radius:
                break
            if low - int(np.bitwise_count(y[-1])) > radius:
                continue
            near = np.bitwise_count(x[:, None] ^ y[None, :]) <= radius
            if right is None and i == j and np.count_nonzero(near) == len(x):
                continue
            if not near.any():
                continue
            same = right is None and i == j
            of_x, of_y = np.arange(len(x)), np.arange(len(y)) + (0 if same else len(x))
            label = np.arange(len(x) + (0 if same else len(y)))
            while True:
                before = label.copy()
                label[of_x] = np.minimum(label[of_x], np.where(near, label[of_y], len(label)).min(axis=1))
                label[of_y] = np.minimum(label[of_y], np.where(near, label[of_x][:, None], len(label)).min(axis=0))
                if (label == before).all():
                    break
            both = x if same else np.concatenate([x, y])
            moved = label != np.arange(len(label))
            a.append(both[moved])
            b.append(both[label[moved]])
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values at ``radius`` or fewer differing bits."""
    keyed = fingerprints.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), radius)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / SLICE).alias("slices"))
    own, other = F.pmod(F.xxhash64("fingerprint"), "slices"), F.col("other")
    met = (
        keyed.join(shared, "key")
        .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("other"))
        .groupBy("key", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))
        .agg(
            F.collect_list(F.when(F.col("own") <= other, F.col("fingerprint"))).alias("left"),
            F.collect_list(F.when(F.col("own") > other, F.col("fingerprint"))).alias("right"),
        )
        .select("left", F.when(F.col("low") != F.col("high"), F.col("right")).alias("right"))
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                x = left.values.to_numpy().view(np.uint64)
                y = None if right.as_py() is None else right.values.to_numpy().view(np.uint64)
                if len(x) == 2 and y is None:  # most keys
                    found = (x[:1], x[1:]) if int(x[0] ^ x[1]).bit_count() <= radius else (x[:0], x[:0])
                elif not len(x) or y is not None and not len(y):
                    continue
                else:
                    found = tile_links(x, y, radius)
                a.append(found[0])
                b.append(found[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(s).view(np.int64)) for s in (a, b)], ["a", "b"])

    return met.mapInArrow(links, "a long, b long")


def _groups(prints: DataFrame, first: Column, radius: int) -> DataFrame:
    """For every distinct ``fingerprint`` the lowest ``first`` of all rows that links reach."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(first).alias("own")), "distinct-fingerprints")
    roots = stored(linked_groups(fingerprint_links(distinct.select("fingerprint"), radius)), "linked-fingerprints")
    found = lowest_linked(distinct.select(F.col("fingerprint").alias("node"), "own"), roots)
    return stored(found.withColumnRenamed("node", "fingerprint"), "fingerprint-groups")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are
    linked; ``component_id`` is the smallest id that links reach. Texts
    without words share fingerprint 0 and are linked like any others. Rows
    with the same id count as one document each; a null id stays null and
    never names a group unless all its ids are null.
    """
    checkpoint_dir(documents.sparkSession)
    prints = documents.select(F.col(id_col).alias("_id"), simhash(text_col, shingle).alias("fingerprint")).checkpoint()
    components = _groups(prints, F.col("_id"), radius)
    return prints.join(components, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", F.col("first").alias("component_id"))


def keep_first(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``documents`` without near-duplicates: of each group one row stays, with all its columns.

    It is the row with the smallest id; a null id comes last. Rows are told
    apart by id and text, so different texts under one id are judged
    separately, and of rows that repeat both one stays.
    """
    checkpoint_dir(documents.sparkSession)
    text_hash = F.xxhash64(documents[text_col])
    prints = documents.select(documents[id_col].alias("_id"), text_hash.alias("_text"), simhash(documents[text_col], shingle).alias("fingerprint")).checkpoint()
    place = F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_text")
    judged = prints.groupBy("_id", "_text", "fingerprint").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("place"))
    judged = judged.join(_groups(prints, place, radius), "fingerprint").select("_id", "_text", "times", (F.col("place") == F.col("first")).alias("first"))
    # Stored, so that Spark knows their sizes and need not shuffle texts to drop a few rows.
    others, again = (stored(judged.where(rows).select("_id", "_text"), "judged-texts") for rows in ("not first or times > 1", "first and times > 1"))

    def matched(rows: DataFrame, how: str) -> DataFrame:
        return documents.join(rows, documents[id_col].eqNullSafe(rows["_id"]) & (text_hash == rows["_text"]), how)

    single = matched(others, "left_anti")
    repeated = matched(again, "left_semi")
    return single.unionAll(repeated.dropDuplicates([id_col, text_col]))
