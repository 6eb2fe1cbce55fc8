"""Packing token sequences of documents into training sequences with little padding.

Documents are tokenised once and cut: pieces as long as a sequence stand
alone, and what is left of each document is packed with others. How to combine
the lengths is a cutting-stock problem over their histogram, which is small
whatever the number of documents: a linear program over patterns of lengths,
whose new patterns come from a knapsack by dynamic programming (column
generation). Patterns are rounded to whole sequences and handed to the pieces
by their rank among those of about the same length.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flightdeck.llm.words import text_blocks
from flightdeck.session import checkpoint_dir

#: The split rule of byte-level vocabularies: contractions, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths are packed in steps of so many tokens.
STEP = 16
#: Slices that pieces of about one length are ranked in.
RANK_SLICES = 1024

_ODD_SPACE = re.compile(r" (?:\s|$)")


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file in JSON, special tokens included."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextTokens(dict):
    """Token ids of texts, kept for each distinct word with the space before it.

    A space before a visible character always starts a new word for the
    vocabulary's split rule, so words can be looked up one by one. Texts where
    a space stands before white space or at the end, or that hold a special
    token, are tokenised as a whole.
    """

    def __init__(self, vocabulary: tiktoken.Encoding, limit: int = 300_000):
        super().__init__()
        self.vocabulary, self.limit = vocabulary, limit
        self.special = re.compile("|".join(map(re.escape, vocabulary.special_tokens_set)) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        ids = _as_bytes(self.vocabulary.encode_ordinary(" " + word))
        if len(self) < self.limit:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if _ODD_SPACE.search(text) or self.special.search(text):
            return _as_bytes(self.vocabulary.encode(text, allowed_special="all"))
        first, *words = text.split(" ")
        return _as_bytes(self.vocabulary.encode_ordinary(first)) + b"".join(map(self.__getitem__, words))


def token_pieces(text: Column | str, tokenizer: str, length: int, end_id: int) -> Column:
    """A text's tokens and an end token, cut every ``length`` ids.

    Gives an array of structs: ``start``, ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers) and ``doc_tokens``. A null text is
    taken as empty, so it has one piece with the end token.
    """

    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = TextTokens(load_vocabulary(tokenizer))
        end = _as_bytes([end_id])
        for batch in texts:
            starts, lengths, sums, totals, pieces = [], [], [], [], [0]
            for block in text_blocks(batch):
                for text in block:
                    ids = tokens.encode(text.decode()) + end
                    for at in range(0, len(ids), 4 * length):
                        piece = ids[at : at + 4 * length]
                        starts.append(at // 4)
                        lengths.append(len(piece) // 4)
                        sums.append(zlib.crc32(piece))
                        totals.append(len(ids) // 4)
                    pieces.append(len(starts))
            columns = [pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]
            yield pa.ListArray.from_arrays(pa.array(pieces, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "ids_crc32", "doc_tokens"]))

    return arrow_udf(cut, "array<struct<start: long, length: long, ids_crc32: long, doc_tokens: long>>")(text)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of most value that fits the room (unbounded knapsack over room in steps)."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fitting = int(np.searchsorted(sizes, space, side="right"))
        value[space] = value[space - 1]
        if fitting:
            gains = value[space - sizes[:fitting]] + prices[:fitting]
            k = int(gains.argmax())
            if gains[k] > value[space] + 1e-12:
                value[space], last[space] = gains[k], k
    pattern, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return float(value[room]), pattern


def cutting_patterns(demand: dict[int, int], room: int, tolerance: float = 3e-3) -> list[tuple[dict[int, int], int]]:
    """Patterns of sizes, each within ``room``, with how often to use them so that every size is covered.

    Column generation solves the linear program: the simplex basis starts
    with one pattern a size, the knapsack finds the pattern that the current
    prices favour most, and it ends when the sequences needed are within
    ``tolerance`` of the most that room and prices prove. Uses are rounded down, and what stays uncovered is packed
    largest first.
    """
    sizes = np.array(sorted(demand))
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes], float)
    basis = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    uses = wanted / np.diag(basis)
    bound = (wanted * sizes).sum() / room
    for _ in range(50 * len(sizes)):
        prices = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = _best_pattern(prices, sizes, room)
        bound = max(bound, (prices * wanted).sum() / value)
        if value <= 1 + 1e-9 or uses.sum() <= (1 + tolerance) * bound:
            break
        direction = (inverse * pattern).sum(axis=1)
        ratios = np.where(direction > 1e-9, uses / np.where(direction > 1e-9, direction, 1), np.inf)
        leaving = int(ratios.argmin())
        basis[:, leaving] = pattern
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
        uses = np.maximum(uses - ratios[leaving] * direction, 0)
        uses[leaving] = ratios[leaving]
    patterns = []
    left = Counter({int(s): int(n) for s, n in zip(sizes, wanted, strict=True)})
    for column, times in zip(basis.T.astype(np.int64), np.floor(uses + 1e-6).astype(np.int64), strict=True):
        pattern = {int(s): int(n) for s, n in zip(sizes, column, strict=True) if n}
        times = min([int(times), *(left[s] // n for s, n in pattern.items())])
        if times:
            patterns.append((pattern, times))
            left.subtract({s: n * times for s, n in pattern.items()})
    left = +left
    while left:
        pattern, space = {}, room
        for size in sorted(left, reverse=True):
            if fit := min(left[size], space // size):
                pattern[size] = fit
                space -= fit * size
        times = min(left[s] // n for s, n in pattern.items())
        patterns.append((pattern, times))
        left.subtract({s: n * times for s, n in pattern.items()})
        left = +left
    return patterns


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``: 0, 1, ... within each ``size``, counted in slices so that a common size is no single task."""
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("_id", "start"), F.lit(RANK_SLICES)))
    before = (
        sliced.groupBy("size", "slice").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("size").orderBy("slice")) - F.col("n"))
        .drop("n")
    )
    within = F.row_number().over(Window.partitionBy("size", "slice").orderBy("_id", "start")) - 1
    return sliced.withColumn("within", within).join(F.broadcast(before), ["size", "slice"]).withColumn("rank", F.col("before") + F.col("within")).drop("slice", "within", "before")


def packed(
    documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1, step: int = STEP,
) -> DataFrame:
    """One row per piece of a document, placed in sequences of at most ``length`` tokens.

    Columns: the id, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence, which has no gaps. Every document ends with ``end_id``;
    null texts are empty documents. No documents give no rows. Ids should be
    unique; documents that share one are packed separately.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    pieces = (
        documents.select(F.col(id_col).alias("_id"), F.explode(token_pieces(text_col, tokenizer, length, end_id)).alias("piece"))
        .select("_id", "piece.*")
        .withColumn("size", F.ceil(F.col("length") / step).cast("int"))
        .checkpoint()
    )
    counts = {row["size"]: row["n"] for row in pieces.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, sequences = [], 0
    used: Counter = Counter()
    for pattern, times in cutting_patterns(counts, length // step):
        for size, each in pattern.items():
            slots.append((size, used[size], used[size] + times * each, each, sequences))
            used[size] += times * each
        sequences += times
    places = spark.createDataFrame(slots, "size int, first long, until long, each long, sequences long")
    placed = (
        _ranked(pieces).join(F.broadcast(places), "size")
        .where("rank >= first and rank < until")
        .withColumn("sequence_id", F.expr("sequences + (rank - first) div each"))
    )
    order = Window.partitionBy("sequence_id").orderBy("size", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset")
    )
