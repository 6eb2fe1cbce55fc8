"""Ranked search of documents by the terms of queries, over a K2-treap.

The index is a grid of terms by documents whose cells hold a term's impact on
a document's score. A quadtree over the grid keeps, for each of its squares
with anything in it, the greatest impact inside and a mask of the quarters in
use. A query follows the rows of all its terms down the tree together: the sum
of their maxima bounds every score in a range of documents, the most promising
ranges are opened first, and a range that cannot reach the best ``k`` is never
opened.

Each task builds the tree over its own documents and answers every query for
them; the best of all tasks are ranked in Spark. A term's weight is
``floor(1000 * ln((2N + 2) / (2df + 1)))`` and its impact
``10**9 * tf div (1000 * tf + 12 * m)`` with ``m = 75 + 25 * n * N div L``, for
``N`` documents of ``L`` terms in all, ``df`` of which hold the term, and a
document of ``n`` terms that has it ``tf`` times. This is BM25 in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.storage import stored
from flightdeck.llm.words import plain_words, text_blocks

#: Query text that tasks hold at once.
BLOCK_CHARS = 10_000_000
#: Documents and grid cells of one tree at most, but for a single larger batch.
TREE_DOCUMENTS, TREE_CELLS = 16_384, 4_000_000
#: Ranges of documents opened at once.
WAVE = 128

_BITS = np.array([i.bit_count() for i in range(16)], np.int64)


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The numbers' bits with a gap after each, for up to 32 bits."""
    x = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class K2Treap:
    """A quadtree over the cells (row, column) of a grid with the maximum of every square in use.

    Squares are numbered from the root, level by level. ``used`` has a bit for
    each quarter in use (upper left, upper right, lower left, lower right),
    whose squares follow each other from ``first``. The last number stands for
    an empty square.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, level = codes[order], values[order]
        used, first, highest = [np.zeros(len(codes), np.uint8)], [np.zeros(len(codes), np.int64)], [level]
        for _ in range(self.depth):
            starts = np.flatnonzero(np.diff(codes >> np.uint64(2), prepend=np.uint64(2**63)))
            used.append(np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), starts))
            first.append(starts)
            level = np.maximum.reduceat(level, starts)
            highest.append(level)
            codes = codes[starts] >> np.uint64(2)
        sizes = np.array([len(level) for level in reversed(used)])
        below = np.cumsum(sizes)
        self.used = np.concatenate([*reversed(used), np.zeros(1, np.uint8)])
        self.first = np.concatenate([*(f + b for f, b in zip(reversed(first), below, strict=True)), np.zeros(1, np.int64)])
        self.highest = np.concatenate([*reversed(highest), np.zeros(1, np.int64)])

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the highest weighted sums over the rows, and these sums, from ``least`` up.

        The highest come first; of equal sums, those with the lowest columns.
        """
        inside = rows < 1 << self.depth
        rows, weights = rows[inside], weights[inside]
        empty = len(self.used) - 1
        squares = np.zeros((1, len(rows)), np.int64)
        starts, levels = np.zeros(1, np.int64), np.full(1, self.depth)
        bounds = np.array([int(self.highest[0]) * int(weights.sum())])
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            last = int(columns[-1]) if len(columns) == k else 2**62
            open_ranges = (bounds > least) | ((bounds == least) & (starts < last))
            if not open_ranges.all():
                squares, starts, levels, bounds = squares[open_ranges], starts[open_ranges], levels[open_ranges], bounds[open_ranges]
            if not len(bounds):
                return columns, sums
            ahead = np.argpartition(-bounds, WAVE)[:WAVE] if len(bounds) > WAVE else np.arange(len(bounds))
            at, low, deep = squares[ahead], starts[ahead], levels[ahead] - 1
            lower = 2 * ((rows[None, :] >> deep[:, None]) & 1)
            used, first = self.used[at].astype(np.int64), self.first[at]
            found = []
            for half in (0, 1):
                quarter = lower + half
                below = np.where((used >> quarter) & 1, first + _BITS[used & ((1 << quarter) - 1)], empty)
                found.append((below, low + (half << deep), deep, self.highest[below] @ weights))
            below, low, deep, bound = (np.concatenate(part) for part in zip(*found, strict=True))
            done = deep == 0
            if done.any():
                columns, sums = np.concatenate([columns, low[done]]), np.concatenate([sums, bound[done]])
                order = np.lexsort((columns, -sums))[:k]
                order = order[sums[order] >= least]
                columns, sums = columns[order], sums[order]
                if len(columns) == k:
                    least = max(least, int(sums[-1]))
            rest = np.ones(len(bounds), bool)
            rest[ahead] = False
            squares, starts, levels, bounds = (
                np.concatenate([old[rest], new[~done]]) for old, new in ((squares, below), (starts, low), (levels, deep), (bounds, bound))
            )


@dataclass(frozen=True)
class _Queries:
    """Queries with the rows of their terms, and what scores take from the whole corpus."""

    ids: pa.Array
    rows: list[np.ndarray]
    weights: list[np.ndarray]
    documents: int
    terms: int


def _term_counts(documents: DataFrame, rows: dict[bytes, int]) -> DataFrame:
    """For each document (id, text): ``n``, its number of terms, and the ``rows`` of those that queries hold with their ``times``."""
    shared = documents.sparkSession.sparkContext.broadcast(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of = shared.value.get
        for batch in batches:
            sizes, rows, times, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for block in text_blocks(batch.column(1)):
                split = [plain_words(text) for text in block]
                lengths = np.fromiter(map(len, split), np.int64, len(split))
                met = np.fromiter(map(row_of, chain.from_iterable(split), repeat(-1)), np.int64, int(lengths.sum()))
                cells, often = np.unique((np.repeat(np.arange(len(split)), lengths) << 32 | met)[met >= 0], return_counts=True)
                sizes.append(lengths)
                rows.append(cells & 0xFFFFFFFF)
                times.append(often)
                ends.append(ends[-1][-1] + np.cumsum(np.bincount(cells >> 32, minlength=len(split))))
            offsets = pa.array(np.concatenate(ends), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values), pa.int32())) for values in (rows, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(sizes)), *lists], ["id", "n", "rows", "times"])

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(count, f"id {id_type}, n long, rows array<int>, times array<int>")


def _holders(counted: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["row", "documents"])

    found = counted.select("rows").mapInArrow(holders, "row long, documents long").groupBy("row").agg(F.sum("documents").alias("documents")).toArrow()
    total = np.zeros(terms, np.int64)
    total[found["row"].to_numpy()] = found["documents"].to_numpy()
    return total


def _tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables for one tree each."""
    held, documents, cells = [], 0, 0
    for batch in batches:
        for at in range(0, batch.num_rows, TREE_DOCUMENTS // 4):
            part = batch.slice(at, TREE_DOCUMENTS // 4)
            size = len(part.column(2).flatten())
            if held and (documents + part.num_rows > TREE_DOCUMENTS or cells + size > TREE_CELLS):
                yield pa.Table.from_batches(held)
                held, documents, cells = [], 0, 0
            held.append(part)
            documents, cells = documents + part.num_rows, cells + size
    if held:
        yield pa.Table.from_batches(held)


def _answer(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        least = np.ones(len(queries.rows), np.int64)
        for table in _tree_batches(batches):
            table = table.take(pc.sort_indices(table["id"])).combine_chunks()
            sizes, rows, times = table["n"].to_numpy(), pc.list_flatten(table["rows"]).to_numpy(), pc.list_flatten(table["times"]).to_numpy().astype(np.int64)
            if not len(rows):
                continue
            columns = pc.list_parent_indices(table["rows"]).to_numpy()
            room = 75 + 25 * sizes * queries.documents // queries.terms
            tree = K2Treap(rows, columns, 10**9 * times // (1000 * times + 12 * room[columns]))
            asked, found, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for query, (own, weights) in enumerate(zip(queries.rows, queries.weights, strict=True)):
                if not len(own):
                    continue
                best, scores = tree.best(own, weights, k, int(least[query]))
                if len(best) == k:
                    least[query] = scores[-1]
                asked.append(np.full(len(best), query))
                found.append(best)
                sums.append(scores)
            asked = pa.array(np.concatenate(asked))
            yield pa.RecordBatch.from_arrays(
                [asked, queries.ids.take(asked), table["id"].take(pa.array(np.concatenate(found))).combine_chunks(), pa.array(np.concatenate(sums))], ["query", "item", "id", "score"]
            )

    return search


def ranked_documents(
    documents: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for each query: the query's id, ``rank`` from 1, the document's id and ``score`` (long).

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in
    lower case; a term that a query repeats counts as often. Only scores above
    0 are given, so a query may have fewer rows, or none. Equal scores are
    ranked by ascending id, null last. Null texts hold no terms. Queries that
    share an id, and documents that do, are ranked separately. Queries are
    taken in blocks of bounded size, which every task gets whole.
    """
    spark = documents.sparkSession
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    id_type, query_type = (df.schema[c].dataType.simpleString() for df, c in ((documents, id_col), (queries, query_id_col)))
    found = []
    for block in range(blocks):
        items = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        terms = [Counter(plain_words((text or "").encode())) for text in items["text"].to_pylist()]
        rows = {term: row for row, term in enumerate(dict.fromkeys(chain.from_iterable(terms)))}
        if not rows:
            continue
        counted = stored(_term_counts(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), rows), "term-counts")
        filled, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not filled:
            continue
        weights = np.floor(1000 * np.log((2 * filled + 2) / (2 * _holders(counted, len(rows)) + 1))).astype(np.int64)
        own = [np.fromiter(map(rows.__getitem__, words), np.int64, len(words)) for words in terms]
        times = [np.fromiter(words.values(), np.int64, len(words)) for words in terms]
        shared = spark.sparkContext.broadcast(_Queries(items["id"].combine_chunks(), own, [weights[o] * t for o, t in zip(own, times, strict=True)], filled, length))
        best = counted.mapInArrow(_answer(shared, k), f"query long, item {query_type}, id {id_type}, score long")
        place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found.append(best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k))
    if not found:
        return spark.createDataFrame([], f"`{query_id_col}` {query_type}, rank int, `{id_col}` {id_type}, score long")
    return reduce(DataFrame.unionAll, found).select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
