"""Alignment of two tokenizers over the same texts, to carry scores or embeddings from one vocabulary to the other.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the text falls apart into groups, and the tokens of a group stand for
each other. A pair of ids is counted in how many documents link it.

Tasks work on whole Arrow columns: token lists are flattened with the index of
their document, segmented cumulative sums of token sizes give the ends, and
a hash join on document and end finds the groups. Spark merges
the partial counts of the tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.packing import load_vocabulary
from flightdeck.llm.storage import stored
from flightdeck.llm.words import segment_sums, text_blocks

#: Pairs of ids that tasks hold: those that make up at least this share of all documents' pairs, so at most its inverse.
FREQUENT_SHARE = 2.0**-20
#: Bytes of text aligned at once, links made at once, and rows scored at once, which bound the temporary arrays of a task.
BLOCK_BYTES, LINKS, ROWS = 1_000_000, 4_000_000, 1_000
#: Places of the document in keys of document and end.
DOCUMENT = 1 << 32

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class TokenizerPair:
    """A byte-level vocabulary and a SentencePiece model, with the bytes of every token."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.first = load_vocabulary(byte_vocabulary)
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.first_bytes = pa.array([self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)], pa.large_binary())
        self.second_bytes = pa.array(
            [bytes.fromhex(found[1]) if (found := _BYTE_PIECE.fullmatch(piece)) else piece.replace("▁", " ").encode() for piece in pieces], pa.large_binary()
        )
        self.ids = max(self.first.n_vocab, len(pieces))
        self.written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(self.ids)], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of every text by each tokenizer; special tokens in a text are plain text, and a space stands before it."""
        own = [self.first.encode_to_numpy(" " + text, disallowed_special=()) if text else np.zeros(0, np.uint32) for text in texts]
        ends = np.cumsum([0, *map(len, own)])
        first = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint32), *own]).astype(np.int32)))
        return first, pa.array(self.second.encode(texts, num_threads=1), pa.list_(pa.int32()))


def _spelled(tokens: pa.ListArray, pieces: pa.LargeBinaryArray) -> Iterator[memoryview]:
    """The joined bytes of each text's tokens."""
    found = pieces.take(tokens.flatten())
    at = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1, 8 * found.offset)[tokens.offsets.to_numpy()].tolist()
    content = memoryview(found.buffers()[2] or b"").cast("B")
    return (content[start:end] for start, end in zip(at, at[1:], strict=False))


def _ends(tokens: pa.ListArray, pieces: pa.LargeBinaryArray) -> tuple[pa.Array, pa.Array]:
    """The tokens' ids, and for each its text's number and the byte it ends at as one key."""
    ids, text = tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()
    running = np.concatenate([np.zeros(1, np.int64), pc.cumulative_sum(pc.binary_length(pieces).take(ids)).to_numpy()])
    return ids, pa.array(text * DOCUMENT + running[1:] - running[tokens.offsets.to_numpy()[:-1]][text])


def _linked(ids: np.ndarray, others: np.ndarray, group: np.ndarray, size: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id with each of the others in its group, as sorted numbers without repeats, and how often each pair occurs.

    The others of a group follow each other from ``first``; ``size`` tells
    how many there are. Links are made in blocks, so that a long group takes
    no more memory than its distinct pairs.
    """
    links = size[group]
    made = np.cumsum(links)
    found, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(ids):
        until = max(at + 1, int(np.searchsorted(made, made[at] + LINKS)))
        part, each = slice(at, until), links[at:until]
        within = np.arange(int(each.sum())) - np.repeat(np.cumsum(each) - each, each)
        pairs, often = np.unique(np.repeat(ids[part], each) + others[np.repeat(first[group[part]], each) + within], return_counts=True)
        found.append(pairs)
        times.append(often)
        at = until
    if len(found) == 2:
        return found[1], times[1]
    pairs, where = np.unique(np.concatenate(found), return_inverse=True)
    return pairs, np.bincount(where, np.concatenate(times), len(pairs)).astype(np.int64)


def align(texts: list[bytes], pair: TokenizerPair) -> list[pa.Array]:
    """For each text ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups_sha256``, then lists of linked ids ``a`` and ``b`` with their ``times``."""
    lists = pair.encode([text.decode() for text in texts])
    vocabularies = (pair.first_bytes, pair.second_bytes)
    same = np.array([x == y == b" " + text for text, x, y in zip(texts, *map(_spelled, lists, vocabularies), strict=True)], bool)
    if not same.all():
        lists = [pc.if_else(pa.array(same), tokens, pa.scalar([], tokens.type)) for tokens in lists]
    (a, a_ends), (b, b_ends) = map(_ends, lists, vocabularies)
    shared = pa.table({"end": a_ends}).join(pa.table({"end": b_ends}), "end", join_type="inner", use_threads=False)
    bounds = np.sort(shared["end"].to_numpy())
    groups = [np.searchsorted(bounds, ends) for ends in (a_ends, b_ends)]
    sizes = [np.bincount(group, minlength=len(bounds)) for group in groups]
    text_of = bounds // DOCUMENT
    per_text = lambda values: np.bincount(text_of, values, len(texts)).astype(np.int64)

    before = [np.concatenate([np.zeros(1, np.int64), np.cumsum(size)]) for size in sizes]
    a, b = a.to_numpy().astype(np.int64), b.to_numpy().astype(np.int64)
    links, times = _linked((a_ends.to_numpy() // DOCUMENT * pair.ids + a) * pair.ids, b, groups[0], sizes[1], before[1])
    texts_linked, ids = np.divmod(links, pair.ids**2)
    offsets = pa.array(np.searchsorted(texts_linked, np.arange(len(texts) + 1)), pa.int32())
    written = np.zeros(len(a) + len(b), np.int64)
    for own_ids, group, own, other, shift, sign in ((a, groups[0], before[0], before[1], 0, 1), (b, groups[1], before[1], before[0], 1, 2)):
        at = np.arange(len(own_ids))
        written[at + other[group + shift]] = own_ids + pair.ids * np.where(at + 1 == own[group + 1], sign, 0)
    line = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text(sizes[0] + sizes[1]))]), pa.int32()), pa.array(written))
    digests = [hashlib.sha256(groups[:-1]).hexdigest() if len(groups) else "" for groups in _spelled(line, pair.written)]
    return [
        pa.array(per_text(sizes[0])), pa.array(per_text(sizes[1])), pa.array(per_text(np.ones(len(bounds)))), pa.array(per_text(sizes[0] * sizes[1])), pa.array(digests, pa.string()),
        *(pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (ids // pair.ids, ids % pair.ids, times)),
    ]


def token_links(documents: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts of tokens, groups and links, a digest of the groups, and the distinct linked ids.

    ``a`` and ``b`` hold the ids of each linked pair and ``times`` how often
    the document links it. A null or empty text has no tokens, nor has one
    that the tokens of either side do not spell out.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(byte_vocabulary, piece_model)
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(block)), *align(block, pair)], names)
                at += len(block)

    id_type = documents.schema[id_col].dataType.simpleString()
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "times"]
    types = [id_type, *["long"] * 4, "string", *["array<int>"] * 3]
    return documents.select(id_col, text_col).mapInArrow(link, ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True))).withColumnRenamed("id", id_col)


def pair_counts(links: DataFrame) -> DataFrame:
    """For every pair of ids ``a``, ``b`` the number of ``documents`` that link it, and whether it is the ``best`` of its ``a``, ties included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({name: batch.column(name).flatten() for name in ("a", "b")})
            yield from pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).to_batches()

    counts = stored(links.select("a", "b").mapInArrow(count, "a int, b int, count_all long").groupBy("a", "b").agg(F.sum("count_all").alias("documents")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def alignment_scores(documents: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well each document's links agree with the corpus: the figures of ``token_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair of ids is the one that most
    documents have for its first id, ties included; ``count_sum`` adds up,
    over all links, in how many documents the pair is linked. Documents that
    share an id are counted and scored separately.
    """
    spark = documents.sparkSession
    links = stored(token_links(documents, byte_vocabulary, piece_model, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = stored(pair_counts(links), "pairs")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    is_frequent = F.col("documents") >= total * FREQUENT_SHARE
    held = counts.where(is_frequent).toArrow()
    keys = held["a"].to_numpy().astype(np.int64) * DOCUMENT + held["b"].to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((np.append(keys[order], -1), np.append(held["documents"].to_numpy()[order], 0), np.append(held["best"].to_numpy()[order], False)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, often, best = shared.value
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            a, b, times = (batch.column(name) for name in ("a", "b", "times"))
            ends = np.cumsum(pc.list_value_length(a).to_numpy())
            own, n = a.flatten().to_numpy().astype(np.int64) * DOCUMENT + b.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            at = np.searchsorted(keys[:-1], own)
            common = keys[at] == own
            rare = np.flatnonzero(~common)
            offsets = pa.array(np.concatenate([[0], np.cumsum(segment_sums((~common).astype(np.int64), ends))]), pa.int32())
            rest = pa.StructArray.from_arrays([part.flatten().take(pa.array(rare)) for part in (a, b, times)], ["a", "b", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(segment_sums(np.where(common, n * value[at], 0), ends)) for value in (best, often)), pa.ListArray.from_arrays(offsets, rest)],
                ["row", "n_best", "count_sum", "rare"],
            )

    scored = stored(links.select("row", "a", "b", "times").mapInArrow(score, "row long, n_best long, count_sum long, rare array<struct<a: int, b: int, times: int>>"), "link-scores")
    rest = scored.select("row", F.inline("rare")).join(counts.where(~is_frequent), ["a", "b"]).select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("documents")).alias("count_sum"))
    sums = scored.select("row", "n_best", "count_sum").unionAll(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return links.drop("a", "b", "times").join(sums, "row").select(id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
