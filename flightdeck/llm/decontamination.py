"""Benchmark passages inside documents, found within a bounded edit distance over words.

Texts are compared as words of letters and digits in lower case; in scripts
that put no space between words, each character is one. A passage of
``n`` words matches where at most ``(1 - similarity) * n`` word edits turn it
into a stretch of the document.

1. An exact filter: a match keeps at least ``n - 1 - 2 * edits`` of the
   passage's word pairs, so only words with that many known pairs around them,
   which also stand near the start of a passage, go on.
2. Candidates: the CGK random walk embeds window and passage so that few edits
   become few differing positions; keys of sampled positions are looked up,
   repeated until the target recall is reached. Walks start at each of a
   passage's first ``2 * edits + 1`` words: wherever the edits stand, over
   ``edits`` of these are left, so a lost or rewritten beginning hides nothing.
3. Every candidate is verified by its exact edit distance.

Passages of a few words, where an edit leaves nothing that tells them from
ordinary prose, are found by equality.

Passages are taken in blocks of bounded size, which every task gets whole;
documents are read once a block and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.storage import stored
from flightdeck.llm.words import hash_words, plain_words, text_blocks

#: Passage text that tasks hold at once.
BLOCK_CHARS = 10_000_000
#: Bits of the filters for word pairs and starting words, whatever the number of passages.
FILTER_BITS = 24
#: Positions sampled for a key, and how often one agrees at the largest distance allowed.
SAMPLED, AGREEMENT = 3, 0.55
#: A walk moves on at every second step, so this many steps a word stay inside the passage from any start.
STEPS_PER_WORD = 1.2
#: Walks that go on at once, which bounds their temporary arrays.
WALKS = 50_000
GROWTH = 1.5

#: Characters of scripts without spaces in UTF-8: Thai and Lao, Burmese and Khmer, Japanese syllables, ideographs.
_UNSPACED = re.compile(rb"\xe0[\xb8-\xbb].|\xe1[\x80-\x82\x9e\x9f].|\xe3[\x81-\x83].|[\xe4-\xe9]..", re.DOTALL)


def text_units(text: bytes) -> list[bytes]:
    """Words of a text, and characters where its script has no spaces."""
    return plain_words(_UNSPACED.sub(rb" \g<0> ", text) if _UNSPACED.search(text) else text)


def _stretches(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every stretch of ``size`` words."""
    keys = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for at in range(size):
        keys = (keys ^ words[at : at + len(keys)]) * np.uint64(0x9E3779B97F4A7C15)
    return keys


def _pairs(words: np.ndarray) -> np.ndarray:
    return (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ words[1:]


def _filter_of(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[(hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FILTER_BITS)] = True
    return np.packbits(bits)


def _known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def walk_keys(words: np.ndarray, starts: np.ndarray, steps: int, repeats: int) -> np.ndarray:
    """Keys of the CGK embeddings from each start, shape (repeats, starts).

    Each repeat walks with its own random bit for every word and step, and
    combines the words met at its own sampled steps.
    """
    random = np.random.default_rng(steps)
    turns = random.integers(1, 1 << 63, (steps, repeats), np.uint64) | np.uint64(1)
    sampled = np.sort(np.argsort(random.random((repeats, steps)), axis=1)[:, :SAMPLED], axis=1)
    at = np.repeat(starts[None, :], repeats, axis=0)
    keys = np.repeat(random.integers(1, 1 << 63, (repeats, 1), np.uint64), len(starts), axis=1)
    for step in range(int(sampled.max()) + 1):
        met = words[np.minimum(at, len(words) - 1)]
        chosen = (sampled == step).any(axis=1)
        keys[chosen] = (keys[chosen] ^ met[chosen]) * np.uint64(0xC2B2AE3D27D4EB4F)
        at += ((met * turns[step][:, None]) >> np.uint64(63)).astype(np.int64)
    return keys


def edit_distance(passage: list[int], words: list[int]) -> int:
    """Fewest word edits that turn the passage into some stretch of ``words`` (bit-parallel)."""
    where: dict[int, int] = {}
    for i, word in enumerate(passage):
        where[word] = where.get(word, 0) | 1 << i
    full, last = (1 << len(passage)) - 1, 1 << (len(passage) - 1)
    up, down, score = full, 0, len(passage)
    best = score
    for word in words:
        equal = where.get(word, 0)
        steady = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(steady | up)), up & steady
        score += bool(more & last) - bool(less & last)
        best = min(best, score)
        more, less, level = (more << 1) & full, (less << 1) & full, equal | down
        up, down = less | (full & ~(level | more)), more & level
    return best


@dataclass(frozen=True)
class _SizeClass:
    """Passages of about one size, with the words before and after a start that a match can take up, and their keys."""

    before: int
    after: int
    least_pairs: int
    steps: int
    keys: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class _Passages:
    ids: pa.Array
    words: list[np.ndarray]
    edits: list[int]
    pair_filter: np.ndarray
    start_filter: np.ndarray
    classes: list[_SizeClass]
    repeats: int
    short: dict[int, dict[int, list[int]]]


def _prepare(items: pa.Table, similarity: float, min_words: int, recall: float) -> _Passages | None:
    words = [hash_words(text_units((text or "").encode())) for text in items["text"].to_pylist()]
    kept = [i for i, w in enumerate(words) if len(w)]
    if not kept:
        return None
    words = [words[i] for i in kept]
    edits = [int((1 - similarity) * len(w) + 1e-9) if len(w) >= min_words else 0 for w in words]
    long = [i for i, w in enumerate(words) if len(w) >= min_words]
    short: dict[int, dict[int, list[int]]] = {}
    for i, w in enumerate(words):
        if len(w) < min_words:
            short.setdefault(len(w), {}).setdefault(int(_stretches(w, len(w))[0]), []).append(i)
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED))
    by_size: dict[int, list[int]] = {}
    for i in long:
        by_size.setdefault(int(math.log(len(words[i]) / min_words) / math.log(GROWTH) + 1e-9), []).append(i)
    classes = []
    for owners in by_size.values():
        own = [words[i] for i in owners]
        steps = max(SAMPLED, int(STEPS_PER_WORD * min(map(len, own))))
        walks = [min(len(words[i]), 2 * edits[i] + 1) for i in owners]
        starts = np.concatenate([np.arange(at, at + n) for at, n in zip(np.cumsum([0, *map(len, own[:-1])]), walks, strict=True)])
        joined = np.concatenate(own)
        flat = np.concatenate([walk_keys(joined, starts[at : at + WALKS], steps, repeats).T.ravel() for at in range(0, len(starts), WALKS)])
        owner = np.repeat(np.array(owners, np.int32), np.array(walks) * repeats)
        order = np.argsort(flat, kind="stable")
        least = min(len(words[i]) - 1 - 2 * edits[i] for i in owners)
        classes.append(_SizeClass(3 * max(edits[i] for i in owners), max(len(words[i]) + edits[i] for i in owners), least, steps, flat[order], owner[order]))
    return _Passages(
        items["id"].combine_chunks().take(pa.array(kept)), words, edits, _filter_of(np.concatenate([np.zeros(0, np.uint64), *(_pairs(words[i]) for i in long)])),
        _filter_of(np.concatenate([np.zeros(0, np.uint64), *(words[i][: 2 * edits[i] + 1] for i in long)])), classes, repeats, short,
    )


def _candidates(words: np.ndarray, ends: np.ndarray, passages: _Passages) -> Iterator[tuple[int, int]]:
    """(word, passage) pairs where a walk from the word agrees with one from near the passage's start."""
    pairs = np.zeros(len(words) + 1, np.int32)
    if len(words) > 1:
        known = _known(passages.pair_filter, _pairs(words))
        known[ends[(ends > 0) & (ends < len(words))] - 1] = False
        pairs[1:-1] = np.cumsum(known)
        pairs[-1] = pairs[-2]
    places = np.arange(len(words))
    for size in passages.classes:
        held = pairs[np.minimum(places + size.after - 1, len(words))] - pairs[np.maximum(places - size.before, 0)]
        starts = np.flatnonzero(held >= size.least_pairs)
        starts = starts[_known(passages.start_filter, words[starts])]
        for at in range(0, len(starts), WALKS):
            part = starts[at : at + WALKS]
            keys = walk_keys(words, part, size.steps, passages.repeats).ravel()
            first = np.searchsorted(size.keys, keys)
            met = np.flatnonzero(size.keys[np.minimum(first, len(size.keys) - 1)] == keys)
            first, times = first[met], np.searchsorted(size.keys, keys[met], side="right") - first[met]
            owners = size.owners[np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())]
            found = np.unique(np.repeat(part[met % len(part)], times) * len(passages.words) + owners)
            yield from zip((found // len(passages.words)).tolist(), (found % len(passages.words)).tolist(), strict=True)


def _matches(texts: list[bytes], passages: _Passages) -> Iterator[tuple[int, int, int]]:
    """(text, passage, edits) for every passage found in a text, with its fewest edits there."""
    split = [text_units(t) for t in texts]
    ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
    words = hash_words(chain.from_iterable(split))
    if not len(words):
        return
    best: dict[tuple[int, int], int] = {}
    seen: dict[int, int] = {}
    for start, owner in sorted(_candidates(words, ends, passages)):
        text = int(np.searchsorted(ends, start, side="right"))
        edits, size = passages.edits[owner], len(passages.words[owner])
        if seen.get(owner, -1) >= min(start + size + edits, int(ends[text])) or best.get((text, owner)) == 0:
            continue
        seen[owner] = until = min(start + size + 4 * edits, int(ends[text]))  # far enough for the other starts of the same match
        begin = max(start - 3 * edits, int(ends[text - 1]) if text else 0)
        found = edit_distance(passages.words[owner].tolist(), words[begin:until].tolist())
        if found <= edits:
            best[text, owner] = min(found, best.get((text, owner), found))
    for size, owners in passages.short.items():
        keys = _stretches(words, size)
        for at in np.flatnonzero(np.isin(keys, np.fromiter(owners, np.uint64))).tolist():
            text = int(np.searchsorted(ends, at, side="right"))
            if at + size <= ends[text]:
                best |= {(text, owner): 0 for owner in owners[int(keys[at])]}
    for (text, owner), found in best.items():
        yield text, owner, found


def contaminated(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    similarity: float = 0.8, min_words: int = 8, recall: float = 0.98,
) -> DataFrame:
    """One row per document and benchmark passage found in it: both ids, ``edits`` and ``similarity``.

    ``similarity`` is 1 minus the word edits over the passage's words; the
    best place in the document counts. Passages under ``min_words`` words are
    found where they stand word for word. Passages are taken in blocks of
    bounded size, and documents are read once for each block. Null texts
    hold nothing; repeated documents or passages each give their rows; an
    empty side gives no rows.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((documents, id_col), (benchmark, item_id_col)))
    schema = f"`{id_col}` {id_type}, `{item_id_col}` {item_type}, edits int, similarity double"
    found = []
    for block in range(blocks):
        passages = _prepare(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow(), similarity, min_words, recall)
        if passages:
            found.append(documents.select(id_col, text_col).mapInArrow(_finder(spark.sparkContext.broadcast(passages), id_col, item_id_col), schema))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def _finder(shared, id_col: str, item_id_col: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            rows, owners, edits, at = [], [], [], 0
            for block in text_blocks(batch.column(1)):
                for text, owner, found in _matches(block, passages):
                    rows.append(at + text)
                    owners.append(owner)
                    edits.append(found)
                at += len(block)
            alike = [1 - e / len(passages.words[o]) for e, o in zip(edits, owners, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), passages.ids.take(pa.array(owners, pa.int64())), pa.array(edits, pa.int32()), pa.array(alike, pa.float64())],
                [id_col, item_id_col, "edits", "similarity"],
            )

    return find


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``documents`` in which no benchmark passage is found, with all their columns.

    Rows are judged by their text alone, so null and repeated ids make no difference.
    """
    text_hash = F.xxhash64(documents[text_col])
    leaks = contaminated(documents.select(text_hash.alias("_text"), documents[text_col].alias("text")), benchmark, "_text", **options).select("_text").distinct()
    leaks = stored(leaks, "leaks")  # so that Spark knows its size and need not shuffle texts to drop a few rows
    return documents.join(leaks, text_hash == leaks["_text"], "left_anti")
