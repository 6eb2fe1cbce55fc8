"""Text quality: logistic regression over hashed word n-grams.

Every word gives two symbols: itself in lower case, and its form, in which
runs of letters and digits shrink to one character (``A!!`` for a shouted
word, ``|`` for a table's bar, ``=`` for a word equal to the one before). A
text's features are the hashed n-grams up to three of both, as counts divided
by the square root of the text's length: those of words tell which words stand
together, those of forms carry over to words never seen. Weights are learned
with follow-the-regularised-leader updates on a bounded sample of labelled
texts; scoring is a sum of looked-up weights and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from flightdeck.llm.words import WordTable, hash_words, segment_sums, text_blocks

BUCKETS = 1 << 20
#: Labelled texts that a model is fitted on at most.
MAX_EXAMPLES = 4_000
#: Bytes of text whose features are worked out at once; the features take many times their text's memory.
FEATURE_BYTES = 500_000
#: Score from which a text counts as good.
THRESHOLD = 0.7

_FORM_STEPS = ((re.compile(rb"[A-Z]{2,}"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"0"), (re.compile(rb"(.)\1+", re.S), rb"\1\1"))


def _form(word: bytes) -> bytes:
    for pattern, short in _FORM_STEPS:
        word = pattern.sub(short, word)
    return word[:12]


def _describe(words: list[bytes]) -> np.ndarray:
    return np.stack([hash_words(w.lower() for w in words), hash_words(b"form " + _form(w) for w in words)], axis=1)


def feature_table() -> WordTable:
    """What the features of a task's words are worked out with."""
    return WordTable(_describe)


def _ngrams(symbols: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Hashes of the one, two and three symbols that end at each position, within its text."""
    before = np.where(starts, np.uint64(1), np.roll(symbols, 1))
    pair = (before * np.uint64(0x9E3779B97F4A7C15)) ^ symbols
    triple = (np.where(starts, np.uint64(2), np.roll(pair, 1)) * np.uint64(0xC2B2AE3D27D4EB4F)) ^ symbols
    return [symbols * np.uint64(0xD6E8FEB86659FD93), pair * np.uint64(0xFF51AFD7ED558CCD), triple * np.uint64(0xC4CEB9FE1A85EC53)]


def text_features(texts: list[bytes], table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word position, shape (words, 6), and where each text ends."""
    numbers, ends = table.look_up([t.split() for t in texts])
    word, form = table.rows[numbers, 0], table.rows[numbers, 1]
    starts = np.zeros(len(numbers), bool)
    starts[ends[:-1][ends[:-1] < len(numbers)]] = True
    starts[:1] = True
    again = np.zeros(len(numbers), bool)
    again[1:] = (numbers[1:] == numbers[:-1]) & ~starts[1:]
    form = np.where(again, np.uint64(61), form)
    features = np.stack([*_ngrams(word, starts), *_ngrams(form, starts)], axis=1)
    return (features >> np.uint64(40)).astype(np.int64) % BUCKETS, ends


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the logit of a text without words."""

    weights: np.ndarray
    intercept: float


def _train(examples: Iterator[pa.RecordBatch], passes: int, alpha: float, beta: float, l1: float, l2: float) -> Iterator[pa.RecordBatch]:
    """Follow the regularised leader over the examples of one task; gives the weights as one row."""
    rows = []
    for batch in examples:
        for label, index, value in zip(*(batch.column(i) for i in range(3)), strict=True):
            rows.append((label.as_py(), index.values.to_numpy(), value.values.to_numpy()))
    good = sum(label for label, _, _ in rows)
    intercept = float(np.log((good + 1) / (len(rows) - good + 1e-3)))
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for _ in range(passes):
        for label, index, value in rows:
            zi, ni = z[index], n[index]
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2), 0.0)
            p = 1 / (1 + np.exp(-np.clip(w @ value + intercept, -35, 35)))
            g = (p - label) * value
            z[index] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[index] = ni + g * g
    weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()]), pa.array([intercept])], ["weights", "intercept"])


def _example_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    table = feature_table()
    for batch in texts:
        index, value = [], []
        for block in text_blocks(batch, FEATURE_BYTES):
            features, ends = text_features(block, table)
            for start, end in zip([0, *ends[:-1]], ends, strict=True):
                found, times = np.unique(features[start:end], return_counts=True)
                index.append(found.astype(np.int32))
                value.append((times / np.sqrt(max(1, end - start))).astype(np.float32))
        yield pa.StructArray.from_arrays([pa.array(index, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float32()))], ["index", "value"])


def fit_quality(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES, passes: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01,
) -> QualityModel:
    """Learn what ``labels`` (id, 1 for good and 0 for poor) say about the texts of ``documents``.

    At most ``max_examples`` labelled rows are used, chosen by a hash of their
    id; only their texts are read into features, and one task trains on them.
    Rows with a null id or label teach nothing. Without any example every text
    counts as good.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
        .where("_id is not null and _label is not null")
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_examples)
    )
    features = arrow_udf(_example_features, "struct<index: array<int>, value: array<float>>")
    examples = (
        documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), "_id")
        .select("_id", "_label", features("_text").alias("x"))
    )
    trained = (
        examples.repartition(1)
        .sortWithinPartitions(F.xxhash64("_id", F.lit(1)), "_id", "_label")
        .select("_label", "x.index", "x.value")
        .mapInArrow(lambda batches: _train(batches, passes, alpha, beta, l1, l2), "weights binary, intercept double")
        .collect()
    )
    if not trained:
        return QualityModel(np.zeros(BUCKETS, np.float32), 7.0)
    return QualityModel(np.frombuffer(trained[0].weights, np.float32), trained[0].intercept)


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Probability, from 0 to 1, that a text is good; a null or empty text gets the share of good examples."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, weights = feature_table(), shared.value.weights.astype(np.float64)
        for batch in texts:
            scores = [np.zeros(0)]
            for block in text_blocks(batch, FEATURE_BYTES):
                features, ends = text_features(block, table)
                length = np.maximum(1, np.diff(ends, prepend=0))
                logits = segment_sums(weights[features].sum(axis=1), ends) / np.sqrt(length) + shared.value.intercept
                scores.append(1 / (1 + np.exp(-np.clip(logits, -35, 35))))
            yield pa.array(np.concatenate(scores))

    return score(text)


def keep_good(documents: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores ``threshold`` or more, with all their columns."""
    return documents.where(quality_score(model, documents[text_col]) >= threshold)
