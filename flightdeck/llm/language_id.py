"""Language of texts: multinomial naive Bayes over hashed character n-grams.

Letters count in lower case and every run of other characters as one space.
The model is a matrix of log probabilities, a row for each hashed n-gram and a
column for each language, which every task holds; a text's scores are the sums
of its n-grams' rows.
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

from flightdeck.llm.words import text_blocks

BUCKETS = 1 << 15
SIZES = (1, 2, 3)
#: Languages that one model can tell apart at most, which bounds the matrix.
MAX_LANGUAGES = 500
UNKNOWN = "und"
#: Characters handled at once.
STRETCH = 500_000

#: Letters, and a few numerals such as superscripts, which are no letters.
_WORD_SIGN = re.compile(r"[^\W\d_]")
_OTHER = re.compile(r"[\W\d_]+")


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text, for stretches of it that share no n-gram."""
    letters = _OTHER.sub(" ", f" {text.lower()} ")
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    for at in range(0, len(codes), STRETCH):
        found = []
        for size in SIZES:
            part = codes[at : at + STRETCH + size - 1]
            key = np.full(max(0, len(part) - size + 1), size, np.uint64)
            for i in range(size):
                key = (key ^ part[i : i + len(key)]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            found.append((key >> np.uint64(40)).astype(np.int64) % BUCKETS)
        yield np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their log shares, and log probabilities of shape (buckets, languages)."""

    languages: list[str]
    shares: np.ndarray
    matrix: np.ndarray


def fit_language(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of every text with a language; others teach nothing.

    Tasks count into one table a language, so at most ``BUCKETS`` rows a task
    and language are shuffled. More than ``MAX_LANGUAGES`` languages raise an
    error.
    """
    known = documents.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(0).to_pylist()
            texts = (text for block in text_blocks(batch.column(1)) for text in block)
            for lang, text in zip(languages, texts, strict=True):
                table = tables.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                table[BUCKETS] += 1  # texts of the language
                for buckets in ngram_buckets(text.decode()):
                    table[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        for lang, table in tables.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(table[used])], ["lang", "bucket", "n"])

    counts = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    languages = sorted(row.lang for row in known.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    found = counts.toArrow()
    table = np.zeros((BUCKETS + 1, len(languages)))
    column = np.array([languages.index(x) for x in found["lang"].to_pylist()], np.int64)
    table[found["bucket"].to_numpy(), column] = found["n"].to_numpy()
    texts, grams = table[BUCKETS], table[:BUCKETS] + 0.5
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(grams / grams.sum(axis=0)))


def language(model: LanguageModel, text: Column | str) -> Column:
    """A struct: ``lang``, the most likely language of a text, and ``score``, its probability.

    Null texts and those without a letter give ``und`` and 0, as do all
    texts if the model knows no language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def judge(text: str) -> tuple[str, float]:
        known = shared.value
        if not known.languages or not any(m[0].isalpha() for m in _WORD_SIGN.finditer(text)):
            return UNKNOWN, 0.0
        scores = known.shares.copy()
        for buckets in ngram_buckets(text):
            found = np.bincount(buckets, minlength=BUCKETS)
            used = np.flatnonzero(found)
            scores += found[used] @ known.matrix[used]
        best = int(scores.argmax())
        return known.languages[best], float(1 / np.exp(scores - scores[best]).sum())

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [judge(text.decode()) for block in text_blocks(batch) for text in block]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return arrow_udf(predict, "struct<lang: string, score: double>")(text)
