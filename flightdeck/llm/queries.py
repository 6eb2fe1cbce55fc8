"""Corpus queries over a folder of Parquet tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import (
    alignment, decontamination, language_id, language_model, lexical_search, line_rules, packing, personal_data, quality, shingle_join, simhash, token_counts, url_filter,
)
from flightdeck.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: host, path, verdict
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, part: int) -> Column:
    """Whether a document is in one of ``parts`` folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents: a row for each document and passage."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return language_model.language_model_scores(_table(spark, data_dir, "documents"), fold(5, 1))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether line cleaning keeps it."""
    judged = _table(spark, data_dir, "documents").select("doc_id", line_rules.clean_lines("text", with_text=False).alias("found"))
    return judged.select("doc_id", "found.*").drop("cleaned")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model of three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    model = language_id.fit_language(documents.where(~fold(4, 2)))
    found = documents.select("doc_id", fold(4, 2).alias("held_out"), language_id.language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model of the labels outside one fold."""
    documents = _table(spark, data_dir, "documents")
    model = quality.fit_quality(documents, _table(spark, data_dir, "labels").where(~fold(4, 2)))
    scored = documents.select("doc_id", fold(4, 2).alias("held_out"), quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    return _table(spark, data_dir, "documents").select("doc_id", token_counts.token_count("text", tokenizer_file(PIECE_VOCABULARY)).alias("n_tokens"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the certain spans, and all spans."""
    documents = _table(spark, data_dir, "documents")
    weights = personal_data.fit_personal_data(documents)
    found = documents.select("doc_id", personal_data.personal_data(weights, "text").alias("found"))
    certain = F.filter("found", lambda s: s["certain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULES_SCHEMA)
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of 2048 tokens."""
    return packing.packed(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def ranked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that answer each benchmark item best."""
    return lexical_search.ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.alignment_scores(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_VOCABULARY))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles of every document, and the smallest id among those with nearly the same shingles."""
    return shingle_join.similar_texts(_table(spark, data_dir, "documents"))
