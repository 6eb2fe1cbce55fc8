"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes (spark, documents, data folder) and returns a DataFrame;
``run`` stores every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import decontamination, packing, personal_data, quality, simhash
from flightdeck.llm.queries import BYTE_VOCABULARY, tokenizer_file
from flightdeck.session import new_run_root
from flightdeck.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, accepts."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, f"{sf_dir}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    columns = docs.columns
    cleaned = docs.withColumn("text", personal_data.redacted(personal_data.fit_personal_data(docs), "text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, placed in sequences of 2048 tokens."""
    return packing.packed(docs, tokenizer_file(BYTE_VOCABULARY))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; gives the last stage's result."""
    root = new_run_root(spark, "corpus")
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = read_table(spark, f"{root}/{number}")
    return docs
