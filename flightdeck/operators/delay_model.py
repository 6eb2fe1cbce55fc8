"""Delay-risk model: predict a 15+ minute late arrival from schedule facts only.

A Spark ML pipeline (index and one-hot encode the categorical schedule
facts, assemble, logistic regression) trained on 2021-2023 flights and
scored on 2024 flights. Training and evaluation are distributed Spark jobs;
nothing is collected except the final metrics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.parsing import clock_hour
from flightdeck.session import checkpoint_dir

CATEGORICAL = ["Reporting_Airline", "Origin", "Dest", "Month", "DayOfWeek", "crs_hour"]
TRAIN_YEARS = (2021, 2023)
TEST_YEAR = 2024


def model_rows(enriched: DataFrame) -> DataFrame:
    """Flown flights with a known arrival delay: label and pre-departure features only."""
    flown = enriched.filter(
        ~F.coalesce(F.col("Cancelled") == 1, F.lit(False)) & F.col("ArrDelayMinutes").isNotNull()
    )
    return flown.select(
        "Year",
        F.col("IsDelayed").cast("double").alias("label"),
        F.col("Reporting_Airline").cast("string"),
        F.col("Origin").cast("string"),
        F.col("Dest").cast("string"),
        F.col("Month").cast("string"),
        F.col("DayOfWeek").cast("string"),
        clock_hour(F.col("CRSDepTime")).cast("string").alias("crs_hour"),
        F.coalesce(F.col("Distance"), F.lit(0.0)).alias("distance"),
        F.col("Distance").isNull().cast("double").alias("distance_missing"),
    )


def delay_pipeline() -> Pipeline:
    """Index and one-hot encode schedule facts, scale distance, fit a logistic regression."""
    indexer = StringIndexer(
        inputCols=CATEGORICAL,
        outputCols=[f"{c}_idx" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["distance_k", "distance_missing"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def delay_risk_model(enriched: DataFrame) -> DataFrame:
    """Train on 2021-2023, score 2024; one row with train_rows, test_rows and test_auc."""
    checkpoint_dir(enriched.sparkSession)
    # Fitting reads the rows several times (indexing, then the optimiser);
    # materialise them once so the cleaning shuffle is not repeated.
    rows = model_rows(enriched).withColumn("distance_k", F.col("distance") / 1000.0).checkpoint()
    train = rows.filter(F.col("Year").between(*TRAIN_YEARS))
    test = rows.filter(F.col("Year") == TEST_YEAR)
    fitted = delay_pipeline().fit(train)
    scored = fitted.transform(test)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    counts = rows.agg(
        F.count_if(F.col("Year").between(*TRAIN_YEARS)).alias("train_rows"),
        F.count_if(F.col("Year") == TEST_YEAR).alias("test_rows"),
    ).first()
    schema = T.StructType(
        [
            T.StructField("train_rows", T.LongType()),
            T.StructField("test_rows", T.LongType()),
            T.StructField("test_auc", T.DoubleType()),
        ]
    )
    return enriched.sparkSession.createDataFrame([(counts["train_rows"], counts["test_rows"], float(auc))], schema)
