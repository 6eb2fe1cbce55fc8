"""Made-up documents that all corpus tests share."""

from __future__ import annotations

import random

import pytest
from made_texts import SCHEMA, prose


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts with near copies, and odd rows: null, empty, blank, very long and repeated ones, and columns with common names."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(60, 200), lang) for lang in ("xa", "yo") for _ in range(20)]
    texts += [texts[0], texts[0] + " end", texts[1].replace(" ", "  ", 1), None, "", " \n\t", "x", prose(rng, 40_000), "a" * 100_000, "ünï 语言   é", None]
    rows = [(i, t, None if i % 7 == 0 else "yo" if 20 <= i < 40 else "xa", "k", i, "f") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
