"""The pipeline for training data: how its texts reach Python functions."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowsmith.session import BATCH_BYTES


@pytest.fixture
def own_limit(spark):
    """Whatever limit a test sets, the session has none before and after it."""
    spark.conf.unset(BATCH_BYTES)
    yield
    spark.conf.unset(BATCH_BYTES)


def largest_batch(spark) -> int:
    @F.pandas_udf("long")
    def size(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    texts = spark.range(0, 1000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    return texts.select(F.max(size("text"))).first()[0]


def test_long_texts_reach_python_in_small_batches(spark, own_limit):
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    corpus_pipeline.drop_near_copies(spark, docs, "")
    assert largest_batch(spark) < 3_000_000  # of 10,000,000


def test_a_limit_of_the_session_stays(spark, own_limit):
    spark.conf.set(BATCH_BYTES, "5m")
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    corpus_pipeline.drop_near_copies(spark, docs, "")
    assert spark.conf.get(BATCH_BYTES) == "5m"
