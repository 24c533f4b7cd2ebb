"""Distributed ranking, first rows and repeatable samples."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowsmith.operators.ordering import first_rows, ranked, sample_rows


def test_ranked_numbers_rows_in_total_order_across_partitions(spark):
    df = spark.range(0, 5000).select(
        F.col("id"), (F.col("id") % 97).cast("double").alias("price")
    ).withColumn("price", F.when(F.col("id") % 50 == 0, None).otherwise(F.col("price")))
    order = [F.col("price").desc_nulls_last(), F.col("id").asc()]
    got = ranked(df.repartition(7), order, partitions=5)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert got.count() == 5000
    assert got.exceptAll(want.select("rank", "id", "price")).count() == 0
    assert sorted(r["rank"] for r in got.collect()) == list(range(1, 5001))


def test_first_rows_breaks_ties_stably(spark):
    df = spark.createDataFrame([(3, "c"), (1, "b"), (1, "a"), (2, "z")], "d INT, k STRING")
    assert [r["k"] for r in first_rows(df, [F.col("d"), F.col("k")], 3).collect()] == ["a", "b", "z"]


def test_sample_has_fixed_size_and_repeats_for_a_seed(spark):
    df = spark.range(0, 1000).withColumn("v", F.col("id") % 3)
    a = sample_rows(df.repartition(4), 50, seed=7).collect()
    b = sample_rows(df.repartition(9), 50, seed=7).collect()
    c = sample_rows(df, 50, seed=8).collect()
    assert len(a) == 50 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert len(set(r["id"] for r in a)) == 50
    assert sample_rows(df.limit(10), 50, seed=1).count() == 10
