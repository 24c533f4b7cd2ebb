"""Routing writes one folder per tag; fan-out feeds several outputs from one scan."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowsmith.operators.routing import fan_out, tag_rows, write_routes
from rowsmith.plans import territories
from rowsmith.session import fresh_path
from rowsmith.sources.tables import read_table
from tests.conftest import data_dir


def test_routes_are_written_to_one_folder_per_tag(spark):
    out = fresh_path(spark, "routes-test")
    tagged = territories.territory_parity_routing(spark, data_dir("odd"), out)
    folders = sorted(f for f in os.listdir(out.replace("file:", "")) if f.startswith("tag="))
    tags = sorted({r["tag"] for r in tagged.collect()})
    assert folders == [f"tag={t}" for t in tags] and set(tags) <= {"Even", "Odd", "None"}
    back = spark.read.json(out)
    assert back.count() == read_table(spark, data_dir("odd"), "territories").count()


def test_fan_out_reads_its_input_once(spark):
    regions = read_table(spark, data_dir("sf0.01"), "regions")
    both = fan_out(regions, {
        "lower": [F.lower("regionname").alias("name")],
        "upper": [F.upper("regionname").alias("name")],
    })
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert both.count() == 2 * regions.count()


def test_tags_partition_rows_with_a_default(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k BIGINT")
    got = sorted((r["k"] is None, r["tag"]) for r in tag_rows(df, [("one", F.col("k") == 1)], "other").collect())
    assert got == [(False, "one"), (False, "other"), (True, "other")]
    out = fresh_path(spark, "tags-test")
    write_routes(tag_rows(df, [("one", F.col("k") == 1)], "other"), out)
    assert spark.read.json(out).count() == 3
