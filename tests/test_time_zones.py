"""Hour buckets and window bounds are UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowsmith.functions.records import utc_hour, utc_text
from rowsmith.plans import requests
from tests.conftest import data_dir


def _in_zone(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_text_and_hour_ignore_the_session_zone(spark):
    def run():
        df = spark.createDataFrame([("2024-03-04T06:12:45.5Z",)], "t STRING").select(F.col("t").cast("timestamp").alias("ts"))
        row = df.select(utc_text(F.col("ts")).alias("text"), F.unix_seconds(utc_hour(F.col("ts"))).alias("hour")).first()
        return row["text"], row["hour"]

    assert _in_zone(spark, "America/New_York", run) == _in_zone(spark, "UTC", run) == ("2024-03-04T06:12:45Z", 1709532000)
    assert _in_zone(spark, "Asia/Kolkata", run) == ("2024-03-04T06:12:45Z", 1709532000)


def test_hourly_reports_are_the_same_in_any_session_zone(spark):
    def run():
        df = requests.late_request_report(spark, data_dir("sf0.01"))
        return sorted((r[0], r[1], r[2]) for r in df.select(F.unix_seconds("event_hour"), "late", "max_delay_seconds").collect())

    assert _in_zone(spark, "Asia/Kolkata", run) == _in_zone(spark, "UTC", run)
