"""Batch jobs over taxi-point messages: per-ride boxes and summaries, status counts, joins, masks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.payloads import decoded_points
from rowsmith.plans.common import computed_once, output_path
from rowsmith.sources import files
from rowsmith.sources.tables import read_table

# Greeting per ride status: the literal lookup table joined to the points.
STATUS_GREETINGS = [("pickup", "On my way!"), ("dropoff", "I'm here!")]


def _points(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return decoded_points(read_table(spark, root, "ride_messages"), columns)


def ride_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Per ride: total meter increment and the latitude/longitude bounding box."""
    p = _points(spark, root, ["ride_id", "meter_increment", "latitude", "longitude"])
    return p.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.sum("meter_increment").alias("meter_sum"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lng"), F.max("longitude").alias("max_lng"),
    )


def ride_status_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Points per ride status, written as ``status:<tab>count`` text lines."""
    p = _points(spark, root, ["ride_status"])
    counts = p.groupBy("ride_status").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn(
        "line", F.concat(F.coalesce(F.col("ride_status"), F.lit("None")), F.lit(":\t"), F.col("count").cast("string"))
    )
    base = output_path(spark, "ride_status_counts", out)
    written = computed_once(counts, f"{base}/counts")
    files.write_lines("line", written, f"{base}/lines")
    return written


def ride_greetings_join(spark: SparkSession, root: str) -> DataFrame:
    """Points joined to the literal greeting table on ride status; other statuses drop out.

    The greeting table is a two-row literal, so it is broadcast.
    """
    p = _points(spark, root, ["timestamp", "ride_status"])
    greetings = spark.createDataFrame(STATUS_GREETINGS, "ride_status STRING, greeting STRING")
    return p.join(F.broadcast(greetings), "ride_status").select("timestamp", "ride_status", "greeting")


def ride_dropoff_mask(spark: SparkSession, root: str) -> DataFrame:
    """Dropoff points with more than one passenger: time, status and passenger count."""
    p = _points(spark, root, ["timestamp", "ride_status", "passenger_count"])
    mask = (F.col("ride_status") == "dropoff") & (F.col("passenger_count") > 1)
    return p.where(mask).select("timestamp", "ride_status", "passenger_count")


def ride_trip_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per ride: points, first and last event time, most passengers and the final meter reading
    (the reading at the largest point index; on a tie, the larger reading)."""
    p = _points(spark, root, ["ride_id", "event_time", "passenger_count", "point_idx", "meter_reading"])
    return p.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.max("passenger_count").alias("passengers"),
        F.max_by("meter_reading", F.struct("point_idx", "meter_reading")).alias("fare"),
    )
