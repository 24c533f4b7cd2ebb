"""Batch jobs over the web request log.

Redelivered copies of a message share its ``message_id`` and are identical rows. Jobs that count
messages project the columns they need before dropping copies, so the de-duplication shuffle
moves a few columns, not multi-kilobyte request lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.parse import with_shared
from rowsmith.functions.records import utc_day, utc_hour
from rowsmith.operators.aggregates import distinct_count_estimate
from rowsmith.operators.grouping import sessions
from rowsmith.operators.joins import broadcast_if_small
from rowsmith.plans.common import computed_once, output_path
from rowsmith.sources.tables import read_table

# A request line: upper-case method, one space, a path starting with '/', one space, HTTP/<n>.<n>.
REQUEST_LINE_PATTERN = r"\A([A-Z]+) (/\S*) HTTP/([0-9]+\.[0-9]+)\z"

# A request for a product page, the cart or the checkout; the group is the path.
SHOP_PAGE_PATTERN = r"\AGET (/products/[0-9]+|/cart|/checkout) HTTP/[0-9]+\.[0-9]+\z"

# Grouped count of request rows per response code.
RESPONSE_COUNT_SQL = """
SELECT http_response, COUNT(*) AS count
FROM {requests}
GROUP BY http_response
"""


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "requests")


def distinct_messages(requests: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``message_id`` carrying ``columns``.

    Copies of a message are identical rows, so a plain ``distinct`` over the projected columns
    drops them; it runs as a hash aggregate on the keys alone (``dropDuplicates`` on one column
    would carry the other columns in sort-based ``first`` buffers).
    """
    return requests.select("message_id", *columns).distinct()


def requests_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages per user id (null is its own group)."""
    messages = distinct_messages(_requests(spark, root), ["user_id"])
    return messages.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))


def request_line_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each distinct request line, every row counted."""
    r = _requests(spark, root)
    return r.groupBy("http_request").agg(F.count(F.lit(1)).alias("occurrences"))


def request_message_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows received and distinct message ids."""
    r = _requests(spark, root)
    return r.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("message_id").alias("messages"))


def request_line_fields(spark: SparkSession, root: str) -> DataFrame:
    """Method, path and protocol version from request lines of the expected shape."""
    r = _requests(spark, root)
    line = F.col("http_request")
    # One regular-expression test per line; a matching line has exactly two blanks, so its three
    # parts are the fields of a split on the blank.
    parts = F.when(line.rlike(REQUEST_LINE_PATTERN), F.split(line, " ", 3))
    staged = with_shared(r, ["message_id"], _parts=parts)
    return staged.select(
        "message_id",
        F.get(F.col("_parts"), 0).alias("method"),
        F.get(F.col("_parts"), 1).alias("path"),
        F.substr(F.get(F.col("_parts"), 2), F.lit(6)).cast("double").alias("version"),
    )


def request_response_sql_count(spark: SparkSession, root: str) -> DataFrame:
    """SQL count of request rows per response code."""
    return spark.sql(RESPONSE_COUNT_SQL, requests=_requests(spark, root))


def late_request_report(spark: SparkSession, root: str, delay_minutes: int = 10) -> DataFrame:
    """Messages published more than ``delay_minutes`` after their event time, per UTC event hour,
    with the largest delay in whole seconds."""
    messages = distinct_messages(_requests(spark, root), ["publish_time", "event_timestamp"])
    delay_us = F.unix_micros("publish_time") - F.unix_micros("event_timestamp")
    late = messages.where(delay_us > delay_minutes * 60 * 1_000_000)
    return late.groupBy(utc_hour(F.col("event_timestamp")).alias("event_hour")).agg(
        F.count(F.lit(1)).alias("late"),
        F.max(F.floor(delay_us / 1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def distinct_users_per_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per UTC hour of event time; exact for hours with few users."""
    r = _requests(spark, root).select(utc_hour(F.col("event_timestamp")).alias("event_hour"), "user_id")
    return distinct_count_estimate(r, ["event_hour"], "user_id", "users")


def request_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per user: a silence of more than ``gap_minutes`` ends one."""
    messages = distinct_messages(_requests(spark, root), ["user_id", "event_timestamp"])
    found = sessions(messages, ["user_id"], "event_timestamp", F.make_dt_interval(mins=F.lit(gap_minutes)))
    return found.select("user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("n").alias("requests"))


def request_purchase_funnel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per UTC day: users who saw a product page, of those who then saw the cart, and of those who then checked out.

    Each step must be later than the first time of the step before it. Only first and last times matter, so
    copies of a message need not be dropped, and a busy user's requests are reduced where they are read.
    Those times are stored in ``out``; as a table of known size they meet the cart requests without
    gathering a busy user's in one task.
    """
    path = F.regexp_extract("http_request", SHOP_PAGE_PATTERN, 1)
    pages = _requests(spark, root).where(F.col("http_response").between(200, 399) & F.col("user_id").isNotNull()).select(
        utc_day(F.col("event_timestamp")).alias("day"), "user_id", F.col("event_timestamp").alias("at"), path.alias("path")).where("path != ''")
    visits = pages.groupBy("day", "user_id").agg(
        F.min(F.when(F.col("path").startswith("/products/"), F.col("at"))).alias("viewed"),
        F.max(F.when(F.col("path") == "/checkout", F.col("at"))).alias("last_checkout")).where("viewed IS NOT NULL")
    visits = computed_once(visits, output_path(spark, "request_purchase_funnel", out))
    carts = pages.where("path = '/cart'").join(broadcast_if_small(visits), ["day", "user_id"]).where("at > viewed").groupBy("day", "user_id").agg(
        F.min("at").alias("carted"))
    return visits.join(carts, ["day", "user_id"], "left").groupBy("day").agg(
        F.count("*").alias("viewers"), F.count("carted").alias("carts"), F.count_if(F.col("last_checkout") > F.col("carted")).alias("checkouts"))
