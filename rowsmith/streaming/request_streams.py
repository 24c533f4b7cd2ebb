"""Streaming jobs over the web request log: de-duplicated storage and two-minute window counts.

Copies of a message are identical rows (same ``message_id`` and times). Rows published more
than ``max_delay`` after their event time are late and dropped by a per-row rule, so the result
does not depend on how the input is cut into micro-batches; the watermark (same delay) only
bounds how long de-duplication and window state are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans.common import output_path, run_database
from rowsmith.session import ensure_checkpoint_dir
from rowsmith.streaming.common import (
    BATCH_COLUMN, FINAL_BATCH, batch_source, ensure_batch_table, first_copies, launch, not_yet_written, open_windows,
    overwrite_batch, refuse_if_filled, since, state_partitions, stream_source,
)

WINDOW = "2 minutes"
MAX_DELAY = "2 hours"
USER_WINDOW_SCHEMA = "user_id STRING, request_cnt BIGINT, window_start TIMESTAMP"
ERROR_WINDOW_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, total BIGINT, errors BIGINT"


def kept_requests(requests: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Requests published at most ``max_delay`` after their event time, each message once."""
    on_time = requests.where(F.col("publish_time") <= F.col("event_timestamp") + F.expr(f"INTERVAL {max_delay}"))
    return on_time.withWatermark("event_timestamp", max_delay).dropDuplicates(["message_id", "event_timestamp"])


def user_window_counts(kept: DataFrame, window: str = WINDOW) -> DataFrame:
    """Non-null request lines per user and tumbling window (epoch-aligned, UTC)."""
    grouped = kept.groupBy(F.window("event_timestamp", window).alias("w"), "user_id")
    return grouped.agg(F.count("http_request").alias("request_cnt")).select(
        "user_id", "request_cnt", F.col("w.start").alias("window_start")
    )


def error_window_counts(kept: DataFrame, window: str = WINDOW) -> DataFrame:
    """Requests and server errors (responses 500-599) per tumbling window."""
    grouped = kept.groupBy(F.window("event_timestamp", window).alias("w"))
    errors = F.count(F.when(F.col("http_response").between(500, 599), 1))
    return grouped.agg(F.count(F.lit(1)).alias("total"), errors.alias("errors")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "errors"
    )


def _write_batches(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, table, batch_id)
    return write


def _windowed_to_table(spark: SparkSession, source_folder: str, aggregate, schema: str, keys: list[str],
                       table: str, checkpoint: str, final: bool, files_per_batch: int | None,
                       every: str | None, source: DataFrame | None, partitions: int | None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    ensure_batch_table(spark, table, schema)
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    refuse_if_filled(spark, table, checkpoint)
    overwrite_batch(spark.createDataFrame([], schema), table, FINAL_BATCH)
    messages = source if source is not None else stream_source(spark, source_folder, "requests", files_per_batch)
    stream = aggregate(kept_requests(messages))
    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batches(table)))
    with state_partitions(spark, partitions):
        _, watermark = launch(writer, every)
    if final and not every and source is None:
        recent = since(batch_source(spark, source_folder, "requests"), "event_timestamp", watermark, WINDOW)
        closing = aggregate(kept_requests(recent))
        end = F.col("window_end") if "window_end" in closing.columns else (
            F.col("window_start") + F.expr(f"INTERVAL {WINDOW}"))
        closing = open_windows(closing, end, watermark)
        closing = not_yet_written(closing, spark.table(table).where(F.col(BATCH_COLUMN) != FINAL_BATCH), keys)
        _write_batches(table)(closing.checkpoint(eager=True), FINAL_BATCH)
    return spark.table(table).select(*columns)


def request_counts_per_window_stream(spark: SparkSession, root: str, table: str | None = None,
                                     checkpoint: str | None = None, final: bool = True,
                                     files_per_batch: int | None = None, every: str | None = None,
                                     source: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Stream requests into a table of non-null request counts per user and two-minute window.

    Refuses to start when the target holds rows and there is no checkpoint to resume from.
    With ``every``, the query keeps running on that trigger interval. ``source`` replaces the
    file replay with another stream of request rows (such as ``decode_json_messages`` over
    ``kafka_messages``); the end-of-input flush then does not apply. ``partitions`` sets the number
    of state partitions at the first start (default: the cluster's core count). Returns the table.
    """
    table = table or f"{run_database(spark, 'requests')}.request_counts"
    checkpoint = checkpoint or output_path(spark, "request_counts_checkpoint", None)
    return _windowed_to_table(spark, root, user_window_counts, USER_WINDOW_SCHEMA, ["user_id", "window_start"],
                              table, checkpoint, final, files_per_batch, every, source,
                              partitions)


def request_errors_per_window_stream(spark: SparkSession, root: str, table: str | None = None,
                                     checkpoint: str | None = None, final: bool = True,
                                     files_per_batch: int | None = None, every: str | None = None,
                                     source: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Stream requests into a table of request and server-error counts per two-minute window.

    With ``every``, the query keeps running on that trigger interval; ``source`` replaces the file
    replay as in ``request_counts_per_window_stream``. Returns the table."""
    table = table or f"{run_database(spark, 'requests')}.request_errors"
    checkpoint = checkpoint or output_path(spark, "request_errors_checkpoint", None)
    return _windowed_to_table(spark, root, error_window_counts, ERROR_WINDOW_SCHEMA, ["window_start"],
                              table, checkpoint, final, files_per_batch, every, source,
                              partitions)


def request_dedup_stream(spark: SparkSession, root: str, table: str | None = None,
                         checkpoint: str | None = None, max_delay: str = MAX_DELAY,
                         files_per_batch: int | None = None, every: str | None = None,
                         source: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Stream requests into a table holding each message once (continuously with ``every``;
    ``source`` replaces the file replay with another stream of request rows).

    Each micro-batch drops repeats within itself and messages that the table already holds, so a copy
    is found however late it comes and no first copy is lost. ``max_delay`` and ``partitions`` are
    accepted for compatibility; no state is kept between batches besides the table.
    """
    table = table or f"{run_database(spark, 'requests')}.requests_once"
    checkpoint = checkpoint or output_path(spark, "request_dedup_checkpoint", None)
    stream = source if source is not None else stream_source(spark, root, "requests", files_per_batch)
    ensure_batch_table(spark, table, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema.fields))

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(first_copies(batch, spark.table(table), batch_id).select(*stream.columns), table, batch_id)

    launch(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), every)
    return spark.table(table).select(*stream.columns)
