"""Shared pieces of the streaming jobs: sources, checkpoints, sink guards and end-of-input flush.

Windows are emitted in append mode once the watermark passes their end, so each window is
written exactly once. When a replay of a bounded input ends, the last windows are still open
(no later event moves the watermark past them); ``final=True`` asks a job to close them by
computing just those windows in batch from the same input and adding the ones not yet written.
Tables keep such windows in a provisional partition that the next run clears, so a job that sees
more input later still stores every window once; message outputs, which cannot be withdrawn, are
marked closed instead.
"""

from __future__ import annotations

import json
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.session import ensure_checkpoint_dir
from rowsmith.sources.tables import SCHEMAS


def stream_source(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of table ``name`` in ``folder`` under its declared schema: Parquet files named
    ``name*.parquet``, or folders of that name that hold part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


class ConnectorMissing(RuntimeError):
    """Raised when a streaming connector's classes are not on the class path."""


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A stream of messages from a Kafka topic: ``value`` (bytes), ``timestamp`` (publish time) and
    the broker metadata. Needs Spark's Kafka connector on the class path."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
    except Exception as exc:
        raise ConnectorMissing("the Kafka connector (spark-sql-kafka) is not on the class path") from exc
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def decode_json_messages(messages: DataFrame, schema: str, value: str = "value",
                         publish_time: str | None = "timestamp") -> DataFrame:
    """Typed rows from JSON message values (text or UTF-8 bytes) under a declared DDL schema.

    Each value is parsed once (behind a one-row generator); values that do not parse as an object
    of that schema give a row of nulls, and ``publish_time`` (the broker's timestamp) is kept as
    ``publish_time`` when the schema does not carry it.
    """
    text = F.col(value).cast("string")
    keep = [F.col(publish_time).alias("publish_time")] if publish_time and "publish_time" not in schema else []
    parsed = messages.select(*keep, F.explode(F.array(F.from_json(text, schema))).alias("_m"))
    return parsed.select(*[c for c in parsed.columns if c != "_m"], "_m.*")


def batch_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same files as ``stream_source``, read as a batch."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _listing(spark: SparkSession, folder: str) -> list | None:
    """Entries of ``folder`` on its file system, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(path)) if fs.exists(path) else None


def has_commits(spark: SparkSession, checkpoint: str) -> bool:
    """True when the streaming checkpoint has committed at least one batch."""
    return bool(_listing(spark, f"{checkpoint}/commits"))


class StreamClosed(RuntimeError):
    """Raised when a stream whose input was declared complete is started again."""


def mark_closed(spark: SparkSession, out: str, closing: str) -> None:
    """Record that the stream writing to ``out`` has published its final results in folder ``closing``."""
    spark.createDataFrame([(closing,)], "value STRING").write.mode("errorifexists").text(f"{out}/_closed")


def refuse_if_closed(spark: SparkSession, out: str) -> None:
    if _listing(spark, f"{out}/_closed") is not None:
        raise StreamClosed(f"the stream writing to {out} already published its final windows")


class TargetNotEmpty(RuntimeError):
    """Raised when a fresh stream would write into a table that already holds rows."""


def refuse_if_filled(spark: SparkSession, table: str, checkpoint: str) -> None:
    """A fresh start (no committed batch) requires an empty target; a restart resumes."""
    if not has_commits(spark, checkpoint) and not spark.table(table).isEmpty():
        raise TargetNotEmpty(f"table {table} already holds rows and the stream has no checkpoint")


class OutOfOrder(RuntimeError):
    """Raised when messages arrived so far out of publish order that windows had closed without them."""


def run_to_end(query: StreamingQuery) -> str | None:
    """Wait for an available-now query to finish; return the last event-time watermark it reached.

    In publish order no kept row is older than the watermark, so a row dropped for its age means that
    the input was out of order: that is an error, not a silent loss.
    """
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    watermark = None
    for progress in query.recentProgress:
        dropped = sum(op["numRowsDroppedByWatermark"] for op in json.loads(progress.json)["stateOperators"])
        if dropped:
            raise OutOfOrder(f"{dropped} rows came after their windows had closed; feed the input in publish order")
        try:
            event_time = progress["eventTime"]
        except (KeyError, TypeError):
            event_time = getattr(progress, "eventTime", None)
        value = (event_time or {}).get("watermark")
        if value:
            watermark = value
    return watermark


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start stateful queries inside this block with ``partitions`` state partitions (default: the
    cluster's core count). A query fixes the count at its first start and keeps it for the life of
    its checkpoint; the session's own setting is restored afterwards."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def launch(writer, every: str | None) -> tuple[StreamingQuery, str | None]:
    """Start a configured stream writer.

    With ``every`` (such as ``"1 minute"``) the query keeps running on a processing-time trigger
    and is returned at once (find it later in ``spark.streams.active``). Without it, the query
    processes all input available now, stops, and its last watermark is returned too.
    """
    if every:
        return writer.trigger(processingTime=every).start(), None
    query = writer.trigger(availableNow=True).start()
    return query, run_to_end(query)


def open_windows(windowed: DataFrame, window_end: Column, watermark: str | None) -> DataFrame:
    """Rows of a batch window aggregate whose window the streaming run has not closed."""
    if watermark is None:
        return windowed
    return windowed.where(window_end > F.lit(watermark).cast("timestamp"))


def since(rows: DataFrame, ts: str, watermark: str | None, window: str) -> DataFrame:
    """Rows recent enough to fall in a window that ends after ``watermark`` (a superset, so the
    filter can reach the file scan; the exact cut is made on the windows)."""
    if watermark is None:
        return rows
    start = F.lit(watermark).cast("timestamp") - F.expr(f"INTERVAL {window}") * 2
    return rows.where(F.col(ts) >= start)


def not_yet_written(rows: DataFrame, written: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys are not in ``written`` (null-safe on every key)."""
    cond = [rows[k].eqNullSafe(written[k]) for k in keys]
    return rows.join(written.select(*keys), cond, "left_anti")


# Partition column of tables written by micro-batches: the id of the batch that wrote the rows.
BATCH_COLUMN = "batch_id"
# Batch id of the rows written when a bounded input ends: what is still open then. They are
# provisional: the next run clears them, and the stream writes those rows once they are settled.
FINAL_BATCH = -1


def ensure_batch_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create ``table`` with the columns of ``schema`` plus a ``batch_id`` partition column."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({schema}, {BATCH_COLUMN} BIGINT) USING parquet "
                  f"PARTITIONED BY ({BATCH_COLUMN})")


def overwrite_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of ``table`` with ``rows``: a micro-batch replayed after a
    failure rewrites its rows instead of adding them twice."""
    rows.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({BATCH_COLUMN} = {int(batch_id)}) SELECT * FROM {{rows}}",
        rows=rows,
    )


def first_copies(batch: DataFrame, written: DataFrame, batch_id: int) -> DataFrame:
    """Messages of a micro-batch that are not in ``written`` yet, each once.

    Copies of a message share ``message_id`` and ``publish_time``, so only written rows with publish
    times of this batch are read, whatever order messages arrive in. Rows that an earlier attempt at
    the same batch wrote don't count.
    """
    key = ["message_id", "publish_time"]
    low, high = batch.agg(F.min("publish_time"), F.max("publish_time")).first()
    near = F.col("publish_time").between(F.lit(low), F.lit(high)) | F.col("publish_time").isNull()
    seen = written.where(near & (F.col(BATCH_COLUMN) != batch_id)).select(*key)
    ensure_checkpoint_dir(batch.sparkSession)  # a table can't be overwritten while it is read
    return not_yet_written(batch.dropDuplicates(key), seen.checkpoint(), key)
