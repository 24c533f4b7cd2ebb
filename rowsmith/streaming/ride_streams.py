"""Streaming jobs over taxi-point messages: decoding with quarantine, status totals per 15-second
window published as JSON messages, and the end of each ride."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowsmith.functions.payloads import POINT_FIELDS, decode_points
from rowsmith.functions.records import utc_text
from rowsmith.plans.common import output_path, run_database
from rowsmith.streaming.common import (
    BATCH_COLUMN, FINAL_BATCH, batch_source, ensure_batch_table, first_copies, launch, mark_closed, not_yet_written, open_windows,
    overwrite_batch, refuse_if_closed, refuse_if_filled, since, state_partitions, stream_source,
)

WINDOW = "15 seconds"
MAX_DELAY = "2 hours"

# Columns of a decoded point as stored.
POINT_COLUMNS = ["message_id"] + [name for name, _ in POINT_FIELDS[:5]] + ["event_time"] + [
    name for name, _ in POINT_FIELDS[5:]
]

# Schema of a published status-total message.
STATUS_TOTAL_SCHEMA = (
    "ride_status STRING, num_rides BIGINT, total_passengers BIGINT, window_start STRING, window_end STRING"
)


# Columns of a decoded point as stored, with their types.
POINT_TABLE_SCHEMA = "message_id BIGINT, " + ", ".join(
    f"{name} {'TIMESTAMP' if name == 'event_time' else dict(POINT_FIELDS)[name].upper()}"
    for name in POINT_COLUMNS[1:]
) + ", publish_time TIMESTAMP"
QUARANTINE_SCHEMA = "message_id BIGINT, payload STRING, publish_time TIMESTAMP"


def _write_batch(points: str, quarantine: str):
    """Decode the messages of a batch that neither table holds yet, and write each to its table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        written = [batch.sparkSession.table(t).select("message_id", "publish_time", BATCH_COLUMN) for t in (points, quarantine)]
        new = decode_points(first_copies(batch, written[0].union(written[1]), batch_id), keep=["message_id", "payload", "publish_time"])
        new = new.persist()
        try:
            overwrite_batch(new.where("decoded").select(*POINT_COLUMNS, "publish_time"), points, batch_id)
            overwrite_batch(new.where(~F.col("decoded")).select("message_id", "payload", "publish_time"), quarantine, batch_id)
        finally:
            new.unpersist()
    return write


def ride_messages_decode_stream(spark: SparkSession, root: str, database: str | None = None,
                                checkpoint: str | None = None, max_delay: str = MAX_DELAY,
                                files_per_batch: int | None = None, every: str | None = None,
                                source: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Decode each distinct message into a typed point, written to the ``ride_points`` table;
    payloads that are not JSON objects go, with their message id, to ``ride_quarantine``.
    With ``every``, the query keeps running on that trigger interval; ``source`` replaces the file
    replay with another stream of (message_id, publish_time, payload) rows. Returns the decoded
    points written so far."""
    database = database or run_database(spark, "rides")
    points, quarantine = f"{database}.ride_points", f"{database}.ride_quarantine"
    ensure_batch_table(spark, points, POINT_TABLE_SCHEMA)
    ensure_batch_table(spark, quarantine, QUARANTINE_SCHEMA)
    checkpoint = checkpoint or output_path(spark, "ride_messages_decode_checkpoint", None)
    stream = source if source is not None else stream_source(spark, root, "ride_messages", files_per_batch)
    launch(stream.writeStream.foreachBatch(_write_batch(points, quarantine))
           .option("checkpointLocation", checkpoint), every)
    return spark.table(points).select(*POINT_COLUMNS)


def read_quarantine(spark: SparkSession, database: str) -> DataFrame:
    return spark.table(f"{database}.ride_quarantine").select("message_id", "payload")


def kept_points(messages: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Decoded pickup and dropoff points published at most ``max_delay`` after their event
    time, each message once."""
    points = decode_points(messages, keep=["message_id", "publish_time"]).where(
        F.col("decoded") & F.col("event_time").isNotNull() & F.col("ride_status").isNotNull()
        & (F.col("ride_status") != "enroute")
        & (F.col("publish_time") <= F.col("event_time") + F.expr(f"INTERVAL {max_delay}"))
    ).select("message_id", "event_time", "ride_status", "passenger_count")
    return points.withWatermark("event_time", max_delay).dropDuplicates(["message_id", "event_time"])


def status_totals(points: DataFrame, window: str = WINDOW) -> DataFrame:
    """Points and passengers per ride status and tumbling window, with window bounds as UTC text."""
    grouped = points.groupBy(F.window("event_time", window).alias("w"), "ride_status")
    return grouped.agg(
        F.count(F.lit(1)).alias("num_rides"), F.sum("passenger_count").alias("total_passengers")
    ).select(
        "ride_status", "num_rides", "total_passengers",
        utc_text(F.col("w.start")).alias("window_start"), utc_text(F.col("w.end")).alias("window_end"),
        F.col("w.end").alias("_end"),
    )


def as_message(totals: DataFrame) -> DataFrame:
    """One UTF-8 JSON message per result row."""
    cols = ["ride_status", "num_rides", "total_passengers", "window_start", "window_end"]
    return totals.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode published status-total messages back into columns."""
    return spark.read.text(folder).select(F.from_json("value", STATUS_TOTAL_SCHEMA).alias("m")).select("m.*")


def ride_status_totals_stream(spark: SparkSession, root: str, out: str | None = None,
                              checkpoint: str | None = None, final: bool = True,
                              files_per_batch: int | None = None, every: str | None = None,
                              source: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Pickups and dropoffs per 15-second event-time window with passenger totals, published as
    JSON messages to a file sink (exactly once through its checkpoint and commit log).

    ``final=True`` declares the input complete: the windows still open are published too, and the
    output is marked closed, so a later run on it is refused (published messages cannot be taken
    back). With ``every``, the query keeps running on that trigger interval; ``source`` replaces the
    file replay (the end-of-input flush then does not apply). Returns the published messages
    decoded into columns.
    """
    out = output_path(spark, "ride_status_totals", out)
    checkpoint = checkpoint or f"{out}/_checkpoint"
    refuse_if_closed(spark, out)
    messages = source if source is not None else stream_source(spark, root, "ride_messages", files_per_batch)
    totals = status_totals(kept_points(messages))
    writer = (as_message(totals).writeStream.format("text").outputMode("append")
              .option("path", f"{out}/messages").option("checkpointLocation", checkpoint))
    with state_partitions(spark, partitions):
        _, watermark = launch(writer, every)
    published = read_messages(spark, f"{out}/messages")
    if final and not every and source is None:
        recent = since(batch_source(spark, root, "ride_messages"), "publish_time", watermark, MAX_DELAY)
        closing = open_windows(status_totals(kept_points(recent)), F.col("_end"), watermark)
        closing = not_yet_written(closing, published, ["ride_status", "window_start"])
        # A run that stops before the mark leaves a folder that no later run reads.
        folder = f"closing-{uuid.uuid4().hex[:12]}"
        as_message(closing).write.mode("errorifexists").text(f"{out}/{folder}")
        mark_closed(spark, out, folder)
        return published.unionByName(read_messages(spark, f"{out}/{folder}"))
    return published


RIDE_END_SCHEMA = "ride_id STRING, outcome STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, messages BIGINT"
GAP = "10 minutes"
# How far messages of one source may be out of publish order, and how late a message may reach the stream.
ARRIVAL_SLACK = "1 minute"

# What is remembered of a ride: times in microseconds, the ids of the messages at the latest time (a copy of a
# message has its time), and whether the ride has ended.
RIDE_STATE = "first_seen BIGINT, last_seen BIGINT, messages BIGINT, latest ARRAY<BIGINT>, ended BOOLEAN"
RIDE_END = "ride_id STRING, outcome STRING, first_seen BIGINT, last_seen BIGINT, messages BIGINT"


def _follow_ride(gap: int):
    """Function of a ride's new messages and its state that returns the ride when it ends.

    ``gap`` is in microseconds. A timer reports the ride when the stream's clock has passed the gap and no
    message came; a message after the gap does so too, so the result doesn't depend on the batches.
    """
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = sorted(row for frame in frames for row in zip(frame["at"], frame["message_id"], frame["ride_status"]))
        if key[0] is None:  # the clock's own rows
            return
        first, last, messages, latest, ended = state.get if state.exists else (None, None, 0, [], False)
        outcome = "lost" if state.hasTimedOut and not ended else None
        for at, message, status in new:
            if ended or outcome or last is not None and (at < last or at == last and message in latest):
                continue
            if last is not None and at - last > gap:
                outcome = "lost"
                continue
            first, latest = at if first is None else first, [*latest, message] if at == last else [message]
            last, messages = at, messages + 1
            outcome = "dropoff" if status == "dropoff" else None
        ended = bool(ended or outcome)
        state.update((int(first), int(last), int(messages), [] if ended else [int(m) for m in latest], ended))
        if outcome:
            yield pd.DataFrame([(key[0], outcome, first, last, messages)], columns=["ride_id", "outcome", "first_seen", "last_seen", "messages"])
        if not ended:
            state.setTimeoutTimestamp(max((last + gap) // 1000, state.getCurrentWatermarkMs() + 1))

    return follow


def _as_ride_ends(rows: DataFrame) -> DataFrame:
    return rows.select("ride_id", "outcome", F.timestamp_micros("first_seen").alias("first_seen"),
                       F.timestamp_micros("last_seen").alias("last_seen"), "messages")


def ride_ends_stream(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None, gap: str = GAP,
                     slack: str = ARRIVAL_SLACK, final: bool = True, files_per_batch: int | None = None, every: str | None = None,
                     source: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Write each taxi ride once to ``table`` when it ends: by its dropoff, or as lost after a silence of over ``gap``.

    All times are publish times. Messages after a ride's end are ignored, for which the state keeps one small
    row per ride. With ``every`` the query keeps running, and a clock moves time on when no taxi sends
    anything; otherwise ``final=True`` also reports the rides that are open when the input ends, as lost, until
    a later run sees more of them. Returns the table.
    """
    table = table or f"{run_database(spark, 'rides')}.ride_ends"
    checkpoint = checkpoint or output_path(spark, "ride_ends_checkpoint", None)
    ensure_batch_table(spark, table, RIDE_END_SCHEMA)
    overwrite_batch(spark.createDataFrame([], RIDE_END_SCHEMA), table, FINAL_BATCH)
    refuse_if_filled(spark, table, checkpoint)
    messages = source if source is not None else stream_source(spark, root, "ride_messages", files_per_batch)
    points = decode_points(messages, keep=["message_id", "publish_time"]).where("ride_id IS NOT NULL") \
        .select("ride_id", "ride_status", "message_id", "publish_time")
    if every:
        clock = spark.readStream.format("rate").load()
        points = points.union(clock.select(F.lit(None).cast("string"), F.lit(None).cast("string"), "value", "timestamp"))
    timed = points.withWatermark("publish_time", slack).withColumn("at", F.unix_micros("publish_time"))
    length = spark.sql(f"SELECT unix_micros(timestamp_seconds(0) + INTERVAL {gap})").first()[0]
    ends = timed.groupBy("ride_id").applyInPandasWithState(
        _follow_ride(length), RIDE_END, RIDE_STATE, "append", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(_as_ride_ends(batch), table, batch_id)

    with state_partitions(spark, partitions):
        launch(ends.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), every)
    if final and not every:
        state = spark.read.format("statestore").load(checkpoint)
        still_open = state.select("key.ride_id", "value.groupState.*").where("NOT ended").withColumn("outcome", F.lit("lost"))
        overwrite_batch(_as_ride_ends(still_open), table, FINAL_BATCH)
    return spark.table(table).drop(BATCH_COLUMN)
