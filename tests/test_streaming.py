"""Streaming jobs over files that arrive in several micro-batches, with restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowsmith.session import fresh_path
from rowsmith.streaming import request_streams, ride_streams
from rowsmith.sources.tables import SCHEMAS
from rowsmith.streaming.common import (
    ConnectorMissing, StreamClosed, TargetNotEmpty, batch_source, decode_json_messages, kafka_messages,
)

T0 = dt.datetime(2024, 3, 4, 10, 0, 0, tzinfo=dt.timezone.utc)

REQUEST_SCHEMA = pa.schema([
    ("message_id", pa.int64()), ("publish_time", pa.timestamp("us", tz="UTC")),
    ("event_timestamp", pa.timestamp("us", tz="UTC")), ("http_request", pa.string()),
    ("http_response", pa.int64()), ("user_id", pa.string()),
])


def _at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Made-up request messages, in publish order, cut into four files. Message 2 is delivered again
# in a later file; message 7 is published 3 hours after its event time (late); message 5 has no
# request line; message 8 has no user.
FILES = [
    [(1, _at(0.1), _at(0.0), "GET / HTTP/1.1", 200, "u1"),
     (2, _at(0.5), _at(0.4), "GET /a HTTP/1.1", 500, "u1")],
    [(3, _at(3.0), _at(2.9), "POST /b HTTP/1.1", 503, "u2"),
     (2, _at(0.5), _at(0.4), "GET /a HTTP/1.1", 500, "u1")],
    [(4, _at(60.0), _at(59.0), "GET /c HTTP/1.1", 200, "u1"),
     (5, _at(61.0), _at(1.0), None, 404, "u2")],
    [(6, _at(300.0), _at(299.5), "GET /d HTTP/1.1", 200, "u3"),
     (7, _at(301.0), _at(121.0), "GET /late HTTP/1.1", 200, "u3"),
     (8, _at(302.0), _at(301.5), "GET /e HTTP/1.1", 502, None)],
]


def _write_files(folder: str, name: str, batches, schema) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"{name}-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _local(path: str) -> str:
    return path.replace("file:", "")


def _table(spark) -> str:
    db = f"stream_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_path(spark, 'warehouse-stream')}'")
    return db


def test_user_window_counts_survive_batches_restart_and_redelivery(spark):
    folder = _local(fresh_path(spark, "requests-stream"))
    table = f"{_table(spark)}.counts"
    checkpoint = fresh_path(spark, "requests-checkpoint")
    _write_files(folder, "requests", FILES[:2], REQUEST_SCHEMA)
    request_streams.request_counts_per_window_stream(spark, folder, table, checkpoint, final=False, files_per_batch=1)
    _write_files(folder, "requests", FILES, REQUEST_SCHEMA)
    got = request_streams.request_counts_per_window_stream(spark, folder, table, checkpoint, final=True,
                                                            files_per_batch=1)
    rows = sorted((r["user_id"] or "", r["window_start"].isoformat(), r["request_cnt"]) for r in got.collect())
    assert rows == [
        ("", "2024-03-04T15:00:00", 1),
        ("u1", "2024-03-04T10:00:00", 2),
        ("u1", "2024-03-04T10:58:00", 1),
        ("u2", "2024-03-04T10:00:00", 0),
        ("u2", "2024-03-04T10:02:00", 1),
        ("u3", "2024-03-04T14:58:00", 1),
    ]
    batch = request_streams.user_window_counts(request_streams.kept_requests(batch_source(spark, folder, "requests")))
    assert sorted(got.collect(), key=repr) == sorted(batch.select(*got.columns).collect(), key=repr)


def test_closed_early_windows_are_stored_once_when_the_stream_continues(spark):
    folder = _local(fresh_path(spark, "requests-stream"))
    table = f"{_table(spark)}.counts"
    checkpoint = fresh_path(spark, "requests-checkpoint")
    _write_files(folder, "requests", FILES[:3], REQUEST_SCHEMA)
    request_streams.request_counts_per_window_stream(spark, folder, table, checkpoint, final=True, files_per_batch=1)
    _write_files(folder, "requests", FILES, REQUEST_SCHEMA)
    got = request_streams.request_counts_per_window_stream(spark, folder, table, checkpoint, final=True,
                                                            files_per_batch=1)
    keys = [(r["user_id"], r["window_start"]) for r in got.collect()]
    assert len(keys) == len(set(keys)) == 6


def test_error_windows_match_the_batch_result(spark):
    folder = _local(fresh_path(spark, "requests-stream"))
    _write_files(folder, "requests", FILES, REQUEST_SCHEMA)
    got = request_streams.request_errors_per_window_stream(spark, folder, f"{_table(spark)}.errors",
                                                            files_per_batch=2)
    rows = sorted((r["window_start"].isoformat(), r["total"], r["errors"]) for r in got.collect())
    assert rows == [("2024-03-04T10:00:00", 3, 1), ("2024-03-04T10:02:00", 1, 1),
                    ("2024-03-04T10:58:00", 1, 0), ("2024-03-04T14:58:00", 1, 0), ("2024-03-04T15:00:00", 1, 1)]


def test_window_stream_refuses_a_filled_target(spark):
    folder = _local(fresh_path(spark, "requests-stream"))
    _write_files(folder, "requests", FILES[:1], REQUEST_SCHEMA)
    table = f"{_table(spark)}.counts"
    spark.sql(f"CREATE TABLE {table} (user_id STRING, request_cnt BIGINT, window_start TIMESTAMP, batch_id BIGINT) "
              "USING parquet PARTITIONED BY (batch_id)")
    spark.sql(f"INSERT INTO {table} VALUES ('x', 1, TIMESTAMP'2024-01-01 00:00:00', 0)")
    with pytest.raises(TargetNotEmpty):
        request_streams.request_counts_per_window_stream(spark, folder, table)


def test_dedup_stream_stores_each_message_once_across_batches_and_restarts(spark):
    folder = _local(fresh_path(spark, "requests-stream"))
    table = f"{_table(spark)}.once"
    checkpoint = fresh_path(spark, "dedup-checkpoint")
    _write_files(folder, "requests", FILES[:1], REQUEST_SCHEMA)
    request_streams.request_dedup_stream(spark, folder, table, checkpoint, files_per_batch=1)
    _write_files(folder, "requests", FILES, REQUEST_SCHEMA)
    got = request_streams.request_dedup_stream(spark, folder, table, checkpoint, files_per_batch=1)
    assert sorted(r["message_id"] for r in got.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


RIDE_SCHEMA = pa.schema([("message_id", pa.int64()), ("publish_time", pa.timestamp("us", tz="UTC")),
                         ("payload", pa.string())])


def _point(ride, idx, ts, status, passengers='2', extra=""):
    return ('{"ride_id":"%s","point_idx":%d,"latitude":40.7,"longitude":-73.9,"timestamp":"%s",'
            '"meter_reading":1.5,"meter_increment":0.1,"ride_status":"%s","passenger_count":%s%s}'
            % (ride, idx, ts, status, passengers, extra))


# Made-up taxi messages: a redelivery across files, a cut-off payload, a JSON array, a string
# passenger count, an extra key, and a point (message 6) published hours after its event time.
RIDE_FILES = [
    [(1, _at(0.0), _point("r1", 0, "2024-03-04T05:00:01-05:00", "pickup")),
     (2, _at(0.1), _point("r1", 1, "2024-03-04T10:00:05Z", "enroute")),
     (3, _at(0.2), '{"ride_id":"r1","point_idx":2,"lat')],
    [(2, _at(0.1), _point("r1", 1, "2024-03-04T10:00:05Z", "enroute")),
     (4, _at(0.3), _point("r1", 3, "2024-03-04T10:00:14Z", "dropoff", '"3"', ',"tip_hint":1')),
     (5, _at(0.4), "[1, 2]")],
    [(6, _at(400.0), _point("r2", 0, "2024-03-04T10:00:20Z", "pickup")),
     (7, _at(400.5), _point("r3", 0, "2024-03-04T16:40:00Z", "pickup", "null"))],
]


def test_ride_decode_stream_quarantines_bad_payloads(spark):
    folder = _local(fresh_path(spark, "rides-stream"))
    db = _table(spark)
    _write_files(folder, "ride_messages", RIDE_FILES, RIDE_SCHEMA)
    points = ride_streams.ride_messages_decode_stream(spark, folder, db, files_per_batch=1)
    got = {r["message_id"]: r for r in points.collect()}
    assert sorted(got) == [1, 2, 4, 6, 7]
    assert got[4]["passenger_count"] == 3 and got[7]["passenger_count"] is None
    assert got[1]["event_time"] == dt.datetime(2024, 3, 4, 10, 0, 1)
    assert sorted(r["message_id"] for r in ride_streams.read_quarantine(spark, db).collect()) == [3, 5]


def test_ride_status_totals_drop_enroute_and_late_points(spark):
    folder = _local(fresh_path(spark, "rides-stream"))
    out = fresh_path(spark, "rides-out")
    _write_files(folder, "ride_messages", RIDE_FILES[:1], RIDE_SCHEMA)
    ride_streams.ride_status_totals_stream(spark, folder, out, final=False, files_per_batch=1)
    _write_files(folder, "ride_messages", RIDE_FILES, RIDE_SCHEMA)
    got = ride_streams.ride_status_totals_stream(spark, folder, out, files_per_batch=1)
    with pytest.raises(StreamClosed):
        ride_streams.ride_status_totals_stream(spark, folder, out)
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert rows == [
        ("dropoff", 1, 3, "2024-03-04T10:00:00Z", "2024-03-04T10:00:15Z"),
        ("pickup", 1, 2, "2024-03-04T10:00:00Z", "2024-03-04T10:00:15Z"),
        ("pickup", 1, None, "2024-03-04T16:40:00Z", "2024-03-04T16:40:15Z"),
    ]


def test_continuous_run_then_bounded_finish_equals_the_batch_result(spark):
    folder = _local(fresh_path(spark, "requests-stream"))
    table = f"{_table(spark)}.counts"
    checkpoint = fresh_path(spark, "requests-checkpoint")
    _write_files(folder, "requests", FILES, REQUEST_SCHEMA)
    request_streams.request_counts_per_window_stream(spark, folder, table, checkpoint, files_per_batch=1,
                                                      every="1 second")
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    got = request_streams.request_counts_per_window_stream(spark, folder, table, checkpoint, final=True)
    batch = request_streams.user_window_counts(request_streams.kept_requests(batch_source(spark, folder, "requests")))
    assert sorted(got.collect(), key=repr) == sorted(batch.select(*got.columns).collect(), key=repr)


def test_json_messages_feed_the_window_job_and_kafka_needs_its_connector(spark):
    folder = _local(fresh_path(spark, "request-messages"))
    os.makedirs(folder)
    for i, rows in enumerate(FILES):
        with open(os.path.join(folder, f"part-{i}.json"), "w", encoding="utf-8") as f:
            for m, pub, evt, req, resp, user in rows:
                f.write(json.dumps({"message_id": m, "publish_time": pub.isoformat(), "event_timestamp": evt.isoformat(),
                                    "http_request": req, "http_response": resp, "user_id": user}) + "\n")
        os.utime(os.path.join(folder, f"part-{i}.json"), (1_700_000_000 + i, 1_700_000_000 + i))
    messages = spark.readStream.option("maxFilesPerTrigger", 1).text(folder)
    source = decode_json_messages(messages, SCHEMAS["requests"], publish_time=None)
    got = request_streams.request_counts_per_window_stream(spark, folder, f"{_table(spark)}.counts",
                                                            fresh_path(spark, "messages-checkpoint"), source=source)
    rows = sorted((r["user_id"], r["window_start"].isoformat(), r["request_cnt"]) for r in got.collect())
    assert rows == [("u1", "2024-03-04T10:00:00", 2), ("u1", "2024-03-04T10:58:00", 1),
                    ("u2", "2024-03-04T10:00:00", 0), ("u2", "2024-03-04T10:02:00", 1)]
    with pytest.raises(ConnectorMissing):
        kafka_messages(spark, "localhost:9092", "requests")


def test_dedup_stream_takes_another_source(spark):
    folder = _local(fresh_path(spark, "requests-stream"))
    _write_files(folder, "requests", FILES, REQUEST_SCHEMA)
    source = spark.readStream.schema(SCHEMAS["requests"]).option("maxFilesPerTrigger", 2).parquet(folder)
    got = request_streams.request_dedup_stream(spark, "unused", f"{_table(spark)}.once", source=source)
    assert sorted(r["message_id"] for r in got.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


def _ends_of(files, gap_minutes=10):
    """(ride, outcome, first, last, messages) of each ride, followed message by message."""
    rides = {}
    for message, at, payload in sorted({row for rows in files for row in rows}, key=lambda r: (r[1], r[0])):
        try:
            point = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(point, dict) or not isinstance(point.get("ride_id"), str):
            continue
        ride = rides.setdefault(point["ride_id"], ["lost", at, at, 0, False])
        ride[4] |= at - ride[2] > dt.timedelta(minutes=gap_minutes)
        if not ride[4]:
            ride[2:4] = at, ride[3] + 1
            if point["ride_status"] == "dropoff":
                ride[0], ride[4] = "dropoff", True
    return sorted((k, v[0], v[1].replace(tzinfo=None), v[2].replace(tzinfo=None), v[3]) for k, v in rides.items())


def _made_up_rides(seed, rides=25):
    """Made-up taxi messages in publish order, some of them delivered twice, cut into files."""
    rng, rows = random.Random(seed), []
    for ride in range(rides):
        minute = rng.randrange(120)
        for i in range(rng.randrange(1, 9)):
            status = rng.choice(["enroute"] * 6 + ["dropoff", "Dropoff"])
            rows += [(len(rows) * 2, _at(minute), _point(f"r{ride}", i, "2024-03-04T10:00:00Z", status))] * rng.choice([1, 1, 1, 2])
            minute += rng.choice([0, 0.5, 3, 10, 10.001, 25])
    rows.sort(key=lambda r: r[1])
    cuts = sorted(rng.sample(range(1, len(rows)), 5))
    return [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]


@pytest.mark.parametrize("seed", [1, 2])
def test_rides_end_once_whatever_the_batches(spark, seed):
    folder, files = _local(fresh_path(spark, "rides-stream")), _made_up_rides(seed)
    table, checkpoint = f"{_table(spark)}.ends", fresh_path(spark, "ends-checkpoint")
    for upto in (2, 3, len(files)):  # stops and resumes, each time with more input
        _write_files(folder, "ride_messages", files[:upto], RIDE_SCHEMA)
        got = ride_streams.ride_ends_stream(spark, folder, table, checkpoint, files_per_batch=1, partitions=2)
        assert sorted(map(tuple, got.collect())) == _ends_of(files[:upto])


def test_lost_rides_are_reported_when_all_taxis_are_silent(spark):
    folder, table = _local(fresh_path(spark, "rides-stream")), f"{_table(spark)}.ends"
    now = dt.datetime.now(dt.timezone.utc)
    _write_files(folder, "ride_messages", [[(1, now, _point("r1", 0, "2024-03-04T10:00:00Z", "pickup"))]], RIDE_SCHEMA)
    ride_streams.ride_ends_stream(spark, folder, table, gap="1 second", slack="1 second", every="1 second", partitions=2)
    try:
        deadline = time.monotonic() + 120
        while spark.table(table).isEmpty() and time.monotonic() < deadline:
            time.sleep(2)
        assert [(r.ride_id, r.outcome, r.messages) for r in spark.table(table).collect()] == [("r1", "lost", 1)]
    finally:
        for query in spark.streams.active:
            query.stop()
