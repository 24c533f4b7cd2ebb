"""Values that must come through unchanged: payload types, keys, instants and nulls in copies."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.payloads import decode_points
from rowsmith.functions.records import utc_text
from rowsmith.operators.udfs import CombineFn, combine
from rowsmith.plans.warehouse import content_signature
from rowsmith.session import fresh_path
from rowsmith.streaming import request_streams
from rowsmith.streaming.common import OutOfOrder

COUNT = CombineFn(create=lambda: (0,), add=lambda acc, rows: (acc[0] + len(rows),), merge=lambda accs: (sum(a[0] for a in accs),),
                  finish=lambda acc: acc, accumulator="n BIGINT", output="n BIGINT")


@pytest.mark.parametrize("payload, decoded", [
    ('{"ride_id":"a"}', True), ("{}", True), ('{"ride_id":"a"} trailing', False), ('{"ride_id":"a"} {"ride_id":"b"}', False),
    ('{"ride_id":"a"},{"ride_id":"b"}', False), ("{'ride_id':'a'}", False), ('[{"ride_id":"a"}]', False), ("", False), (None, False),
])
def test_only_one_json_object_decodes(spark, payload, decoded):
    row = decode_points(spark.createDataFrame([(1, payload)], "message_id BIGINT, payload STRING")).first()
    assert row["decoded"] is decoded


def test_wrong_types_in_a_payload_are_null(spark):
    payload = '{"ride_id":123,"ride_status":"pickup","latitude":"x","point_idx":"7"}'  # made up
    row = decode_points(spark.createDataFrame([(1, payload)], "message_id BIGINT, payload STRING")).first()
    assert (row["ride_id"], row["ride_status"], row["latitude"], row["point_idx"]) == (None, "pickup", None, 7)


def test_utc_text_when_clocks_go_back(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.range(2).select(utc_text(F.timestamp_seconds(F.lit(1730611800) + F.col("id") * 3600)).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["t"] for r in rows] == ["2024-11-03T05:30:00Z", "2024-11-03T06:30:00Z"]


def test_combine_keeps_large_and_null_keys_exact_over_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        keys = [None, 2**53, 2**53 + 1, None, 2**53 + 1, None, 5]
        df = spark.createDataFrame([(k,) for k in keys], "k BIGINT").coalesce(1)
        assert {r["k"]: r["n"] for r in combine(df, ["k"], COUNT).collect()} == {None: 3, 2**53: 1, 2**53 + 1: 2, 5: 1}
        assert [r["n"] for r in combine(df, [], COUNT).collect()] == [7]
    finally:
        spark.conf.set(setting, before)


def test_signature_sees_a_value_that_changed_columns(spark):
    a, b = (spark.createDataFrame([row], "x STRING, y STRING") for row in (("v", None), (None, "v")))
    assert content_signature(a) != content_signature(b)


def _requests(spark, hours):
    """Made-up requests, one an hour, each delivered twice."""
    start = dt.datetime(2024, 3, 4, 10)
    rows = [(h, start + dt.timedelta(hours=h), start + dt.timedelta(hours=h), "GET / HTTP/1.1", 200, "u") for h in hours for _ in range(2)]
    return spark.createDataFrame(rows, "message_id BIGINT, publish_time TIMESTAMP, event_timestamp TIMESTAMP, "
                                       "http_request STRING, http_response BIGINT, user_id STRING").coalesce(1)


@pytest.mark.parametrize("order", [[0, 8, 16], [16, 8, 0]], ids=["in order", "reversed"])
def test_streams_over_a_folder_table(spark, order):
    folder = fresh_path(spark, "folder-table").replace("file:", "")
    for i, first in enumerate(order):
        _requests(spark, range(first, first + 8)).write.mode("append").parquet(f"{folder}/requests.parquet")
        for name in os.listdir(f"{folder}/requests.parquet"):
            path = f"{folder}/requests.parquet/{name}"
            if os.path.getmtime(path) > 1_700_001_000:
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    once = request_streams.request_dedup_stream(spark, folder, files_per_batch=1)
    assert sorted(r["message_id"] for r in once.collect()) == list(range(24))
    if order[0]:
        with pytest.raises(OutOfOrder):
            request_streams.request_errors_per_window_stream(spark, folder, files_per_batch=1)
    else:
        assert request_streams.request_errors_per_window_stream(spark, folder, files_per_batch=1).count() == 24
