"""Aggregates: inventory totals, token counts, distinct-count estimates and key audits."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.text import word_tokens
from rowsmith.operators.aggregates import distinct_count_estimate, inventory, most_frequent, token_counts, with_count_line
from rowsmith.operators.audit import orphan_keys, primary_key_violations


def test_inventory_totals_are_zero_on_empty_input(spark):
    empty = spark.createDataFrame([], "cat BIGINT, qty INT, price DOUBLE")
    assert inventory(empty, [], "qty", "price").first().asDict() == {"cnt": 0, "qty": 0, "value": 0.0}


def test_inventory_skips_nulls_and_keeps_null_group(spark):
    df = spark.createDataFrame([(1, 2, 3.0), (1, None, 5.0), (None, 4, None)], "cat BIGINT, qty INT, price DOUBLE")
    rows = {r["cat"]: (r["cnt"], r["qty"], r["value"]) for r in inventory(df, ["cat"], "qty", "price").collect()}
    assert rows == {1: (2, 2, 6.0), None: (1, 4, 0.0)}


def test_token_counts_and_lines(spark):
    docs = spark.createDataFrame([("The the THE",), ("the",), (None,)], "text STRING")
    counts = with_count_line(token_counts(docs, word_tokens(F.col("text"))))
    assert sorted((r["word"], r["count"], r["line"]) for r in counts.collect()) == [
        ("THE", 1, "THE: 1"), ("The", 1, "The: 1"), ("the", 2, "the: 2")]


def test_distinct_count_estimate_is_exact_for_small_groups_and_close_for_large(spark):
    small = spark.range(0, 300).select(F.lit("small").alias("g"), (F.col("id") % 90).cast("string").alias("u"))
    large = spark.range(0, 200000).select(F.lit("large").alias("g"), (F.col("id") % 50000).cast("string").alias("u"))
    nulls = spark.createDataFrame([("nulls", None)], "g STRING, u STRING")
    got = {r["g"]: r["n"] for r in distinct_count_estimate(small.union(large).union(nulls), ["g"], "u", "n").collect()}
    assert got["small"] == 90 and got["nulls"] == 0
    assert abs(got["large"] - 50000) / 50000 < 0.05


def test_primary_key_violations_report_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (2, None), (None, None)], "a BIGINT, b BIGINT")
    rows = sorted((r["key_value"], r["occurrences"]) for r in primary_key_violations(df, "t", ["a", "b"]).collect())
    assert rows == [("1|1", 2), ("NULL:a", 2), ("NULL:b", 2)]


def test_orphan_keys_ignore_null_children(spark):
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "k BIGINT")
    parent = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    rows = [r.asDict() for r in orphan_keys(child, "k", parent, "id", "c->p").collect()]
    assert rows == [{"relation": "c->p", "key_value": "3", "orphan_rows": 2}]


@pytest.mark.parametrize("buckets", [1, 7, 65_536])
def test_most_frequent_equals_a_full_count(spark, buckets):
    rng = random.Random(buckets)
    for words, size in ((3, 0), (3, 50), (400, 400), (5000, 9000)):
        values = [rng.choice([None, "", *(f"w{i}" for i in range(words))]) if rng.random() < 0.7 else f"w{int(words * rng.random() ** 4)}" for _ in range(size)]
        want = sorted(Counter(values).items(), key=lambda x: (-x[1], x[0] is not None, x[0]))[:10]
        frame = spark.createDataFrame([(v,) for v in values], "word STRING")
        assert [tuple(r) for r in most_frequent(frame, "word", 10, buckets).collect()] == want
