"""Bounded chunks per key, sessions across days, and words through a table function."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.grouping import numbered_chunks, sessions
from rowsmith.plans import orders, user_functions
from tests.conftest import data_dir


def test_chunks_are_full_and_numbered_without_gaps(spark):
    rows = [("hot", i % 3) for i in range(100)] + [(None, 1)] * 7 + [("one", 5)]
    chunks = numbered_chunks(spark.createDataFrame(rows, "k string, v long").repartition(6), "k", 4)
    assert Counter((r.k, r.v) for r in chunks.collect()) == Counter(rows)
    sizes = {(r.k, r.chunk): r["count"] for r in chunks.groupBy("k", "chunk").count().collect()}
    assert sizes == {**{("hot", c): 4 for c in range(1, 26)}, (None, 1): 4, (None, 2): 3, ("one", 1): 1}
    assert numbered_chunks(chunks.limit(0).drop("chunk"), "k", 4).count() == 0


def test_sessions_span_days_and_end_after_the_gap(spark):
    at = datetime(2024, 3, 1, 23, 40)
    minutes = [0, 30, 60, 60, 91, 5000]  # the last two each come more than 30 minutes after the one before
    events = spark.createDataFrame([(u, at + timedelta(minutes=m)) for u in ("a", None) for m in minutes], "u string, t timestamp")
    found = sessions(events, ["u"], "t", F.make_dt_interval(mins=F.lit(30)))
    want = [(0, 60, 4), (91, 91, 1), (5000, 5000, 1)]
    got = {(r.u, (r.start - at).total_seconds() / 60, (r.end - at).total_seconds() / 60, r.n) for r in found.collect()}
    assert got == {(u, *w) for u in ("a", None) for w in want}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("n", [1, 7, 1000])
def test_product_groups_hold_every_line_once(spark, folder, n):
    root = data_dir(folder)
    lines, products = Counter(), defaultdict(Counter)
    for r in spark.read.parquet(f"{root}/order_details.parquet").collect():
        lines[r.productid, r.orderid, r.quantity, r.unitprice] += 1
    for r in spark.read.parquet(f"{root}/products.parquet").collect():
        products[r.productid][r.productname, r.unitprice] += 1
    per_id = Counter()
    for (productid, *_), count in lines.items():
        per_id[productid] += count
    got, chunks = Counter(), defaultdict(list)
    for r in orders.product_order_bounded_groups(spark, root, n).collect():
        assert len(r.lines) <= n and Counter(map(tuple, r.products)) == products[r.productid]
        got.update((r.productid, *line) for line in r.lines)
        chunks[r.productid].append(r.chunk)
    assert got == lines
    assert {k: sorted(v) for k, v in chunks.items()} == {
        k: list(range(1, max(1, math.ceil(per_id[k] / n)) + 1)) for k in {*per_id, *products}}


@pytest.mark.parametrize("prefix", ["S", ""])
def test_name_words(spark, prefix):
    root = data_dir("odd")
    want = Counter((r.territoryid, i, word, word.startswith(prefix))
                   for r in spark.read.parquet(f"{root}/territories.parquet").collect()
                   for i, word in enumerate(re.findall(r"[\w']+", r.territoryname or ""), start=1))
    assert Counter(map(tuple, user_functions.territory_udtf_rows(spark, root, prefix).collect())) == want


def test_decoded_ids_keep_their_digits(spark, tmp_path):
    rows = [("9007199254740993", "a", 1), ("1e3", "b", 2), (" 7 ", "c", None), (None, "d", 9)]
    spark.createDataFrame(rows, "territoryid string, territoryname string, regionid long").write.parquet(f"{tmp_path}/territories.parquet")
    got = {r.territoryname: r.territoryid for r in user_functions.territory_region_decode_per_partition(spark, str(tmp_path)).collect()}
    assert got == {"a": 9007199254740993, "b": None, "c": 7, "d": None}
