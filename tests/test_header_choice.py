"""Jobs that pick one header row per order, on tables where repeated order ids differ: every
output takes all its header fields from one real header row of its order, and keeps every line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import orders
from rowsmith.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


def _missing(rows, headers, cols):
    """Rows whose values in ``cols`` match no header row (null-safe equality)."""
    cond = [rows[c].eqNullSafe(headers[c]) for c in cols]
    return rows.join(headers, cond, "left_anti")


def _headers(spark, root, fields):
    return read_table(spark, root, "order_headers").select("orderid", *fields).distinct()


def test_lines_with_order_take_one_header_row_per_order(spark, root):
    fields = ["customerid", "orderdate", "shipcountry", "freight"]
    out = orders.order_lines_with_order(spark, root)
    details = read_table(spark, root, "order_details")
    assert out.count() == details.count()
    matched = out.join(_headers(spark, root, ["orderid"]).select("orderid"), "orderid", "left_semi")
    assert _missing(matched, _headers(spark, root, fields), ["orderid", *fields]).count() == 0
    per_order = matched.groupBy("orderid").agg(F.count_distinct(F.struct(*fields)).alias("n"))
    assert per_order.where("n > 1").count() == 0
    orphans = out.join(_headers(spark, root, []).select("orderid"), "orderid", "left_anti")
    assert orphans.where(F.coalesce(*[F.col(f).isNotNull() for f in fields])).count() == 0
    back = out.select("orderid", "productid", "unitprice", "quantity", "discount")
    assert back.exceptAll(details).count() == 0 and details.exceptAll(back).count() == 0


@pytest.mark.parametrize("job,fields", [
    (orders.order_lines_nested, ["customerid", "orderdate", "shipcountry"]),
    (orders.order_nested_table_load, ["customerid", "orderdate", "freight"]),
])
def test_nested_orders_take_one_header_row_and_every_line(spark, root, job, fields):
    out = job(spark, root)
    headers = _headers(spark, root, fields)
    assert out.count() == headers.select("orderid").distinct().count()
    assert _missing(out, headers, ["orderid", *fields]).count() == 0
    lines = out.select("orderid", F.inline("lines"))
    details = read_table(spark, root, "order_details").join(headers.select("orderid").distinct(), "orderid", "left_semi")
    details = details.select(*lines.columns)
    assert lines.exceptAll(details).count() == 0 and details.exceptAll(lines).count() == 0


def test_flat_groups_merge_one_header_row_into_every_line(spark, root):
    out = orders.order_lines_flat_groups(spark, root)
    merged = out.select("orderid", F.inline("merged"))
    headers = _headers(spark, root, ["customerid", "orderdate", "shipcountry"])
    assert _missing(merged, headers, ["orderid", "customerid", "orderdate", "shipcountry"]).count() == 0
    per_order = merged.groupBy("orderid").agg(
        F.count_distinct(F.struct("customerid", "orderdate", "shipcountry")).alias("n"))
    assert per_order.where("n > 1").count() == 0
    assert out.count() == headers.select("orderid").distinct().count()
