"""Jobs that keep warehouse tables up to date: keyed updates, monthly partitions, tables laid out by key."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from decimal import Decimal

import pytest

from rowsmith.functions.payloads import decode_points
from rowsmith.plans import reporting
from rowsmith.plans.common import SIDE_OUTPUTS
from rowsmith.session import fresh_path
from rowsmith.sources.catalog import ensure_database, ensure_keyed_table, upsert
from rowsmith.sources.tables import SCHEMAS
from tests.conftest import data_dir


@pytest.fixture
def database(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, fresh_path(spark, "warehouse-test"))
    return name


def folder_of(spark, **tables):
    """A folder with the given rows (made up for the tests) as tables; those not given are empty."""
    root = fresh_path(spark, "tables")
    for name in ("customer_lines", "order_headers", "order_details", "products", "categories"):
        spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_equals_a_dictionary(spark, database):
    table, rng, want = f"{database}.items", random.Random(1), {}
    ensure_keyed_table(spark, table, "name STRING, id BIGINT", buckets=5)
    for size in (40, 10, 1, 0):
        new = {rng.choice([None, *range(60)]): f"{size}-{i}" for i in range(size)}
        upsert(spark.createDataFrame(list(new.items()), "id BIGINT, name STRING"), table, "id")
        want |= new
        assert rows(spark.table(table).select("id", "name")) == sorted(want.items(), key=repr)


def test_upsert_leaves_other_buckets_alone(spark, database):
    table = f"{database}.items"
    ensure_keyed_table(spark, table, "id BIGINT", buckets=8)
    upsert(spark.range(100), table, "id")
    before = set(spark.table(table).inputFiles())
    upsert(spark.range(1), table, "id")
    assert len(before & set(spark.table(table).inputFiles())) == 7


def customer_line(number, company="Birch", city="Aldmere"):
    return f" C{number:09d} ,{company},a,b,c,{city},,1,Italy,2,"


def header(order, day, country="Italy"):
    return (order, "C1", 1, day, day, None, 1, None, "n", "a", "c", None, None, country)


def test_months_are_replaced_one_by_one(spark, database):
    table, may, june = f"{database}.sales", dt.date(2024, 5, 7), dt.date(2024, 6, 30)
    line = lambda order, quantity: (order, 1, Decimal(2), quantity, Decimal(0))
    both = folder_of(spark, order_headers=[header(1, may), header(2, june), header(2, june), header(3, june, None)],
                     order_details=[line(1, 1), line(2, 5), line(2, 5), line(3, None), line(9, 1)], products=[(1, "p", 1, None, "", 1.0, 1, 1, 1, 0)])
    reporting.monthly_sales_mart(spark, both, table)
    stored = rows(spark.table(table))
    assert len(rows(SIDE_OUTPUTS["monthly_sales_mart.rejected"])) == 1
    reporting.monthly_sales_mart(spark, both, table)
    assert rows(spark.table(table)) == stored
    later = folder_of(spark, order_headers=[header(2, june)], order_details=[line(2, 7)])
    reporting.monthly_sales_mart(spark, later, table)
    assert {(r.order_month, r.units, r.orders) for r in spark.table(table).collect()} == {(may.replace(day=1), 1, 1), (june.replace(day=1), 7, 1)}
    assert reporting.monthly_sales_mart(spark, folder_of(spark), table).count() == 0


def test_bills_need_no_shuffle_and_reruns_replace_the_tables(spark, database):
    for _ in range(2):
        bills = reporting.order_bills_load(spark, data_dir("sf0.001"), database, buckets=4)
        assert "Exchange hashpartitioning" not in bills._jdf.queryExecution().executedPlan().toString()
    for stored, source in (("orders_by_id", "order_headers"), ("lines_by_id", "order_details")):
        assert rows(spark.table(f"{database}.{stored}")) == rows(spark.read.parquet(f"{data_dir('sf0.001')}/{source}.parquet"))


def test_a_profile_reads_its_table_once(spark):
    frame = spark.read.parquet(f"{data_dir('sf0.001')}/order_headers.parquet")
    plan = reporting.column_profile(frame)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_profile_of_empty_columns_and_tables(spark):
    schema = "a DOUBLE, b STRING, c DATE"
    some = spark.createDataFrame([(0.0, "", None), (-0.0, "é", None), (None, "z", None)], schema)
    assert rows(reporting.column_profile(some)) == [("a", 3, 1, 1, 0.0, 0.0, None, None), ("b", 3, 0, 3, None, None, "", "é"), ("c", 3, 3, 0, None, None, None, None)]
    assert rows(reporting.column_profile(some.limit(0))) == [(c, 0, 0, 0, None, None, None, None) for c in "abc"]


def test_numbers_in_payloads(spark):
    texts = {'"1.5d"': None, '"NaN"': None, '"Infinity"': None, "true": None, '"7"': 7.0, "-1.5e1": -15.0, '".5"': 0.5}
    messages = spark.createDataFrame([(i, f'{{"latitude": {t}}}') for i, t in enumerate(texts)], "message_id BIGINT, payload STRING")
    assert [r.latitude for r in decode_points(messages).orderBy("message_id").collect()] == list(texts.values())
