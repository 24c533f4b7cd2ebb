"""Analyses of orders and requests, and loads under constraints, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter
from itertools import combinations

import pytest

from rowsmith.operators.constraints import Constraints
from rowsmith.operators.ordering import values_at
from rowsmith.plans import analysis, requests, warehouse
from rowsmith.plans.common import SIDE_OUTPUTS
from rowsmith.session import fresh_path
from rowsmith.sources.catalog import ensure_database
from rowsmith.sources.tables import SCHEMAS, TRADE_TABLES


def folder_of(spark, **tables):
    root = fresh_path(spark, "tables")
    for name in (*TRADE_TABLES, "requests"):
        spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("values", [[], [None], [7], [1] * 50 + [2] * 3, [random.Random(5).choice([None, *range(-40, 40)]) for _ in range(500)]])
def test_values_at_positions_equal_a_sorted_list(spark, values):
    full = sorted(v for v in values if v is not None)
    places = [0, 1, 2, 2, 50, 51, 377, len(full), len(full) + 1]
    want = sorted(full[p - 1] for p in places if 1 <= p <= len(full))
    assert values_at(spark.createDataFrame([(v,) for v in values], "v INT"), "v", places) == want


@pytest.mark.parametrize("part", [1, 7, 1000])
def test_pairs_of_large_baskets_are_counted_once(spark, part):
    rng = random.Random(2)
    baskets = {order: rng.sample(range(60), size) for order, size in enumerate([0, 1, 2, 40, 55, 7])}
    want = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    rows = spark.createDataFrame([(o, p) for o, products in baskets.items() for p in products], "orderid BIGINT, productid BIGINT")
    found = analysis.product_pairs(rows, part).collect()
    assert {(r.product_a, r.product_b): r.orders for r in found} == want and len(found) == len(want)


def test_funnel_needs_each_step_after_the_one_before(spark):
    day = dt.datetime(2024, 3, 4, 23, 50, tzinfo=dt.timezone.utc)
    visits = {"all": "pcx", "early cart": "cpx", "early checkout": "pxc", "second cart": "cpcx", "same time": "p", "next day": "pc....................x", "cart only": "cx"}
    pages = {"p": "GET /products/1 HTTP/1.1", "c": "GET /cart HTTP/1.1", "x": "GET /checkout HTTP/2.0", ".": "GET /cart/ HTTP/1.1"}
    rows = [(user, day + dt.timedelta(minutes=n), pages[step], 200) for user, steps in visits.items() for n, step in enumerate(steps)]
    rows += [("same time", day, pages["c"], 200), ("failed", day, pages["p"], 404), (None, day, pages["p"], 200)]
    table = [(n, at, at, page, status, user) for n, (user, at, page, status) in enumerate(rows * 2)]
    found = requests.request_purchase_funnel(spark, folder_of(spark, requests=table)).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 3, 4), 6, 4, 2)]


def test_analyses_of_empty_tables(spark):
    root = folder_of(spark)
    for job in (analysis.stock_reorder_list, analysis.products_bought_together, analysis.customer_value_scores, requests.request_purchase_funnel):
        assert job(spark, root).count() == 0


def test_loaded_tables_keep_their_constraints(spark):
    database = f"test_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, fresh_path(spark, "warehouse-test"))
    product = lambda key, category, name="p": (key, name, 1, category, "", 1.0, 1, 1, 1, 0)
    root = folder_of(
        spark, regions=[(1, "North"), (1, "South"), (2, None)],
        territories=[("a", "A", 1), ("a ", "A", 1), ("a", "B", 1), ("b", "B", 2), ("c", None, 9)],
        categories=[(1, "Tea", None)], products=[product(1, 1), product(2, None), product(3, 8), product(4, 8, None)])
    for _ in range(2):  # a rerun gives the same counts
        counts = {r.table_name: tuple(r)[1:] for r in warehouse.trade_tables_constrained_load(spark, root, database).collect()}
        assert counts == {"regions": (3, 1, 1, 0, 1), "territories": (5, 2, 1, 1, 1), "categories": (1, 1, 0, 0, 0), "products": (4, 2, 1, 1, 0),
                          "order_headers": (0,) * 5, "order_details": (0,) * 5}
        assert sorted(r.territoryid for r in spark.table(f"{database}.territories").collect()) == ["a", "a "]
        rejected = SIDE_OUTPUTS["trade_tables_constrained_load.rejected"].collect()
        assert ("territories", "orphan_rows", '{"territoryid":"b","territoryname":"B","regionid":2}') in [tuple(r) for r in rejected]


def test_key_columns_must_be_required():
    with pytest.raises(ValueError):
        Constraints(("a",), ("a", "b"))
