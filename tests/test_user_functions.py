"""User Python code through Arrow batches gives the same answers as the built-in expressions."""

from __future__ import annotations

import pytest

from rowsmith.operators.udfs import combine
from rowsmith.plans import orders, user_functions
from tests.conftest import data_dir


def test_combine_does_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    one = user_functions.product_sales_user_combine(spark, root)
    d = spark.read.parquet(f"{root}/order_details.parquet").repartition(13)
    many = combine(d.select("productid", "quantity", "unitprice"), ["productid"], user_functions.PRODUCT_SALES)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_combine_groups_null_keys_together(spark):
    df = spark.createDataFrame(
        [(None, 2, "1.50"), (1, 3, "2.00"), (None, None, "9.99"), (1, 1, "1.00"), (None, 1, "0.50")],
        "productid BIGINT, quantity INT, unitprice STRING",
    ).selectExpr("productid", "quantity", "CAST(unitprice AS DECIMAL(18,2)) AS unitprice").repartition(3)
    rows = {r["productid"]: (r["cnt"], r["qty"], str(r["value"])) for r in
            combine(df, ["productid"], user_functions.PRODUCT_SALES).collect()}
    assert rows == {None: (3, 3, "3.50"), 1: (2, 4, "7.00")}
