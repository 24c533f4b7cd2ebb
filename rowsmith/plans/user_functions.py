"""Jobs that run user Python code through the Arrow-batched operators of ``operators.udfs``.

They compute results that built-in expressions also give (see ``orders.product_sales_combine`` and
``territories.territory_region_constant_decode``), and exist to run and check the user-function path:
a mergeable user aggregate with a partial phase, and a per-partition resource lifecycle.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.records import int_from_text
from rowsmith.operators.udfs import CombineFn, combine, map_with_resource, name_words_udtf, python_title, split_rows_udtf
from rowsmith.plans.territories import NO_REGION, REGION_NAMES
from rowsmith.sources.tables import read_table


def _sales_add(acc: tuple, rows: pd.DataFrame) -> tuple:
    cnt, qty, value = acc
    sold = rows[rows["quantity"].notna()]
    units = [int(q) for q in sold["quantity"]]
    gross = sum((Decimal(q) * Decimal(p) for q, p in zip(units, sold["unitprice"])), Decimal(0))
    return cnt + len(rows), qty + sum(units), value + gross


def _sales_merge(accs: list[tuple]) -> tuple:
    return (sum(int(a[0]) for a in accs), sum(int(a[1]) for a in accs),
            sum((Decimal(a[2]) for a in accs), Decimal(0)))


# Line count, units sold and sales value per product, as a user-defined mergeable aggregate.
PRODUCT_SALES = CombineFn(
    create=lambda: (0, 0, Decimal(0)),
    add=_sales_add,
    merge=_sales_merge,
    finish=lambda acc: acc,
    accumulator="cnt BIGINT, qty BIGINT, value DECIMAL(38,2)",
    output="cnt BIGINT, qty BIGINT, value DECIMAL(38,2)",
)


def product_sales_user_combine(spark: SparkSession, root: str) -> DataFrame:
    """Per product: order lines, units sold and sales value, through a user mergeable aggregate."""
    d = read_table(spark, root, "order_details").select("productid", "quantity", "unitprice")
    return combine(d, ["productid"], PRODUCT_SALES)


def _decode_regions(names: dict, batch: pd.DataFrame) -> pd.DataFrame:
    region = batch["regionid"].map(lambda r: names.get(int(r), NO_REGION) if pd.notna(r) else NO_REGION)
    return pd.DataFrame({
        "territoryid": pd.array([None if pd.isna(i) else int(i) for i in batch["territoryid"]], "Int64"),
        "territoryname": batch["territoryname"],
        "regionid": batch["regionid"].astype("Int64"),
        "regionname": region,
    })


def territory_region_decode_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Region names decoded through a lookup table built once per partition and used for every
    batch of that partition."""
    t = read_table(spark, root, "territories").select(
        # As text, since pandas turns nullable whole numbers into floats, which lose digits.
        int_from_text(F.col("territoryid")).cast("string").alias("territoryid"), "territoryname", "regionid")
    return map_with_resource(
        t, setup=lambda: dict(REGION_NAMES), process=_decode_regions,
        schema="territoryid BIGINT, territoryname STRING, regionid BIGINT, regionname STRING",
    )


def ship_city_python_title(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ship city title-cased by Python's string title function, through a
    vectorised (Arrow-batched) scalar function; a cross-check of the JVM ``title_case``."""
    cities = read_table(spark, root, "order_headers").select("shipcity").distinct()
    title = F.pandas_udf(python_title, "string")
    return cities.select("shipcity", title(F.col("shipcity")).alias("city_title"))


def customer_line_fields_udtf(spark: SparkSession, root: str) -> DataFrame:
    """One row per comma-separated field of every customer line, produced by a Python table
    function joined laterally to the lines; a cross-check of ``customer_line_fields``."""
    lines = read_table(spark, root, "customer_lines").select("line_no", "value")
    spark.udtf.register("split_fields", split_rows_udtf(","))
    return spark.sql(
        "SELECT l.line_no, f.position, f.field FROM {lines} l, LATERAL split_fields(l.value) f", lines=lines
    )


def territory_udtf_rows(spark: SparkSession, root: str, prefix: str = "S") -> DataFrame:
    """One row per word of each territory's name, and whether it begins with ``prefix``, through a
    Python table function that takes the prefix as an argument."""
    territories = read_table(spark, root, "territories").select("territoryid", "territoryname")
    spark.udtf.register("name_words", name_words_udtf())
    return spark.sql(
        "SELECT t.territoryid, w.position, w.word, w.has_prefix FROM {territories} t, LATERAL name_words(t.territoryname, :prefix) w",
        args={"prefix": prefix}, territories=territories)


def order_value_user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, units sold and sales value of the whole table through the same mergeable aggregate,
    without a key: each task passes on one partial total. An empty table gives a row of zeros."""
    return combine(read_table(spark, root, "order_details").select("quantity", "unitprice"), [], PRODUCT_SALES)
