"""Jobs over the product catalog, its categories and the monthly rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.aggregates import inventory
from rowsmith.operators.joins import lookup
from rowsmith.operators.ordering import ranked
from rowsmith.plans.common import output_path
from rowsmith.sources.tables import read_table


def category_price_quantity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per category, in one pass: sum of list prices, sum of units in stock and product count."""
    p = read_table(spark, root, "products")
    return p.groupBy("categoryid").agg(
        F.sum("unitprice").alias("price_sum"),
        F.sum("unitsinstock").cast("bigint").alias("qty_sum"),
        F.count(F.lit(1)).alias("cnt"),
    )


def product_name_case(spark: SparkSession, root: str) -> DataFrame:
    """Upper- and lower-case forms of every product name."""
    p = read_table(spark, root, "products")
    return p.select("productid", F.upper("productname").alias("name_upper"), F.lower("productname").alias("name_lower"))


def product_string_tests(spark: SparkSession, root: str) -> DataFrame:
    """Prefix, containment and emptiness tests on names and pack texts."""
    p = read_table(spark, root, "products")
    return p.select(
        "productid",
        F.col("productname").startswith("S").alias("starts_s"),
        F.col("productname").contains("e").alias("has_e"),
        (F.length("quantityperunit") == 0).alias("qpu_empty"),
    )


def product_filter_chain(spark: SparkSession, root: str, category: int = 1, low: float = 10.0,
                         high: float = 50.0) -> DataFrame:
    """Active products of one category priced within [low, high]; each filter reaches the scan."""
    p = read_table(spark, root, "products")
    active = p.where(F.col("discontinued") == 0)
    in_category = active.where(F.col("categoryid") == category)
    priced = in_category.where(F.col("unitprice").between(low, high))
    return priced.select("productid", "productname", "categoryid", "unitprice")


def product_category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each product with its category name, 'No Category' when missing, and a match flag."""
    p = read_table(spark, root, "products").select("productid", "productname", "categoryid")
    c = read_table(spark, root, "categories")
    return lookup(p, c, "categoryid", "category_id", "category_name", "category_name", "No Category", "matched")


def product_inventory_totals(spark: SparkSession, root: str) -> DataFrame:
    """Product count, units in stock and stock value over all products."""
    return inventory(read_table(spark, root, "products"), [], "unitsinstock", "unitprice")


def product_inventory_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Product count, units in stock and stock value per category id."""
    return inventory(read_table(spark, root, "products"), ["categoryid"], "unitsinstock", "unitprice")


def products_by_price(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All products ranked by unit price, highest first (nulls last, ties by product id), written
    in rank order: part files follow the range partitions, each sorted."""
    p = read_table(spark, root, "products").select("productid", "productname", "unitprice")
    order = [F.col("unitprice").desc_nulls_last(), F.col("productid").asc()]
    rows = ranked(p, order)
    path = output_path(spark, "products_by_price", out)
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def catalog_name_union(spark: SparkSession, root: str) -> DataFrame:
    """Product names followed by category names, duplicates kept."""
    p = read_table(spark, root, "products").select(F.lit("product").alias("source"), F.col("productname").alias("name"))
    c = read_table(spark, root, "categories").select(F.lit("category").alias("source"),
                                                     F.col("category_name").alias("name"))
    return p.unionByName(c)


def mortgage_months_above_threshold(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Months whose federal funds rate is above ``threshold``, the month parsed to its first day."""
    m = read_table(spark, root, "mortgage_rates")
    return m.where(F.col("fed_fund_rate") > threshold).select(
        F.to_date("date", "yyyy-MM").alias("date"), "fed_fund_rate",
        F.col("average_30_year_mortgage_rate").alias("avg_rate_30year"),
    )
