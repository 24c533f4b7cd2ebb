"""Reports over several trade tables: the monthly sales mart, product interest against sales, order bills and
column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rowsmith.functions.records import line_amount
from rowsmith.operators.joins import broadcast_if_small, lookup, one_per_key
from rowsmith.plans.common import Unreconciled, computed_once, keep_side_output, output_path, report, trade_database
from rowsmith.plans.requests import distinct_messages
from rowsmith.sources.catalog import ensure_partitioned_table, store_bucketed
from rowsmith.sources.tables import TRADE_TABLES, read_table

MART_COLUMNS = ("shipcountry STRING, categoryid BIGINT, category_name STRING, orders BIGINT, lines BIGINT, units BIGINT, "
                "net_sales DECIMAL(38,6), order_month DATE")
# A request for a product page; the group is the product id.
PRODUCT_PAGE_PATTERN = r"\AGET /products/([0-9]+) HTTP/[0-9]+\.[0-9]+\z"


def _or_zero(total: Column, kind: str) -> Column:
    return F.coalesce(total, F.lit(0)).cast(kind)


def monthly_sales_mart(spark: SparkSession, root: str, table: str | None = None, out: str | None = None) -> DataFrame:
    """Orders, units and net sales per month, ship country and product category; returns this run's rows.

    They are stored in ``table`` (by default ``trade.monthly_sales``), partitioned by month: months of the
    input replace theirs, others stay, so an input may hold the latest months only. Order lines without an
    order go to an output of their own. The job fails if counted and rejected lines are not all lines.

    Lines are first summed per order and category, which makes the count of distinct orders a plain count.
    """
    base = output_path(spark, "monthly_sales_mart", out)
    lines = read_table(spark, root, "order_details")
    headers = one_per_key(read_table(spark, root, "order_headers"), ["orderid"], ["orderdate", "shipcountry"])
    products = one_per_key(read_table(spark, root, "products"), ["productid"], ["categoryid"])
    net = line_amount(F.col("unitprice"), F.col("quantity"), F.col("discount"))
    per_order = lines.join(broadcast_if_small(products), "productid", "left").groupBy("orderid", "categoryid").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum(net).alias("net"))
    month = F.trunc("orderdate", "month").alias("order_month")
    sums = per_order.join(headers, "orderid").groupBy(month, "shipcountry", "categoryid").agg(
        F.count("*").alias("orders"), F.sum("lines").alias("lines"), _or_zero(F.sum("units"), "bigint").alias("units"),
        _or_zero(F.sum("net"), "decimal(38,6)").alias("net_sales"))
    named = lookup(sums, read_table(spark, root, "categories"), "categoryid", "category_id", "category_name", "category_name", "No Category")
    mart = computed_once(named.select([c.split()[0] for c in MART_COLUMNS.split(", ")]), f"{base}/mart")
    rejected = computed_once(lines.join(headers, "orderid", "left_anti"), f"{base}/rejected")
    keep_side_output("monthly_sales_mart", "rejected", rejected)

    counted = mart.agg(_or_zero(F.sum("lines"), "bigint")).first()[0]
    if counted + rejected.count() != lines.count():
        raise Unreconciled(f"{counted} order lines counted and {rejected.count()} rejected, of {lines.count()}")
    report("monthly_sales_mart", lines=counted)
    table = table or f"{trade_database(spark)}.monthly_sales"
    ensure_partitioned_table(spark, table, MART_COLUMNS, "order_month")
    mart.repartition("order_month").write.insertInto(table, overwrite=True)
    return mart.select("order_month", *mart.columns[:-1])


def product_views_and_sales(spark: SparkSession, root: str) -> DataFrame:
    """Views and distinct viewers of each product's page beside its order lines and units sold.

    Views are first counted per product and user, over all tasks, so that a very popular product's viewers
    never meet in one. The three inputs then come together one row per product each.
    """
    requests = read_table(spark, root, "requests").where(F.col("http_response").between(200, 399))
    page = F.regexp_extract("http_request", PRODUCT_PAGE_PATTERN, 1).try_cast("bigint")
    views = distinct_messages(requests.withColumn("productid", page).where("productid IS NOT NULL"), ["productid", "user_id"])
    viewed = views.groupBy("productid", "user_id").agg(F.count("*").alias("views")).groupBy("productid").agg(
        F.sum("views").alias("views"), F.count("user_id").alias("viewers"))
    sold = read_table(spark, root, "order_details").groupBy("productid").agg(F.count("*").alias("order_lines"), F.sum("quantity").alias("units"))
    named = read_table(spark, root, "products").select("productid", "productname")
    every = named.unionByName(viewed, allowMissingColumns=True).unionByName(sold, allowMissingColumns=True)
    counts = ["views", "viewers", "order_lines", "units"]
    return every.groupBy("productid").agg(F.max("productname").alias("productname"), *(_or_zero(F.sum(c), "bigint").alias(c) for c in counts))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, nulls, exact number of distinct values, and range.

    One scan serves all columns: each row becomes one (column, value) row per column, and equal ones are
    counted in each task before anything is moved. Numbers have a range of doubles, other values one of text.
    """
    def value(field) -> Column:
        plain = F.col(field.name) + 0.0 if field.dataType.typeName() in ("double", "float") else F.col(field.name)  # -0.0 is 0.0
        return F.struct(F.lit(field.name).alias("column_name"), F.lit(isinstance(field.dataType, NumericType)).alias("is_number"),
                        plain.cast("string").alias("value"))

    values = df.select(F.inline(F.array(*map(value, df.schema.fields)))).groupBy("column_name", "is_number", "value").agg(F.count("*").alias("n"))
    number, text = F.when(F.col("is_number"), F.col("value")).cast("double"), F.when(~F.col("is_number"), F.col("value"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"), F.min(number).alias("min_number"), F.max(number).alias("max_number"),
        F.min(text).alias("min_text"), F.max(text).alias("max_text"))
    names = df.sparkSession.createDataFrame([(name,) for name in df.columns], "column_name STRING")  # an empty table has columns too
    return names.join(found, "column_name", "left").fillna(0, ["row_count", "null_count", "distinct_count"])


def trade_tables_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the six trade tables, to check a load against expectations."""
    profile = None
    for name in TRADE_TABLES:
        own = column_profile(read_table(spark, root, name))
        own = own.select(F.lit(name).alias("table_name"), "*")
        profile = own if profile is None else profile.unionByName(own)
    return profile


def order_bills_load(spark: SparkSession, root: str, database: str | None = None, buckets: int = 32) -> DataFrame:
    """Store orders and their lines by order id, and bill every order from there without a shuffle.

    The tables ``orders_by_id`` and ``lines_by_id`` hold all rows of their sources; a rerun replaces them.
    Choose ``buckets`` so that one holds a few hundred megabytes.
    """
    database = database or trade_database(spark)
    headers = store_bucketed(read_table(spark, root, "order_headers"), f"{database}.orders_by_id", "orderid", buckets)
    lines = store_bucketed(read_table(spark, root, "order_details"), f"{database}.lines_by_id", "orderid", buckets)
    gross = F.col("unitprice") * F.col("quantity").cast("decimal(10,0)")
    billed = lines.groupBy("orderid").agg(F.count("*").alias("lines"), F.sum(gross).alias("goods"), F.sum(gross * F.col("discount")).alias("rebate"))
    orders = one_per_key(headers, ["orderid"], ["customerid", "orderdate", "freight"])
    goods, rebate = _or_zero(F.col("goods"), "decimal(38,2)"), _or_zero(F.col("rebate"), "decimal(38,4)")
    total = (goods.cast("decimal(34,4)") - rebate.cast("decimal(34,4)") + _or_zero(F.col("freight"), "decimal(18,4)")).cast("decimal(38,4)")
    return orders.join(billed, "orderid", "left").select(
        "orderid", "customerid", "orderdate", _or_zero(F.col("lines"), "bigint").alias("lines"), goods.alias("goods"), rebate.alias("rebate"),
        "freight", total.alias("total"))
