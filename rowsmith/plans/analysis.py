"""Analyses of orders: what to reorder, which products sell together, and which customers matter most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.records import line_amount
from rowsmith.operators.joins import broadcast_if_small
from rowsmith.operators.ordering import values_at
from rowsmith.plans.common import computed_once, output_path
from rowsmith.sources.tables import read_table

SCORES = 5  # grades of a customer score
BASKET_PART = 1_000  # products of one order that a task pairs with all others of the order


def stock_reorder_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Products in the range whose stock and incoming units, less what open orders need, are below the reorder level.

    An order is open if it has a header and none of its headers has a shipped date. Ids of
    open orders, a small part of all, are stored in ``out``.
    """
    headers = read_table(spark, root, "order_headers")
    open_orders = headers.groupBy("orderid").agg(F.count("shippeddate").alias("shipped")).where("shipped = 0")
    open_orders = computed_once(open_orders.select("orderid"), output_path(spark, "stock_reorder_list", out))
    reserved = read_table(spark, root, "order_details").join(broadcast_if_small(open_orders), "orderid", "left_semi").groupBy("productid").agg(
        F.sum("quantity").alias("reserved"))
    products = read_table(spark, root, "products").where("discontinued = 0")
    units = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    stock = products.join(reserved, "productid", "left").withColumn("reserved", units("reserved"))
    stock = stock.withColumn("available", units("unitsinstock") + units("unitsonorder") - F.col("reserved"))
    stock = stock.withColumn("shortage", units("reorderlevel") - F.col("available"))
    return stock.where("shortage > 0").select("productid", "productname", "supplierid", "reserved", "available", "shortage")


def product_pairs(baskets: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """``product_a``, ``product_b`` (the larger id) and ``orders``, the number of baskets that hold both.

    ``baskets`` has distinct rows of ``orderid`` and ``productid``. A basket of more than ``part`` products
    is dealt into parts, and each part meets the whole basket in a place of its own, so that no task
    forms all pairs of a very large one.
    """
    large = baskets.groupBy("orderid").agg(F.count("*").alias("n")).where(F.col("n") > part)
    parts = F.coalesce(F.ceil(F.col("n") / part), F.lit(1)).cast("int")
    sized = baskets.join(large, "orderid", "left").withColumn("parts", parts)
    whole = sized.select("orderid", F.col("productid").alias("product_a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = sized.select("orderid", F.col("productid").alias("product_b"), F.pmod(F.xxhash64("productid"), "parts").cast("int").alias("part"))
    return whole.join(dealt, ["orderid", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that share an order, with how much more often they do than by chance (``lift``)."""
    lines = read_table(spark, root, "order_details").select("orderid", "productid")
    baskets = lines.where("orderid IS NOT NULL AND productid IS NOT NULL").distinct()
    single = baskets.groupBy("productid").agg(F.count("*").alias("n"))
    pairs = product_pairs(baskets)
    for side in "ab":
        pairs = pairs.join(broadcast_if_small(single.select(F.col("productid").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))), f"product_{side}")
    every = lines.agg(F.count_distinct("orderid")).scalar().cast("double")
    lift = F.col("orders") * every / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def _score(limits: list, figure: str) -> Column:
    """1, and one more for each of ``limits`` that the figure exceeds."""
    return sum((F.when(F.col(figure) > F.lit(limit), 1).otherwise(0) for limit in limits), F.lit(1)).cast("int")


def customer_value_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they order.

    A score tells which fifth of all customers have a smaller figure, and equal figures have equal scores.
    It needs only the figures at the four borders between fifths, which are looked up without ranking all
    customers in one task. Customers' figures are stored in ``out``.
    """
    headers = read_table(spark, root, "order_headers").where("customerid IS NOT NULL")
    orders = headers.groupBy("customerid", "orderid").agg(F.max("orderdate").alias("orderdate"))
    net = line_amount(F.col("unitprice"), F.col("quantity"), F.col("discount"))
    sales = read_table(spark, root, "order_details").groupBy("orderid").agg(F.sum(net).alias("net"))
    figures = orders.join(sales, "orderid", "left").groupBy("customerid").agg(
        F.max("orderdate").alias("last_order"), F.count("orderid").alias("orders"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,6)").alias("net_sales"))
    customers = computed_once(figures, output_path(spark, "customer_value_scores", out))
    n = customers.count()
    borders = [-(-n * fifth // SCORES) for fifth in range(1, SCORES)]
    scores = {"recency_score": "last_order", "frequency_score": "orders", "value_score": "net_sales"}
    return customers.select("*", *(_score(values_at(customers, figure, borders), figure).alias(name) for name, figure in scores.items()))
