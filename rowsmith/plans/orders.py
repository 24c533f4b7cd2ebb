"""Jobs over order headers and order lines: totals, joins, nesting, ordering, samples and audits.

Order headers may repeat (identical or with a different freight). Where a job needs one header
per order, headers are reduced to one row per ``orderid`` first; that reduction is hash-
partitioned on ``orderid``, which is also the partitioning the following join needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.records import line_amount, pmod_even
from rowsmith.functions.text import title_case
from rowsmith.operators.audit import orphan_keys, primary_key_violations
from rowsmith.operators.grouping import numbered_chunks
from rowsmith.operators.joins import attach_parent, cogroup, lookup, merge_into_children, nest_children, one_per_key, unnest
from rowsmith.operators.ordering import first_rows, ranked, sample_rows
from rowsmith.plans.common import keep_observation, keep_side_output, report, run_database
from rowsmith.session import fresh_path
from rowsmith.sources.catalog import append_rows, ensure_database, ensure_table
from rowsmith.sources.tables import read_table

# Fields of an order line as nested under its order.
LINE_FIELDS = ["productid", "unitprice", "quantity", "discount"]

# Lines with quantity above one, with their gross amount.
LINES_ABOVE_ONE_SQL = """
SELECT orderid, productid, unitprice, quantity, discount, unitprice * quantity AS amount
FROM {order_details}
WHERE quantity > 1
"""

# The previous result queried again: lines and amount per discount.
AMOUNT_PER_DISCOUNT_SQL = """
SELECT discount, COUNT(*) AS lines, SUM(amount) AS amount_sum
FROM {big_lines}
GROUP BY discount
"""


def order_product_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each order id of the order lines with the list of its product ids, duplicates kept."""
    d = read_table(spark, root, "order_details")
    return d.groupBy("orderid").agg(F.collect_list("productid").alias("productids"))


def customer_freight_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum of freight per customer id over all header rows."""
    h = read_table(spark, root, "order_headers")
    return h.groupBy("customerid").agg(F.sum("freight").alias("freight_total"))


def earliest_order_date(spark: SparkSession, root: str) -> DataFrame:
    """The smallest order date; null on empty input."""
    h = read_table(spark, root, "order_headers")
    return h.agg(F.min("orderdate").alias("min_orderdate"))


def customer_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: largest, total and mean freight and the number of header rows."""
    h = read_table(spark, root, "order_headers")
    return h.groupBy("customerid").agg(
        F.max("freight").alias("max_freight"),
        F.sum("freight").alias("sum_freight"),
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.sum("freight").cast("double"), F.count("freight")).alias("mean_freight"),
    )


def city_spend_for_country(spark: SparkSession, root: str, country: str = "Germany") -> DataFrame:
    """Order-line spend per ship city for orders shipped to ``country``.

    The country filter is applied before headers are reduced to one per order, so it reaches
    the Parquet scan; any one header per order is acceptable, so this gives the same answer.
    """
    h = read_table(spark, root, "order_headers").where(F.col("shipcountry") == country)
    headers = one_per_key(h, ["orderid"], ["orderid", "shipcity"])
    d = read_table(spark, root, "order_details")
    lines = d.select("orderid", line_amount(F.col("unitprice"), F.col("quantity"), F.col("discount")).alias("net"))
    return lines.join(headers, "orderid").groupBy("shipcity").agg(F.sum("net").cast("decimal(38,6)").alias("spend"))


def order_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Net amount after discount of every order line, and whether its order id is even."""
    d = read_table(spark, root, "order_details")
    return d.select(
        "orderid", "productid",
        line_amount(F.col("unitprice"), F.col("quantity"), F.col("discount")).alias("amount"),
        pmod_even(F.col("orderid")).alias("even_order"),
    )


def order_line_text(spark: SparkSession, root: str) -> DataFrame:
    """Each order line as text such as ``10023:17 x5 @ 18.00``."""
    d = read_table(spark, root, "order_details")
    return d.select(F.concat(
        F.col("orderid").cast("string"), F.lit(":"), F.col("productid").cast("string"),
        F.lit(" x"), F.coalesce(F.col("quantity").cast("string"), F.lit("null")),
        F.lit(" @ "), F.col("unitprice").cast("decimal(18,2)").cast("string"),
    ).alias("line"))


def order_lines_product_join(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of order lines to products on product id."""
    d = read_table(spark, root, "order_details")
    p = read_table(spark, root, "products").select(
        "productid", "productname", "categoryid", F.col("unitprice").alias("list_price")
    )
    return d.join(p, "productid").select(
        "orderid", "productid", "quantity", "unitprice", "discount", "productname", "categoryid", "list_price"
    )


def product_order_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Products and order lines co-grouped by product id, one array per input."""
    p = read_table(spark, root, "products")
    d = read_table(spark, root, "order_details")
    return cogroup({
        "products": (p, ["productname", "unitprice"]),
        "lines": (d, ["orderid", "quantity", "unitprice"]),
    }, "productid")


def product_order_bounded_groups(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Products and order lines grouped by product id, with at most ``n`` lines to a row.

    A product with more lines spans several rows, numbered by ``chunk``; each repeats its product rows.
    """
    d = read_table(spark, root, "order_details").select("productid", "orderid", "quantity", "unitprice")
    lines = numbered_chunks(d, "productid", n).groupBy("productid", "chunk").agg(
        F.collect_list(F.struct("orderid", "quantity", "unitprice")).alias("lines"))
    chunks = d.groupBy("productid").agg(F.ceil(F.count("*") / n).cast("int").alias("chunks"))
    p = read_table(spark, root, "products").groupBy("productid").agg(
        F.collect_list(F.struct("productname", "unitprice")).alias("products"))
    # Products are repeated for each chunk before they meet the lines, so that the join has no frequent key.
    p = p.join(chunks.withColumnRenamed("productid", "_of"), F.col("productid").eqNullSafe(F.col("_of")), "left")
    p = p.select(F.col("productid").alias("_id"), "products", F.explode(F.sequence(F.lit(1), F.coalesce("chunks", F.lit(1)))).alias("_chunk"))
    both = lines.join(p, F.col("productid").eqNullSafe(F.col("_id")) & (F.col("chunk") == F.col("_chunk")), "full")
    return both.select(
        F.coalesce("productid", "_id").alias("productid"), F.coalesce("chunk", "_chunk").alias("chunk"),
        F.coalesce("products", F.array().cast(p.schema["products"].dataType)).alias("products"),
        F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)).alias("lines"))


def order_lines_with_order(spark: SparkSession, root: str) -> DataFrame:
    """Every order line once, with the fields of one header row of its order (nulls for orphans)."""
    d = read_table(spark, root, "order_details")
    h = read_table(spark, root, "order_headers")
    return attach_parent(d, h, "orderid", ["customerid", "orderdate", "shipcountry", "freight"])


def nested_orders(spark: SparkSession, root: str, header_columns: list[str], label: str):
    """Orders with their lines nested as an array; returns the nesting result."""
    d = read_table(spark, root, "order_details")
    h = read_table(spark, root, "order_headers")
    return nest_children(h, d, "orderid", header_columns, LINE_FIELDS, array_name="lines", label=label)


def order_lines_nested(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with the array of its lines; orphan lines are counted, not nested."""
    nested = nested_orders(spark, root, ["customerid", "orderdate", "shipcountry"], "order_lines_nested")
    keep_observation("order_lines_nested", nested.orphan_count)
    keep_side_output("order_lines_nested", "orphans", nested.orphans)
    return nested.rows


def nested_orders_unnest(spark: SparkSession, root: str) -> DataFrame:
    """Nested orders expanded again: one row per order line, with the customer and date of its order."""
    nested = nested_orders(spark, root, ["customerid", "orderdate"], "nested_orders_unnest")
    return unnest(nested.rows, "lines", ["orderid", "customerid", "orderdate"])


def order_lines_flat_groups(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with a list of merged header-and-line records (line fields win)."""
    parent_fields = ["customerid", "orderdate", "shipcountry"]
    nested = nested_orders(spark, root, parent_fields, "order_lines_flat_groups")
    keep_observation("order_lines_flat_groups", nested.orphan_count)
    keep_side_output("order_lines_flat_groups", "orphans", nested.orphans)
    return merge_into_children(nested.rows, "lines", parent_fields,
                               ["productid", "quantity", "discount", "unitprice"], "merged")


# Schema of the nested order table.
NESTED_ORDER_SCHEMA = (
    "orderid BIGINT, customerid STRING, orderdate DATE, freight DECIMAL(18,2), "
    "lines ARRAY<STRUCT<productid: BIGINT, unitprice: DECIMAL(18,2), quantity: INT, discount: DECIMAL(18,2)>>"
)


def order_nested_table_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append orders with their nested lines to a table created when absent; orphan lines are
    reported and not loaded. Returns the appended rows, read from a checkpoint of what was written."""
    nested = nested_orders(spark, root, ["customerid", "orderdate", "freight"], "order_nested_table_load")
    if table is None:
        table = f"{run_database(spark, 'orders')}.orders_nested"
    elif "." in table:
        database = table.rsplit(".", 1)[0]
        ensure_database(spark, database, fresh_path(spark, f"warehouse-{database}"))
    ensure_table(spark, table, NESTED_ORDER_SCHEMA)
    keep_observation("order_nested_table_load", nested.orphan_count)
    keep_side_output("order_nested_table_load", "orphans", nested.orphans)
    batch = nested.rows.checkpoint(eager=True)
    append_rows(batch, table)
    report("order_nested_table_load", orphan_lines=nested.orphan_count.get["orphans"])
    return batch


def order_lines_chained_sql(spark: SparkSession, root: str) -> DataFrame:
    """Two chained SQL queries: lines with quantity above one, then sums per discount."""
    big_lines = spark.sql(LINES_ABOVE_ONE_SQL, order_details=read_table(spark, root, "order_details"))
    return spark.sql(AMOUNT_PER_DISCOUNT_SQL, big_lines=big_lines)


def ship_country_orders_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Header rows per ship country, ranked by count descending then country (null last).

    Ranking uses the distributed ``ranked`` operator, so nothing assumes how many countries exist.
    """
    h = read_table(spark, root, "order_headers")
    counts = h.groupBy("shipcountry").agg(F.count(F.lit(1)).alias("orders"))
    order = [F.col("orders").desc(), F.col("shipcountry").asc_nulls_last()]
    return ranked(counts, order).select("rank", "shipcountry", "orders").orderBy("rank")


def first_orders(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` header rows by order date, then order id (the other columns break any
    remaining tie, so the result is the same on every run)."""
    h = read_table(spark, root, "order_headers").select("orderid", "orderdate", "customerid", "freight")
    order = [F.col("orderdate"), F.col("orderid"),
             F.col("customerid").asc_nulls_last(), F.col("freight").asc_nulls_last()]
    return first_rows(h, order, n)


def top_freight_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` header rows with the largest freight (null freight ignored)."""
    h = read_table(spark, root, "order_headers").where(F.col("freight").isNotNull())
    order = [F.col("freight").desc(), F.col("orderid"), F.col("customerid").asc_nulls_last()]
    return first_rows(h.select("orderid", "customerid", "freight"), order, k)


def order_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A fixed-size sample of header rows without replacement, repeatable for a seed."""
    h = read_table(spark, root, "order_headers")
    return sample_rows(h, n, seed).select("orderid", "customerid", "orderdate", "freight")


def product_sales_combine(spark: SparkSession, root: str) -> DataFrame:
    """Per product: order lines, units sold and sales value, as one mergeable aggregate."""
    d = read_table(spark, root, "order_details")
    return d.groupBy("productid").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.coalesce(F.sum("quantity").cast("bigint"), F.lit(0).cast("bigint")).alias("qty"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unitprice")), F.lit(0)).cast("decimal(38,2)").alias("value"),
    )


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per product category.

    Lines are summed per product before the join, so the join sees one row per product and the
    hot product cannot skew it; the category names are a broadcast lookup.
    """
    d = read_table(spark, root, "order_details")
    per_product = d.groupBy("productid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_amount(F.col("unitprice"), F.col("quantity"), F.col("discount"))).alias("net"),
    )
    p = read_table(spark, root, "products").select("productid", "categoryid")
    per_category = per_product.join(p, "productid").groupBy("categoryid").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,6)").alias("net_sales"),
    )
    c = read_table(spark, root, "categories")
    named = lookup(per_category, c, "categoryid", "category_id", "category_name", "category_name", "No Category")
    return named.select("categoryid", "category_name", "lines", "net_sales")


def order_header_records(spark: SparkSession, root: str) -> DataFrame:
    """Nested records from headers: a shipping struct without the region, and that struct
    extended with order id, customer id and order date."""
    h = read_table(spark, root, "order_headers")
    ship = F.struct("shipname", "shipaddress", "shipcity", "shipregion", "shippostalcode", "shipcountry")
    trimmed = ship.dropFields("shipregion")
    record = (trimmed.withField("orderid", F.col("orderid")).withField("customerid", F.col("customerid"))
              .withField("orderdate", F.col("orderdate")))
    return h.select("orderid", trimmed.alias("ship"), record.alias("record"))


def ship_city_title_case(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ship city with every run of letters title-cased."""
    cities = read_table(spark, root, "order_headers").select("shipcity").distinct()
    return cities.select("shipcity", title_case(F.col("shipcity")).alias("city_title"))


def order_primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate and null primary keys of order headers (orderid) and order lines (orderid, productid)."""
    h = read_table(spark, root, "order_headers")
    d = read_table(spark, root, "order_details")
    return primary_key_violations(h, "order_headers", ["orderid"]).unionByName(
        primary_key_violations(d, "order_details", ["orderid", "productid"])
    )


def order_foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references: lines without order or product, products without category."""
    h = read_table(spark, root, "order_headers")
    d = read_table(spark, root, "order_details")
    p = read_table(spark, root, "products")
    c = read_table(spark, root, "categories")
    return (
        orphan_keys(d, "orderid", h, "orderid", "order_details.orderid->order_headers")
        .unionByName(orphan_keys(d, "productid", p, "productid", "order_details.productid->products"))
        .unionByName(orphan_keys(p, "categoryid", c, "category_id", "products.categoryid->categories"))
    )
