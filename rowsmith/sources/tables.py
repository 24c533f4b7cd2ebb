"""Declared schemas of the trade tables and a loader that reads them under those schemas.

Reading under a declared schema (instead of trusting whatever a file carries) keeps column
types stable across sources, and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column names and types of the trade tables, in their stored column order.
SCHEMAS: dict[str, str] = {
    "regions": "regionid BIGINT, regionname STRING",
    "territories": "territoryid STRING, territoryname STRING, regionid BIGINT",
    "categories": "category_id BIGINT, category_name STRING, description STRING",
    "mortgage_rates": "date STRING, fed_fund_rate DOUBLE, average_30_year_mortgage_rate DOUBLE",
    "products": (
        "productid BIGINT, productname STRING, supplierid BIGINT, categoryid BIGINT, quantityperunit STRING, "
        "unitprice DOUBLE, unitsinstock INT, unitsonorder INT, reorderlevel INT, discontinued INT"
    ),
    "customer_lines": "line_no BIGINT, file_name STRING, value STRING",
    "order_headers": (
        "orderid BIGINT, customerid STRING, employeeid INT, orderdate DATE, requireddate DATE, "
        "shippeddate DATE, shipvia INT, freight DECIMAL(18,2), shipname STRING, shipaddress STRING, "
        "shipcity STRING, shipregion STRING, shippostalcode STRING, shipcountry STRING"
    ),
    "order_details": (
        "orderid BIGINT, productid BIGINT, unitprice DECIMAL(18,2), quantity INT, discount DECIMAL(18,2)"
    ),
    "requests": (
        "message_id BIGINT, publish_time TIMESTAMP, event_timestamp TIMESTAMP, http_request STRING, "
        "http_response BIGINT, user_id STRING"
    ),
    "ride_messages": "message_id BIGINT, publish_time TIMESTAMP, payload STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}

# The six tables that make up the trade database.
TRADE_TABLES = ["regions", "territories", "categories", "products", "order_headers", "order_details"]


def schema_of(name: str) -> StructType:
    """The declared schema of a table as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
