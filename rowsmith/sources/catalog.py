"""Warehouse tables: databases, typed tables, create-as-select copies, overwrite and guarded writes.

Tables are data source tables (``USING <format>``), which need no Hive support. A database is
placed under a caller-given location, so its files live on the shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quote(name: str) -> str:
    """Back-quote each part of a dotted table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` when absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{where}")


def ensure_table(spark: SparkSession, name: str, schema: StructType | str, fmt: str = "parquet") -> bool:
    """Create an empty table with ``schema`` (a StructType or DDL text) when absent; True when
    it was created."""
    if spark.catalog.tableExists(name):
        return False
    if isinstance(schema, str):
        columns = schema
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({columns}) USING {fmt}")
    return True


def copy_as(spark: SparkSession, source: DataFrame, name: str, fmt: str) -> DataFrame:
    """Materialise ``source`` as a new table in format ``fmt`` with CREATE TABLE AS SELECT.

    Fails when a table of that name exists; returns the new table.
    """
    spark.sql(f"CREATE TABLE {quote(name)} USING {fmt} AS SELECT * FROM {{src}}", src=source)
    return spark.table(name)


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replace all rows of the existing table ``name`` with ``df`` in one overwrite.

    Columns are matched by position after conforming ``df`` to the table's column order and
    types, so a reordered source still loads correctly. Returns the table.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    conformed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    conformed.write.insertInto(name, overwrite=True)
    return spark.table(name)


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, conformed to the table's columns."""
    target = df.sparkSession.table(name).schema
    conformed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    conformed.write.insertInto(name, overwrite=False)


class TableNotEmpty(RuntimeError):
    """Raised when a write that requires an empty target finds rows in it."""


def write_if_empty(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``name`` only when the table is absent or empty; refuse otherwise.

    The check and the write are two steps, so this assumes a single writer per table.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and not spark.table(name).isEmpty():
        raise TableNotEmpty(f"table {name} already holds rows; refusing to write")
    ensure_table(spark, name, df.schema, fmt)
    append_rows(df, name)
    return spark.table(name)


def ensure_partitioned_table(spark: SparkSession, name: str, schema: str, partition: str, **properties: object) -> None:
    """Create an empty Parquet table partitioned by column ``partition`` of ``schema`` (DDL text) when absent.

    Overwriting such a table replaces only the partitions that the new rows fall into.
    """
    noted = ", ".join(f"'{k}' = '{v}'" for k, v in {"created_by": "rowsmith", **properties}.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({schema}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
              f"PARTITIONED BY (`{partition}`) TBLPROPERTIES ({noted})")


KEY_BUCKET = "key_bucket"  # partition of a keyed table, a hash of the row's key


def ensure_keyed_table(spark: SparkSession, name: str, schema: str, buckets: int = 64) -> None:
    """Create a table for ``upsert`` when absent. More ``buckets`` make small updates of a large table cheaper."""
    ensure_partitioned_table(spark, name, f"{schema}, {KEY_BUCKET} INT", KEY_BUCKET, buckets=buckets)


def upsert(rows: DataFrame, name: str, key: str) -> None:
    """Put ``rows``, one per ``key``, into the keyed table ``name``; they replace rows with the same key.

    Only buckets that ``rows`` fall into are read and written again. All of them are written before the
    first one is replaced, so a run that fails while writing leaves the table as it was. ``rows`` is read
    several times and should be stored; a null key is a key.
    """
    spark = rows.sparkSession
    table = spark.table(name)
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {quote(name)} ('buckets')").first()["value"])
    placed = rows.withColumn(KEY_BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).select(table.columns)
    touched = [row[0] for row in placed.select(KEY_BUCKET).distinct().collect()]
    known = rows.select(F.col(key).alias("_key"))
    kept = table.where(F.col(KEY_BUCKET).isin(touched)).join(known, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    kept.union(placed).repartition(KEY_BUCKET).write.insertInto(name, overwrite=True)


def store_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as table ``name``, replaced if it exists, in ``buckets`` files by a hash of ``key``.

    Joins and groupings of such tables on ``key`` need no shuffle if they have the same number of buckets.
    """
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)
