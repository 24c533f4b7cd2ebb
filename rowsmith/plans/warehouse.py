"""Jobs that load, copy, convert and export the trade tables through warehouse tables and files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.constraints import Constraints, mark_broken, mark_repeated, repeated_keys
from rowsmith.plans.common import Unreconciled, computed_once, keep_side_output, output_path, report, run_database, trade_database
from rowsmith.sources import files
from rowsmith.sources.catalog import copy_as, ensure_database, ensure_table, overwrite_table, write_if_empty
from rowsmith.sources.irregular import read_monthly_rates
from rowsmith.sources.tables import TRADE_TABLES, read_table, schema_of

# Formats each trade table is converted to.
CONVERT_FORMATS = ["orc", "parquet", "avro", "json"]
# What the trade tables promise; each table refers only to tables before it.
TRADE_CONSTRAINTS = {
    "regions": Constraints(("regionid", "regionname"), ("regionid",)),
    "territories": Constraints(("territoryid", "territoryname", "regionid"), ("territoryid",), {"regionid": "regions"}),
    "categories": Constraints(("category_id", "category_name"), ("category_id",)),
    "products": Constraints(("productid", "productname", "discontinued"), ("productid",), {"categoryid": "categories"}),
    "order_headers": Constraints(("orderid",), ("orderid",)),
    "order_details": Constraints(("orderid", "productid", "unitprice", "quantity", "discount"), ("orderid", "productid"),
                                 {"orderid": "order_headers", "productid": "products"}),
}
# Delimited text formats of the same conversion.
DELIMITED_FORMATS = ["csv", "tsv"]


def order_headers_table_copy(spark: SparkSession, root: str, fmt: str = "orc",
                             database: str | None = None) -> DataFrame:
    """Copy order headers into a new table ``order_headers_<fmt>`` with CREATE TABLE AS SELECT;
    fails if that table exists. Returns the new table."""
    db = database or run_database(spark, "copy")
    return copy_as(spark, read_table(spark, root, "order_headers"), f"{db}.order_headers_{fmt}", fmt)


def trade_tables_load(spark: SparkSession, root: str, database: str = "trade") -> DataFrame:
    """Create the trade database and its typed tables when absent, then replace every table's
    rows from the source files. Returns each table's row count after the load."""
    if not spark.catalog.databaseExists(database):
        ensure_database(spark, database, output_path(spark, f"warehouse-{database}", None))
    counts = []
    for name in TRADE_TABLES:
        table = f"{database}.{name}"
        ensure_table(spark, table, schema_of(name))
        overwrite_table(read_table(spark, root, name), table)
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def trade_tables_constrained_load(spark: SparkSession, root: str, database: str | None = None, out: str | None = None) -> DataFrame:
    """Load the trade tables so that together they keep ``TRADE_CONSTRAINTS``; returns counts per table.

    A row is rejected if a required column is null, else if it refers to a key that isn't loaded, else if
    another row with its key is loaded. The tables of ``database`` (by default ``trade_checked``) are created
    when absent and their rows replaced. Rejected rows are written with their table and reason, as JSON. All
    rows are checked before the first table is replaced; the job fails if the outputs don't add up to the input.
    """
    base = output_path(spark, "trade_tables_constrained_load", out)
    database = database or trade_database(spark, "trade_checked")
    known, checked, rejected, sizes = {}, {}, None, None
    for name, rules in TRADE_CONSTRAINTS.items():
        source = read_table(spark, root, name)
        numbered = mark_broken(source, rules, known).withColumn("row_id", F.monotonically_increasing_id())
        stored = computed_once(numbered, f"{base}/checked/{name}")
        if any(name in other.references.values() for other in TRADE_CONSTRAINTS.values()):
            known[name] = computed_once(stored.where("reason IS NULL").select(rules.key[0]).distinct(), f"{base}/keys/{name}")
        again = computed_once(repeated_keys(stored, rules.key, "row_id"), f"{base}/repeated/{name}")
        checked[name] = mark_repeated(stored, again, rules.key, "row_id")
        row = F.to_json(F.struct(*source.columns), {"ignoreNullFields": "false"})
        broken = checked[name].where("reason IS NOT NULL").select(F.lit(name).alias("table_name"), "reason", row.alias("row"))
        size = source.agg(F.count("*").alias("input_rows")).select(F.lit(name).alias("table_name"), "input_rows")
        rejected, sizes = (broken, size) if rejected is None else (rejected.union(broken), sizes.union(size))
    rejected = keep_side_output("trade_tables_constrained_load", "rejected", computed_once(rejected, f"{base}/rejected"))

    outcomes = rejected.select("table_name", "reason")
    for name, rows in checked.items():
        ensure_table(spark, f"{database}.{name}", schema_of(name))
        loaded = overwrite_table(rows.where("reason IS NULL"), f"{database}.{name}")
        outcomes = outcomes.union(loaded.select(F.lit(name), F.lit("loaded_rows")))
    kinds = ["loaded_rows", "null_rows", "orphan_rows", "repeated_rows"]
    counts = outcomes.groupBy("table_name").agg(*(F.count_if(F.col("reason") == kind).alias(kind) for kind in kinds))
    result = computed_once(sizes.join(counts, "table_name", "left").fillna(0), f"{base}/counts")
    wrong = result.where(" + ".join(kinds) + " != input_rows").collect()
    if wrong:
        raise Unreconciled(f"loaded and rejected rows are not all rows: {wrong}")
    return result


def regions_write_if_empty(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write regions to ``table`` only when it is absent or empty; returns the table."""
    target = table or f"{run_database(spark, 'regions')}.regions"
    return write_if_empty(read_table(spark, root, "regions"), target)


def products_table_overwrite(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Replace every row of the existing product table ``table`` with the products."""
    return overwrite_table(read_table(spark, root, "products"), table)


def _signature_columns(df: DataFrame) -> list:
    # A hash passes over nulls, so each column's null flag is hashed too: a value that moved from one
    # nullable column to another changes the signature.
    row_hash = F.xxhash64(*[x for c in df.columns for x in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("h")]


def content_signature(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-independent checksum of all values (sum of row hashes).

    Equal multisets of rows give equal signatures; it costs one scan and no shuffle.
    """
    got = df.agg(*_signature_columns(df)).first()
    return int(got["n"]), int(got["h"])


class CopyMismatch(RuntimeError):
    """Raised when a converted copy does not read back equal to its source."""


def trade_tables_convert(spark: SparkSession, root: str, out: str | None = None,
                         tables: list[str] | None = None, formats: list[str] | None = None) -> DataFrame:
    """Write every trade table in every format, read each copy back under the source schema and
    check it against the source. Returns (table_name, format_name, row_count) per copy.

    Each source is read once: the first copy is written straight from it, and the source's
    signature is taken in that same pass (an observation), so nothing is cached. The other copies
    are written from the first one once it has read back equal to the source, concurrently.
    """
    base = output_path(spark, "trade_tables_convert", out)
    wanted = formats or CONVERT_FORMATS
    first = "parquet" if "parquet" in wanted else wanted[0]
    rows = []
    for name in tables or TRADE_TABLES:
        source = read_table(spark, root, name)
        seen = Observation(f"convert_{name}")
        files.write_format(source.observe(seen, *_signature_columns(source)), f"{base}/{name}/{first}", first)
        expected = (int(seen.get["n"]), int(seen.get["h"]))

        def copy(fmt: str, name: str = name, schema=source.schema,
                 expected: tuple[int, int] = expected) -> tuple[str, str, int]:
            path = f"{base}/{name}/{fmt}"
            if fmt != first:
                files.write_format(files.read_format(spark, f"{base}/{name}/{first}", first, schema), path, fmt)
            got = content_signature(files.read_format(spark, path, fmt, schema))
            if got != expected:
                raise CopyMismatch(f"{name} as {fmt}: read back {got}, expected {expected}")
            return name, fmt, got[0]

        rows.append(copy(first))
        rest = [fmt for fmt in wanted if fmt != first]
        if rest:
            with ThreadPoolExecutor(max_workers=len(rest)) as pool:
                rows.extend(pool.map(copy, rest))
    report("trade_tables_convert", copies=len(rows))
    return spark.createDataFrame(rows, "table_name STRING, format_name STRING, row_count BIGINT")


def trade_tables_convert_delimited(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Convert each trade table into CSV and TSV copies with a header line, checking each copy
    against its source; returns (table_name, format_name, row_count) per copy."""
    return trade_tables_convert(spark, root, out, formats=DELIMITED_FORMATS)


def order_details_tsv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order lines written as tab-separated text with a header, then read back typed."""
    path = output_path(spark, "order_details_tsv_export", out)
    files.write_delimited(read_table(spark, root, "order_details"), path, sep="\t", header=True)
    return files.read_delimited(spark, path, schema_of("order_details"), sep="\t", header=True)


def products_json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Products written as JSON lines with explicit nulls, then read back under the schema."""
    path = output_path(spark, "products_json_export", out)
    files.write_json_lines(read_table(spark, root, "products"), path)
    return files.read_json_lines(spark, path, schema_of("products"))


def read_rate_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed monthly rates from a messy delimited rate file."""
    return read_monthly_rates(spark, path)
