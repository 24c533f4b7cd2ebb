"""Jobs over sales regions and territories: SQL counts, lookups, routing, nesting and exports.

Regions and territories are small reference tables of fixed size; where they meet a table that
grows, they are the broadcast side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.records import csv_line, int_from_text, json_object, pmod_even
from rowsmith.functions.text import first_letter_key
from rowsmith.operators.joins import constant_lookup, lookup, nest_children
from rowsmith.operators.routing import fan_out, tag_rows, write_routes
from rowsmith.plans.common import keep_observation, keep_side_output, output_path, report, run_database
from rowsmith.session import fresh_path
from rowsmith.sources import files
from rowsmith.sources.catalog import append_rows, ensure_database, ensure_table
from rowsmith.sources.tables import read_table

# Fixed decoding of region ids to names, with the default for ids not listed.
REGION_NAMES = {1: "North", 2: "South"}
NO_REGION = "No Region"

# Territories per region, joined on region id; the flagship SQL job.
TERRITORIES_PER_REGION_SQL = """
SELECT r.regionid, r.regionname, COUNT(*) AS cnt
FROM {territories} t
JOIN {regions} r ON t.regionid = r.regionid
GROUP BY r.regionid, r.regionname
"""

# Select over one input bound under a single name: id times ten, upper-cased name, region 1 only.
TERRITORY_SELECT_SQL = """
SELECT try_cast(trim(territoryid) AS BIGINT) * 10 AS id10, upper(territoryname) AS name_upper, regionid
FROM {PCOLLECTION}
WHERE regionid = 1
"""

# Inner join of two named inputs: each territory with its region name.
REGION_TERRITORY_JOIN_SQL = """
SELECT t.territoryid, t.territoryname, t.regionid, r.regionname
FROM {territories} t
JOIN {regions} r ON t.regionid = r.regionid
"""


def territories_per_region(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Number of territory rows per region, written as CSV text lines and returned."""
    regions = read_table(spark, root, "regions")
    territories = read_table(spark, root, "territories")
    counts = spark.sql(TERRITORIES_PER_REGION_SQL, territories=territories, regions=regions)
    files.write_lines(csv_line(F.col("regionid"), F.col("regionname"), F.col("cnt")), counts,
                      output_path(spark, "territories_per_region", out))
    return counts


def territories_by_initial(spark: SparkSession, root: str) -> DataFrame:
    """Whole territory records grouped by the upper-cased first letter of the trimmed name."""
    t = read_table(spark, root, "territories")
    return t.groupBy(first_letter_key(F.col("territoryname")).alias("initial")).agg(
        F.collect_list(F.struct("territoryid", "territoryname", "regionid")).alias("records")
    )


def region_keyed_territories(spark: SparkSession, root: str) -> DataFrame:
    """Territories keyed by region id, the key removed from the value record."""
    t = read_table(spark, root, "territories")
    return t.select("regionid", F.struct("territoryid", "territoryname").alias("value"))


def territory_conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Territories conformed to (territoryid BIGINT, territorydescription, regionid)."""
    t = read_table(spark, root, "territories")
    return t.select(
        int_from_text(F.col("territoryid")).alias("territoryid"),
        F.col("territoryname").alias("territorydescription"),
        "regionid",
    )


def territory_id_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Territory id text next to its value as a 64-bit integer (null when not an integer)."""
    t = read_table(spark, root, "territories")
    return t.select("territoryid", int_from_text(F.col("territoryid")).alias("id_number"))


def _with_int_id(t: DataFrame) -> DataFrame:
    return t.select(int_from_text(F.col("territoryid")).alias("territoryid"), "territoryname", "regionid")


def territory_even_s_filter(spark: SparkSession, root: str) -> DataFrame:
    """Territories with an even region id and a name starting with capital S (two chained filters)."""
    t = read_table(spark, root, "territories")
    even = t.where(F.col("regionid").isNotNull() & pmod_even(F.col("regionid")))
    return _with_int_id(even.where(F.col("territoryname").startswith("S")))


def territory_serialise(spark: SparkSession, root: str) -> DataFrame:
    """Each territory as CSV text and as a JSON object."""
    t = read_table(spark, root, "territories")
    return t.select(
        "territoryid",
        csv_line(F.col("territoryid"), F.col("territoryname"), F.col("regionid")).alias("as_csv"),
        json_object("territoryid", "territoryname", "regionid").alias("as_json"),
    )


def territory_parity_routing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route territories to Even, Odd or None (null region) outputs, one folder per tag."""
    t = _with_int_id(read_table(spark, root, "territories"))
    tagged = tag_rows(
        t, [("None", F.col("regionid").isNull()), ("Even", pmod_even(F.col("regionid")))], default="Odd"
    )
    write_routes(tagged, output_path(spark, "territory_parity_routing", out))
    return tagged


def territory_region_constant_decode(spark: SparkSession, root: str) -> DataFrame:
    """Region names decoded through the fixed map, 'No Region' for other ids."""
    t = _with_int_id(read_table(spark, root, "territories"))
    return t.withColumn("regionname", constant_lookup(F.col("regionid"), REGION_NAMES, NO_REGION))


def territory_lookup_scalar_case(spark: SparkSession, root: str) -> DataFrame:
    """Looked-up region names, upper-cased for every row when the data's minimum region id is
    non-null and not zero (a value computed from the data steering all rows)."""
    t = read_table(spark, root, "territories")
    smallest = t.select(F.min("regionid")).scalar()
    name = constant_lookup(F.col("regionid"), REGION_NAMES, NO_REGION)
    shout = smallest.isNotNull() & (smallest != 0)
    return _with_int_id(t).withColumn("regionname", F.when(shout, F.upper(name)).otherwise(name))


def territory_region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each territory with its region's name from the regions table, 'No Region' when missing."""
    t = _with_int_id(read_table(spark, root, "territories"))
    regions = read_table(spark, root, "regions")
    return lookup(t, regions, "regionid", "regionid", "regionname", "regionname", NO_REGION)


def territory_sql_select(spark: SparkSession, root: str) -> DataFrame:
    """SQL select over the territories bound under one name."""
    return spark.sql(TERRITORY_SELECT_SQL, PCOLLECTION=read_table(spark, root, "territories"))


def region_territory_sql_join(spark: SparkSession, root: str) -> DataFrame:
    """SQL inner join of territories and regions bound by name."""
    return spark.sql(REGION_TERRITORY_JOIN_SQL, territories=read_table(spark, root, "territories"),
                     regions=read_table(spark, root, "regions"))


def region_territory_map(spark: SparkSession, root: str) -> DataFrame:
    """Per region, a map from territory id to name and the smallest territory id (text order).

    An id listed with several names is reduced to one entry first, since a map holds a key once.
    """
    t = read_table(spark, root, "territories").where(F.col("regionid").isNotNull())
    entries = t.groupBy("regionid", "territoryid").agg(F.min("territoryname").alias("territoryname"))
    return entries.groupBy("regionid").agg(
        F.map_from_entries(F.collect_list(F.struct("territoryid", "territoryname"))).alias("names"),
        F.min("territoryid").alias("first_id"),
    )


def region_case_fan_out(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One read of regions feeding two outputs: ids x100 with lower-case names, and ids x10 with
    upper-case names; each branch is written to its own folder in the same pass."""
    regions = read_table(spark, root, "regions")
    both = fan_out(regions, {
        "lower": [(F.col("regionid") * 100).alias("id"), F.lower("regionname").alias("name")],
        "upper": [(F.col("regionid") * 10).alias("id"), F.upper("regionname").alias("name")],
    })
    path = output_path(spark, "region_case_fan_out", out)
    write_routes(both, path, "branch")
    return files.read_json_lines(spark, path, both.schema).select(*both.columns)


# Schema of the nested region table.
NESTED_REGION_SCHEMA = (
    "regionid BIGINT, regionname STRING, territories ARRAY<STRUCT<territoryid: BIGINT, territoryname: STRING>>"
)


def region_territories_nested(spark: SparkSession, root: str):
    """Regions with their territories nested and sorted by id; returns the nesting result."""
    regions = read_table(spark, root, "regions")
    territories = read_table(spark, root, "territories")
    return nest_children(
        regions, territories, "regionid", ["regionname"],
        [int_from_text(F.col("territoryid")).alias("territoryid"), F.col("territoryname")],
        array_name="territories", sort_children=True, label="region_territories",
    )


def region_territories_nested_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append each region with its sorted territories to a nested table created when absent;
    territories without a known region are reported, not loaded. Returns the appended rows."""
    nested = region_territories_nested(spark, root)
    if table is None:
        table = f"{run_database(spark, 'regions')}.region_territories"
    elif "." in table:
        database = table.rsplit(".", 1)[0]
        ensure_database(spark, database, fresh_path(spark, f"warehouse-{database}"))
    ensure_table(spark, table, NESTED_REGION_SCHEMA)
    keep_observation("region_territories_nested_load", nested.orphan_count)
    keep_side_output("region_territories_nested_load", "orphans", nested.orphans)
    append_rows(nested.rows, table)
    report("region_territories_nested_load", orphan_territories=nested.orphan_count.get["orphans"])
    return nested.rows


# Avro record of a territory joined to its region; region fields are required.
TERRITORY_REGION_AVRO = files.avro_schema("TerritoryRegion", [
    ("regionid", "int", True),
    ("regionname", "string", True),
    ("territoryid", "string", False),
    ("territorydescription", "string", False),
])


def territory_region_avro_join(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Territories joined to their regions, written as Avro with required region fields.

    Territory rows without a known region cannot satisfy the schema; they are written to a
    ``rejects`` folder instead. Returns the Avro output read back.
    """
    base = output_path(spark, "territory_region_avro_join", out)
    t = read_table(spark, root, "territories")
    regions = read_table(spark, root, "regions")
    joined = lookup(t, regions, "regionid", "regionid", "regionname", "regionname", "", matched="_hit")
    good = joined.where("_hit").select(
        F.col("regionid").cast("int").alias("regionid"), "regionname", "territoryid",
        F.col("territoryname").alias("territorydescription"),
    )
    files.write_avro(good, f"{base}/rows", TERRITORY_REGION_AVRO)
    rejects = joined.where(~F.col("_hit")).select("territoryid", "territoryname", "regionid")
    files.write_json_lines(rejects, f"{base}/rejects")
    keep_side_output("territory_region_avro_join", "rejects",
                     files.read_json_lines(spark, f"{base}/rejects", TERRITORY_XML_SCHEMA))
    return files.read_avro(spark, f"{base}/rows")


def avro_to_csv(spark: SparkSession, avro_path: str, out: str, columns: list[str]) -> DataFrame:
    """Export Avro records to header-less CSV text; returns the written lines."""
    records = files.read_avro(spark, avro_path)
    files.write_lines(csv_line(*[F.col(c) for c in columns]), records, out)
    return spark.read.option("lineSep", "\n").text(out)


# Schema of territory rows read from XML.
TERRITORY_XML_SCHEMA = "territoryid STRING, territoryname STRING, regionid BIGINT"


def read_territories_xml(spark: SparkSession, path: str) -> DataFrame:
    """Territories from XML files, one record per ``row`` element."""
    return files.read_xml(spark, path, "row", TERRITORY_XML_SCHEMA)
