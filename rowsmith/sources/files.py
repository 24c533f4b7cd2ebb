"""File formats: delimited text, JSON lines, Avro, XML, plain text, ORC and Parquet.

Every writer writes a whole folder of part files (one per task) through Spark's commit
protocol, so a failed job leaves no partial output and nothing is funnelled into one file.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's Avro data source, addressed by class name (the short name needs the module on the
# data source registry).
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Canonical short names of the formats the library converts between.
FORMATS = {"parquet": "parquet", "orc": "orc", "json": "json", "avro": AVRO, "csv": "csv"}


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write delimited text: nulls as empty fields, blanks kept, quotes doubled when needed."""
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   header: bool = True, mode: str = "FAILFAST", multi_line: bool = False) -> DataFrame:
    """Read delimited text under a declared schema; malformed rows fail the job by default.

    ``multi_line`` allows quoted values holding line breaks; such a file is then read by one task,
    so leave it off for inputs whose values never break lines.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row, every column present, nulls written as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON lines under a declared schema; a missing key reads as null."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def avro_schema(name: str, fields: list[tuple[str, str, bool]]) -> str:
    """An Avro record schema from (field name, Avro primitive type, required) triples.

    Optional fields become ``[type, "null"]`` unions with a null default.
    """
    out = []
    for field, kind, required in fields:
        if required:
            out.append({"name": field, "type": kind})
        else:
            out.append({"name": field, "type": ["null", kind], "default": None})
    return json.dumps({"type": "record", "name": name, "fields": out})


def write_avro(df: DataFrame, path: str, schema_json: str | None = None) -> None:
    """Write Avro container files, under ``schema_json`` when given."""
    writer = df.write.mode("errorifexists").format(AVRO)
    if schema_json:
        writer = writer.option("avroSchema", schema_json)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType | str) -> DataFrame:
    """One row per ``row_tag`` element; attributes are ignored and text is kept exactly,
    surrounding blanks included."""
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("excludeAttribute", True)
        .option("ignoreSurroundingSpaces", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .load(path)
    )


def read_text_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """One row per line of every file in ``folder`` whose name matches ``glob``: the file's base
    name and the line without its line feed."""
    lines = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))


def write_lines(lines: Column | str, df: DataFrame, path: str) -> None:
    """Write one text line per row (UTF-8, line feed endings)."""
    col = F.col(lines) if isinstance(lines, str) else lines
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


def write_format(df: DataFrame, path: str, fmt: str) -> None:
    """Write a full copy of ``df`` in format ``fmt`` (parquet, orc, json, avro, csv or tsv);
    delimited copies carry a header line."""
    if fmt == "json":
        write_json_lines(df, path)
    elif fmt in ("csv", "tsv"):
        write_delimited(df, path, sep="," if fmt == "csv" else "\t")
    else:
        df.write.mode("errorifexists").format(FORMATS[fmt]).save(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read a copy written by ``write_format`` back under ``schema``."""
    if fmt == "json":
        return read_json_lines(spark, path, schema)
    if fmt in ("csv", "tsv"):
        return read_delimited(spark, path, schema, sep="," if fmt == "csv" else "\t", multi_line=True)
    return spark.read.format(FORMATS[fmt]).schema(schema).load(path)
