"""File formats: round trips with awkward values, and readers on hand-written files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowsmith.functions.records import csv_line, json_object
from rowsmith.session import fresh_path
from rowsmith.sources import files
from rowsmith.sources.irregular import read_monthly_rates

SCHEMA = "id STRING, name STRING, n BIGINT, price DECIMAL(18,2)"
# Made-up rows with delimiters, quotes, line breaks, blanks, accents, nulls and leading zeros.
ROWS = [
    ("00123", 'say "hi", then go', 1, "1.50"),
    ("0042", "line one\nline two", None, None),
    ("7", " padded ", -3, "0.00"),
    ("8", None, 0, "18.00"),
    ("9", "Ørestad\tNord", 5, "2.25"),
]


def _df(spark):
    return spark.createDataFrame(ROWS, "id STRING, name STRING, n BIGINT, price STRING").select(
        "id", "name", "n", F.col("price").cast("decimal(18,2)").alias("price"))


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_delimited_round_trip(spark):
    for sep in [",", "\t"]:
        path = fresh_path(spark, "csv-test")
        files.write_delimited(_df(spark), path, sep=sep)
        back = files.read_delimited(spark, path, SCHEMA, sep=sep, multi_line=True)
        assert sorted(back.collect()) == sorted(_df(spark).collect())


def test_json_lines_write_explicit_nulls_and_round_trip(spark):
    path = fresh_path(spark, "json-test")
    files.write_json_lines(_df(spark), path)
    text = "".join(open(os.path.join(_local(path), f), encoding="utf-8").read()
                   for f in os.listdir(_local(path)) if f.startswith("part-"))
    assert '"name":null' in text and "Ørestad" in text
    assert sorted(files.read_json_lines(spark, path, SCHEMA).collect()) == sorted(_df(spark).collect())


def test_avro_with_required_fields_round_trip(spark):
    path = fresh_path(spark, "avro-test")
    schema = files.avro_schema("Row", [("id", "string", True), ("name", "string", False), ("n", "long", False)])
    df = _df(spark).select("id", "name", "n")
    files.write_avro(df, path, schema)
    assert sorted(files.read_avro(spark, path).collect()) == sorted(df.collect())


def test_orc_parquet_copies_round_trip(spark):
    for fmt in ["orc", "parquet", "json", "avro"]:
        path = fresh_path(spark, f"{fmt}-test")
        files.write_format(_df(spark), path, fmt)
        assert sorted(files.read_format(spark, path, fmt, _df(spark).schema).collect()) == sorted(_df(spark).collect())


def test_xml_reader_keeps_text_and_ignores_attributes(spark):
    folder = _local(fresh_path(spark, "xml-test"))
    os.makedirs(folder)
    with open(os.path.join(folder, "t.xml"), "w", encoding="utf-8") as f:
        f.write('<rows>\n<row kind="a"><territoryid>00417</territoryid><territoryname>Fernhill </territoryname>'
                '<regionid>1</regionid></row>\n<row>\n  <territoryid>00930</territoryid>\n'
                '  <territoryname>Ørestad</territoryname>\n</row>\n</rows>\n')
    rows = files.read_xml(spark, folder, "row", "territoryid STRING, territoryname STRING, regionid BIGINT").collect()
    assert sorted(tuple(r) for r in rows) == [("00417", "Fernhill ", 1), ("00930", "Ørestad", None)]


def test_text_files_by_glob_with_file_names(spark):
    folder = _local(fresh_path(spark, "text-test"))
    os.makedirs(folder)
    for name, body in [("a.csv", "h\nx,1\n\ny\n"), ("b.csv", "z\n"), ("c.txt", "skip\n")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    rows = sorted(tuple(r) for r in files.read_text_files(spark, folder, "*.csv").collect())
    assert rows == [("a.csv", ""), ("a.csv", "h"), ("a.csv", "x,1"), ("a.csv", "y"), ("b.csv", "z")]


def test_monthly_rate_file_with_preamble_nulls_and_crlf(spark):
    folder = _local(fresh_path(spark, "rates-test"))
    os.makedirs(folder)
    with open(os.path.join(folder, "rates.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("Rates\r\nsecond line, with comma\r\n\r\nmore prose\r\n"
                "date, fed_fund_rate, average_30_year_mortgage_rate\r\n"
                "1971-04, 0.0415, 0.0731\r\n1971-05, NULL, 0.0742\r\n1971-06, 1.0E-4,  NULL\r\n")
    rows = sorted(tuple(r) for r in read_monthly_rates(spark, folder).collect())
    assert [(str(d), a, b) for d, a, b in rows] == [
        ("1971-04-01", 0.0415, 0.0731), ("1971-05-01", None, 0.0742), ("1971-06-01", 1.0e-4, None)]


def test_record_rendering(spark):
    df = _df(spark).select(csv_line(F.col("id"), F.col("name"), F.col("n")).alias("csv"),
                           json_object("id", "name", "n").alias("json"))
    got = {r["csv"]: r["json"] for r in df.collect()}
    assert '00123,"say ""hi"", then go",1' in got
    assert got["8,,0"] == '{"id":"8","name":null,"n":0}'
    assert '7, padded ,-3' in got


def test_preview_and_per_partition_visit(spark, capsys):
    df = _df(spark)
    df.show(2)
    assert "00123" in capsys.readouterr().out
    seen = spark.sparkContext.accumulator(0)
    df.foreachPartition(lambda rows: seen.add(sum(1 for _ in rows)))
    assert seen.value == len(ROWS)


def test_delimited_reader_on_a_hand_written_file(spark):
    folder = _local(fresh_path(spark, "csv-hand"))
    os.makedirs(folder)
    with open(os.path.join(folder, "t.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('id,name,n,price\n'
                '00123,"say ""hi"", then go",1,1.50\n'
                '0042,"line one\nline two",,\n'
                '7, padded ,-3,0.00\n'
                '8,,0,18.00\n')
    rows = sorted(tuple(r) for r in files.read_delimited(spark, folder, SCHEMA, multi_line=True).collect())
    assert [(a, b, c, None if d is None else str(d)) for a, b, c, d in rows] == [
        ("00123", 'say "hi", then go', 1, "1.50"),
        ("0042", "line one\nline two", None, None),
        ("7", " padded ", -3, "0.00"),
        ("8", None, 0, "18.00"),
    ]
