"""Properties over generated inputs: parsing and routing partition their input, child-preserving
joins and lookups keep the row count, and unnesting a nest join equals the inner join."""

from __future__ import annotations

import csv

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from rowsmith.functions.records import csv_line
from rowsmith.functions.text import letter_tokens, space_tokens, title_case, word_tokens
from rowsmith.operators.joins import attach_parent, lookup, nest_children, unnest
from rowsmith.operators.ordering import ranked
from rowsmith.operators.routing import tag_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(min_value=-3, max_value=5))
names = st.one_of(st.none(), st.text(alphabet="abc ,é", max_size=4))
lines = st.lists(st.text(alphabet="C0123456789,ab ", max_size=30), max_size=25)


@SETTINGS
@given(rows=st.lists(st.tuples(keys, names), max_size=20))
def test_routes_partition_the_input(spark, rows):
    df = spark.createDataFrame(rows, "k BIGINT, name STRING")
    tagged = tag_rows(df, [("None", F.col("k").isNull()), ("Even", F.pmod("k", F.lit(2)) == 0)], "Odd")
    counts = {r["tag"]: r["count"] for r in tagged.groupBy("tag").count().collect()}
    assert sum(counts.values()) == len(rows)


@SETTINGS
@given(children=st.lists(st.tuples(keys, names), max_size=20), parents=st.lists(st.tuples(keys, names), max_size=8))
def test_child_preserving_join_and_lookup_keep_row_count(spark, children, parents):
    child = spark.createDataFrame(children, "k BIGINT, cname STRING")
    parent = spark.createDataFrame(parents, "k BIGINT, pname STRING")
    assert attach_parent(child, parent, "k", ["pname"]).count() == len(children)
    assert lookup(child, parent, "k", "k", "pname", "pname", "none").count() == len(children)


@SETTINGS
@given(children=st.lists(st.tuples(keys, names), max_size=20),
       parent_keys=st.sets(st.integers(min_value=-3, max_value=5), max_size=6))
def test_unnested_nest_join_equals_inner_join(spark, children, parent_keys):
    child = spark.createDataFrame(children, "k BIGINT, cname STRING")
    parent = spark.createDataFrame([(k, f"p{k}") for k in sorted(parent_keys)], "k BIGINT, pname STRING")
    nested = nest_children(parent, child, "k", ["pname"], ["cname"], "kids").rows
    flat = unnest(nested, "kids", ["k", "pname"])
    inner = child.join(parent, "k").select("k", "pname", "cname")
    assert flat.exceptAll(inner).count() == 0 and inner.exceptAll(flat).count() == 0


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), max_size=40),
       parts=st.integers(min_value=1, max_value=6))
def test_ranked_matches_a_global_row_number(spark, values, parts):
    df = spark.createDataFrame(list(enumerate(values)), "id BIGINT, v BIGINT")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = ranked(df.repartition(parts), order, partitions=parts)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert got.exceptAll(want.select("rank", "id", "v")).count() == 0 and got.count() == len(values)


def _lines_then_spaces(text: str) -> list[str]:
    out: list[str] = []
    for line in text.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
        out.extend(line.split(" "))
    return out


@SETTINGS
@given(texts=st.lists(st.text(alphabet="ab \r\n\té", max_size=12), min_size=1, max_size=10))
def test_space_tokens_equal_a_split_of_lines_then_spaces(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    got = [r["t"] for r in df.select(space_tokens(F.col("text")).alias("t")).collect()]
    assert got == [_lines_then_spaces(t) for t in texts]


@SETTINGS
@given(texts=st.lists(st.text(alphabet="aZé1٣_' -́\nx", max_size=14), min_size=1, max_size=10))
def test_word_and_letter_tokens_equal_unicode_regular_expressions(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    rows = df.select(word_tokens(F.col("text")).alias("w"), letter_tokens(F.col("text")).alias("l")).collect()
    assert [r["w"] for r in rows] == [regex.findall(r"[\p{L}\p{N}_']+", t) for t in texts]
    assert [r["l"] for r in rows] == [regex.findall(r"\p{L}+", t) for t in texts]


@SETTINGS
@given(texts=st.lists(st.text(alphabet="aBéÖ' /3-x", max_size=14), min_size=1, max_size=10))
def test_title_case_equals_python_title_on_latin_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    got = [r["t"] for r in df.select(title_case(F.col("text")).alias("t")).collect()]
    assert got == [t.title() for t in texts]


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet='a,"\r\n é', min_size=1, max_size=8)),
                               st.one_of(st.none(), st.integers(min_value=-9, max_value=99))), min_size=1, max_size=8))
def test_csv_lines_parse_back_to_their_values(spark, rows):
    df = spark.createDataFrame(rows, "s STRING, n BIGINT")
    lines = [r["line"] for r in df.select(csv_line(F.col("s"), F.col("n")).alias("line")).collect()]
    for (s, n), line in zip(rows, lines):
        back = next(csv.reader([line]))
        assert back == [s or "", "" if n is None else str(n)]
