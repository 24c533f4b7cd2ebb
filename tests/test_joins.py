"""Joins, nesting, co-grouping and lookups on a fixture with a childless parent and an orphan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.joins import (
    attach_parent, broadcast_if_small, cogroup, constant_lookup, lookup, merge_into_children, nest_children,
    estimated_bytes, one_per_key,
)
from rowsmith.sources.tables import read_table
from tests.conftest import data_dir


def _depots(spark):
    """Depot 72 holds no crate."""
    return spark.createDataFrame([(70, "Lund"), (71, "Oslo"), (72, "Turku")], "depot BIGINT, town STRING")


def _crates(spark):
    """Crate 503 is listed twice; crates 504 and 505 lie in depots that do not exist."""
    rows = [(501, 70), (502, 70), (503, 71), (503, 71), (504, 99), (505, 98)]
    return spark.createDataFrame(rows, "crate BIGINT, depot BIGINT")


def test_nest_children_keeps_childless_parents_and_counts_orphans(spark):
    nested = nest_children(_depots(spark), _crates(spark), "depot", ["town"], ["crate"], array_name="crates", label="fixture")
    rows = {r["depot"]: sorted(c["crate"] for c in r["crates"]) for r in nested.rows.collect()}
    assert rows == {70: [501, 502], 71: [503, 503], 72: []}
    assert nested.orphan_count.get["orphans"] == 2
    assert sorted(r["crate"] for r in nested.orphans.collect()) == [504, 505]


def test_nest_children_uses_one_parent_row_for_repeated_parents(spark):
    depots = _depots(spark).unionByName(spark.createDataFrame([(70, "Malmö")], "depot BIGINT, town STRING"))
    rows = nest_children(depots, _crates(spark), "depot", ["town"], ["crate"], "crates").rows.collect()
    assert sorted((r["depot"], len(r["crates"])) for r in rows) == [(70, 2), (71, 2), (72, 0)]


def test_merged_children_take_child_fields_on_clashes(spark):
    parents = spark.createDataFrame([(1, "P", "parent-note")], "k BIGINT, name STRING, note STRING")
    children = spark.createDataFrame([(1, "child-note", 7)], "k BIGINT, note STRING, qty INT")
    nested = nest_children(parents, children, "k", ["name", "note"], ["note", "qty"], "items").rows
    merged = merge_into_children(nested, "items", ["name", "note"], ["note", "qty"], "merged").first()
    assert merged["merged"][0].asDict() == {"name": "P", "note": "child-note", "qty": 7}


def test_attach_parent_keeps_every_child_once(spark):
    depots = _depots(spark).unionByName(spark.createDataFrame([(71, "Bergen")], "depot BIGINT, town STRING"))
    rows = attach_parent(_crates(spark), depots, "depot", ["town"]).collect()
    assert sorted(r["crate"] for r in rows) == [501, 502, 503, 503, 504, 505]
    assert {r["town"] for r in rows if r["crate"] in (504, 505)} == {None}
    assert len({r["town"] for r in rows if r["crate"] == 503}) == 1


def test_one_per_key_takes_all_columns_from_one_row(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "b", 1)], "k INT, x STRING, y INT")
    row = one_per_key(df, ["k"]).first()
    assert (row["x"], row["y"]) in {("a", 2), ("b", 1)}


def test_cogroup_gives_empty_arrays_for_absent_sides(spark):
    result = cogroup({"depots": (_depots(spark), ["town"]), "crates": (_crates(spark), ["crate"])}, "depot")
    rows = {r["depot"]: (len(r["depots"]), len(r["crates"])) for r in result.collect()}
    assert rows == {70: (1, 2), 71: (1, 2), 72: (1, 0), 98: (0, 1), 99: (0, 1)}


def test_lookup_never_multiplies_and_keeps_matched_nulls(spark):
    dim = spark.createDataFrame([(70, "Lund"), (70, "Malmö"), (71, None)], "id BIGINT, name STRING")
    rows = lookup(_crates(spark), dim, "depot", "id", "name", "town", "nowhere", "matched").collect()
    assert len(rows) == 6
    assert {(r["town"], r["matched"]) for r in rows if r["depot"] > 90} == {("nowhere", False)}
    assert {(r["town"], r["matched"]) for r in rows if r["depot"] == 71} == {(None, True)}
    assert {r["town"] for r in rows if r["depot"] == 70} <= {"Lund", "Malmö"}


def test_lookup_broadcasts_only_a_dimension_of_known_small_size(spark):
    regions = read_table(spark, data_dir("sf0.01"), "regions")
    out = lookup(_crates(spark), regions, "depot", "regionid", "regionname", "p", "none")
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()
    assert estimated_bytes(regions) is not None
    # An in-memory side has no size estimate, so it is not broadcast.
    assert broadcast_if_small(_depots(spark)) is not None
    unknown = lookup(_crates(spark), _depots(spark), "depot", "depot", "town", "p", "none")
    assert "BroadcastExchange" not in unknown._jdf.queryExecution().optimizedPlan().toString()


def test_constant_lookup_defaults_null_and_unknown_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k BIGINT")
    got = [r["v"] for r in df.select(constant_lookup(F.col("k"), {1: "North", 2: "South"}, "No Region").alias("v"))
           .collect()]
    assert got == ["North", "South", "No Region", "No Region"]


def test_nest_orphan_policies(spark):
    def nested(crates, orphans):
        return nest_children(_depots(spark), crates, "depot", ["town"], ["crate"], "crates", orphans=orphans).rows

    rows = {r["depot"]: (r["town"], len(r["crates"])) for r in nested(_crates(spark), "keep").collect()}
    assert rows == {70: ("Lund", 2), 71: ("Oslo", 2), 72: ("Turku", 0), 98: (None, 1), 99: (None, 1)}
    with pytest.raises(Exception, match="orphan children"):
        nested(_crates(spark), "error").collect()
    assert nested(_crates(spark).where("depot < 90"), "error").count() == 3


def test_attach_parent_keeps_both_sides_of_a_name_clash(spark):
    child = spark.createDataFrame([(1, "child")], "k BIGINT, name STRING")
    parent = spark.createDataFrame([(1, "parent")], "k BIGINT, name STRING")
    row = attach_parent(child, parent, "k", ["name"]).first()
    assert row.asDict() == {"k": 1, "name": "child", "parent_name": "parent"}
