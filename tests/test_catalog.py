"""Warehouse tables: guarded writes, overwrites and create-as-select copies."""

from __future__ import annotations

import uuid

import pytest

from rowsmith.session import fresh_path
from rowsmith.sources.catalog import (
    TableNotEmpty, copy_as, ensure_database, ensure_table, overwrite_table, write_if_empty,
)


def _db(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, fresh_path(spark, "warehouse-test"))
    return name


def test_write_if_empty_refuses_a_filled_table(spark):
    table = f"{_db(spark)}.regions"
    df = spark.createDataFrame([(1, "North"), (2, "South")], "regionid BIGINT, regionname STRING")
    assert sorted(write_if_empty(df, table).collect()) == sorted(df.collect())
    with pytest.raises(TableNotEmpty):
        write_if_empty(df, table)
    assert spark.table(table).count() == 2


def test_overwrite_replaces_old_rows_and_is_repeatable(spark):
    table = f"{_db(spark)}.items"
    ensure_table(spark, table, "id BIGINT, name STRING")
    spark.createDataFrame([(9, "old")], "id BIGINT, name STRING").write.insertInto(table)
    new = spark.createDataFrame([("a", 1), ("b", 2)], "name STRING, id BIGINT")
    overwrite_table(new, table)
    assert sorted(tuple(r) for r in overwrite_table(new, table).collect()) == [(1, "a"), (2, "b")]


def test_copy_as_fails_when_the_table_exists(spark):
    db = _db(spark)
    df = spark.createDataFrame([(1, None)], "id BIGINT, name STRING")
    assert copy_as(spark, df, f"{db}.copy_orc", "orc").collect() == df.collect()
    with pytest.raises(Exception):
        copy_as(spark, df, f"{db}.copy_orc", "orc")
