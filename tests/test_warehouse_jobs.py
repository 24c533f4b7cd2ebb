"""Warehouse jobs run twice: loads are repeatable, appends add rows, guarded writes refuse."""

from __future__ import annotations

import os
import uuid

import pytest

from rowsmith.plans import orders, territories, warehouse
from rowsmith.session import fresh_path
from rowsmith.sources import files
from rowsmith.sources.catalog import TableNotEmpty
from tests.compare import duckdb_rows
from tests.conftest import data_dir


def test_trade_tables_load_is_repeatable(spark):
    root = data_dir("sf0.01")
    database = f"trade_{uuid.uuid4().hex[:8]}"
    first = sorted(tuple(r) for r in warehouse.trade_tables_load(spark, root, database).collect())
    second = sorted(tuple(r) for r in warehouse.trade_tables_load(spark, root, database).collect())
    assert first == second
    assert dict(first)["order_details"] == duckdb_rows(root, "SELECT COUNT(*) FROM order_details")[0][0]


def test_nested_loads_append_on_every_run(spark):
    root = data_dir("sf0.01")
    table = f"nested_{uuid.uuid4().hex[:8]}.region_territories"
    once = territories.region_territories_nested_load(spark, root, table).count()
    territories.region_territories_nested_load(spark, root, table)
    assert spark.table(table).count() == 2 * once
    orders_table = f"nested_{uuid.uuid4().hex[:8]}.orders"
    appended = orders.order_nested_table_load(spark, root, orders_table).count()
    orders.order_nested_table_load(spark, root, orders_table)
    assert spark.table(orders_table).count() == 2 * appended


def test_guarded_writes_refuse_a_second_run(spark):
    root = data_dir("sf0.01")
    database = f"guard_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_path(spark, 'warehouse-guard')}'")
    warehouse.regions_write_if_empty(spark, root, f"{database}.regions")
    with pytest.raises(TableNotEmpty):
        warehouse.regions_write_if_empty(spark, root, f"{database}.regions")
    warehouse.order_headers_table_copy(spark, root, "parquet", database)
    with pytest.raises(Exception, match="already exists|TABLE_OR_VIEW_ALREADY_EXISTS"):
        warehouse.order_headers_table_copy(spark, root, "parquet", database)


def test_avro_join_rows_plus_rejects_are_the_territories(spark):
    root = data_dir("odd")
    out = fresh_path(spark, "avro-join-test")
    written = territories.territory_region_avro_join(spark, root, out)
    rejects = spark.read.schema("territoryid STRING, territoryname STRING, regionid BIGINT").json(f"{out}/rejects")
    total = duckdb_rows(root, "SELECT COUNT(*) FROM territories")[0][0]
    assert written.count() + rejects.count() == total
    assert rejects.where("regionid IS NOT NULL").join(
        spark.read.parquet(f"{root}/regions.parquet"), "regionid", "left_semi").count() == 0
    assert files.read_avro(spark, f"{out}/rows").count() == written.count()
    # The schema stored in the Avro files keeps the region fields required (not null unions).
    folder = f"{out}/rows".replace("file:", "")
    part = next(name for name in sorted(os.listdir(folder)) if name.endswith(".avro"))
    header = open(os.path.join(folder, part), "rb").read(4096)
    assert b'{"name":"regionid","type":"int"}' in header and b'{"name":"regionname","type":"string"}' in header


def test_content_signature_tells_multisets_apart(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k BIGINT, v STRING")
    same = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "k BIGINT, v STRING")
    fewer = spark.createDataFrame([(1, "x"), (2, None)], "k BIGINT, v STRING")
    changed = spark.createDataFrame([(1, "x"), (1, "y"), (2, None)], "k BIGINT, v STRING")
    assert warehouse.content_signature(a) == warehouse.content_signature(same.repartition(3))
    assert warehouse.content_signature(a) != warehouse.content_signature(fewer)
    assert warehouse.content_signature(a) != warehouse.content_signature(changed)
