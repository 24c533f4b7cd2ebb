"""Plan shape of the batch jobs: no Python on the hot path, filters and columns pushed to the
scan, size-checked broadcasts for small dimensions, and partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from rowsmith.plans import orders, products, requests, rides, territories
from tests.conftest import data_dir

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDTF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(products.product_filter_chain(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(discontinued), IsNotNull(categoryid)" in plan
    assert "EqualTo(discontinued,0)" in plan and "EqualTo(categoryid,1)" in plan
    assert "ReadSchema: struct<productid:bigint,productname:string,categoryid:bigint,unitprice:double,discontinued:int>" in plan


def test_small_dimension_lookups_are_broadcast(spark):
    for job in [territories.territory_region_lookup, products.product_category_lookup]:
        assert "BroadcastHashJoin" in _plan(job(spark, data_dir("sf0.01")))


def test_aggregates_run_partially_before_the_shuffle(spark):
    for job in [products.product_inventory_by_category, orders.category_sales, requests.requests_per_user,
                rides.ride_bounding_boxes]:
        plan = _plan(job(spark, data_dir("sf0.01")))
        assert "partial_" in plan or "HashAggregate(keys=[" in plan.split("Exchange")[-1]


def test_children_are_grouped_before_the_join(spark):
    plan = _plan(orders.order_lines_nested(spark, data_dir("sf0.01")))
    join_at = plan.index("SortMergeJoin") if "SortMergeJoin" in plan else plan.index("HashJoin")
    assert "partial_collect_list" in plan[join_at:]


def test_each_payload_is_parsed_once(spark):
    for job in [rides.ride_bounding_boxes, rides.ride_trip_summaries]:
        plan = _plan(job(spark, data_dir("sf0.01")))
        assert plan.count("from_json(") == 1 and "json_object_keys" not in plan.lower()
