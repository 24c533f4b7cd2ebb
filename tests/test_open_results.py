"""Jobs whose result is not fixed (ties, samples, estimates) checked against what is fixed."""

from __future__ import annotations

from collections import Counter

import pytest

import csv
import json

from rowsmith.plans import documents, orders, products, requests, territories
from tests.compare import duckdb_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_orders_are_the_first_by_date_then_id(spark, folder):
    root = data_dir(folder)
    got = [(r["orderdate"], r["orderid"]) for r in orders.first_orders(spark, root, n=20).collect()]
    want = duckdb_rows(root, "SELECT orderdate, orderid FROM order_headers ORDER BY orderdate, orderid LIMIT 20")
    assert got == [tuple(r) for r in want]


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_freight_orders_have_the_largest_freights(spark, folder):
    root = data_dir(folder)
    got = sorted(r["freight"] for r in orders.top_freight_orders(spark, root, k=10).collect())
    want = sorted(r[0] for r in duckdb_rows(
        root, "SELECT freight FROM order_headers WHERE freight IS NOT NULL ORDER BY freight DESC LIMIT 10"))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_sample_is_a_repeatable_subset(spark, folder):
    root = data_dir(folder)
    first = orders.order_sample(spark, root, n=300, seed=11).collect()
    again = orders.order_sample(spark, root, n=300, seed=11).collect()
    other = orders.order_sample(spark, root, n=300, seed=12).collect()
    assert len(first) == 300 and sorted(first, key=repr) == sorted(again, key=repr)
    assert sorted(first, key=repr) != sorted(other, key=repr)
    source = Counter(tuple(r) for r in duckdb_rows(
        root, "SELECT orderid, customerid, orderdate, freight FROM order_headers"))
    picked = Counter(tuple(r) for r in first)
    assert all(source[row] >= n for row, n in picked.items())
    assert len(orders.order_sample(spark, root, n=10**6, seed=1).collect()) == sum(source.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_words_have_true_counts_and_beat_the_rest(spark, folder):
    root = data_dir(folder)
    got = {r["token"]: r["count"] for r in documents.document_top_words(spark, root).collect()}
    counts = Counter()
    for (text,) in duckdb_rows(root, "SELECT text FROM documents WHERE text IS NOT NULL"):
        for line in text.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            counts.update(line.split(" "))
    assert len(got) == 10
    assert all(counts[t] == c for t, c in got.items())
    tenth = min(got.values())
    assert all(c <= tenth for t, c in counts.items() if t not in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_per_hour_within_bounds(spark, folder):
    root = data_dir(folder)
    got = {r["event_hour"]: r["users"] for r in requests.distinct_users_per_hour_approx(spark, root).collect()}
    exact = {r[0]: r[1] for r in duckdb_rows(root, """
        SELECT make_timestamp(CAST(floor(epoch_us(event_timestamp) / 3600000000) AS BIGINT) * 3600000000),
               COUNT(DISTINCT user_id) FROM requests GROUP BY 1""")}
    assert set(got) == set(exact)
    errors = [abs(got[h] - n) / max(n, 1) for h, n in exact.items()]
    assert all(got[h] == n for h, n in exact.items() if n < 100)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_name_case_uses_full_unicode_mapping(spark, folder):
    root = data_dir(folder)
    names = dict(duckdb_rows(root, "SELECT productid, productname FROM products"))
    for row in products.product_name_case(spark, root).collect():
        name = names[row["productid"]]
        assert row["name_upper"] == name.upper() and row["name_lower"] == name.lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_serialised_territories_parse_back_to_the_row(spark, folder):
    root = data_dir(folder)
    rows = territories.territory_serialise(spark, root).collect()
    source = Counter(tuple(r) for r in duckdb_rows(root, "SELECT territoryid, territoryname, regionid FROM territories"))
    from_json, from_csv = Counter(), Counter()
    for r in rows:
        obj = json.loads(r["as_json"])
        assert list(obj) == ["territoryid", "territoryname", "regionid"]
        from_json[(obj["territoryid"], obj["territoryname"], obj["regionid"])] += 1
        fields = next(csv.reader([r["as_csv"]]))
        from_csv[tuple(f if f != "" else None for f in fields)] += 1
    assert from_json == source
    assert from_csv == Counter((a, b, None if c is None else str(c)) for a, b, c in source.elements())


@pytest.mark.parametrize("folder", FOLDERS)
def test_region_territory_map_holds_every_id_once(spark, folder):
    root = data_dir(folder)
    rows = {r["regionid"]: r for r in territories.region_territory_map(spark, root).collect()}
    source = duckdb_rows(root, "SELECT regionid, territoryid, territoryname FROM territories WHERE regionid IS NOT NULL")
    names: dict = {}
    for region, tid, name in source:
        names.setdefault(region, {}).setdefault(tid, set()).add(name)
    assert set(rows) == set(names)
    for region, ids in names.items():
        assert set(rows[region]["names"]) == set(ids)
        assert all(rows[region]["names"][t] in options for t, options in ids.items())
        assert rows[region]["first_id"] == min(ids)
