"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

from rowsmith.__main__ import jobs, main
from rowsmith.plans import products
from rowsmith.session import fresh_path
from tests.conftest import data_dir


def test_list_names_the_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "category_sales" in names and "request_counts_per_window_stream" in names
    assert set(names) == set(jobs())


def test_job_result_is_written(spark):
    out = fresh_path(spark, "cli-test")
    main(["product_inventory_by_category", data_dir("sf0.01"), "--out", out])
    expected = products.product_inventory_by_category(spark, data_dir("sf0.01"))
    written = spark.read.parquet(out)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
