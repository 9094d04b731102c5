"""Refresh runs and streams over tables stored as folders of part files."""

import datetime as dt
import threading

import pytest

from salescope import jobs
from salescope.plans import kpis, refresh


@pytest.fixture
def folder_tables(spark, sf0001, tmp_path):
    """The smallest order and purchase tables, each as a folder of several part files."""
    for name in ("order_header", "purchase_header"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", ["order_stream_upsert", "purchase_stream_upsert", "daily_revenue_stream", "watermarked_daily_revenue"])
def test_stream_reads_a_folder_like_a_file(spark, sf0001, folder_tables, job):
    of_file, of_folder = (getattr(jobs, job)(spark, path) for path in (sf0001, folder_tables))
    assert of_file.count() == of_folder.count() > 0
    if job != "watermarked_daily_revenue":  # which rows come late depends on the order of the files
        assert of_file.exceptAll(of_folder).count() == 0


def test_refresh_publishes_new_figures_and_resumes_a_stopped_run(spark, sf0001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    names = ("territory", "product_category", "product_subcategory", "product", "product_cost_history", "sales_reason", "order_header",
             "order_detail", "order_reason", "purchase_header", "purchase_detail", "sales_quota")
    for name in names:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    built = []

    def report(c):
        built.append("revenue_growth")
        return kpis.revenue_growth(c)

    def stops(c):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        refresh.refresh(spark, source, out, {"revenue_growth": report, "profit_growth": stops})
    refresh.refresh(spark, source, out, {"revenue_growth": report, "profit_growth": kpis.profit_growth})
    assert built == ["revenue_growth"]  # the second call took up the stopped run

    def revenue():
        path = refresh.published(spark, out).where("name = 'revenue_growth'").first()["path"]
        return spark.read.parquet(path).collect()
    old = revenue()
    half = spark.read.parquet(f"{sf0001}/order_header.parquet").where("order_id % 2 = 0")
    half.write.mode("overwrite").parquet(f"{source}/order_header.parquet")
    with pytest.raises(RuntimeError):
        refresh.refresh(spark, source, out, {"profit_growth": stops})
    assert revenue() == old  # a stop leaves the tables of before
    names = {r["name"] for r in refresh.refresh(spark, source, out, {"revenue_growth": report}).collect()}
    assert revenue() != old and names == {*refresh.CURATED, "revenue_growth", "profit_growth"}


def test_refresh_publishes_reports_at_the_same_time(spark, sf0001, tmp_path):
    met = threading.Barrier(2, timeout=60)

    def report(c):
        met.wait()  # until the other one is being built too
        return spark.range(1)
    published = refresh.refresh(spark, sf0001, str(tmp_path), {"one": report, "other": report})
    assert {"one", "other"} <= {r["name"] for r in published.collect()}
