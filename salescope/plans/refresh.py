"""Rebuild and publish every curated table and report, restartable after a stop.

Curated tables are written first and every report is then computed from the
published copies, so each report reads a cleaned, deduplicated table instead
of recomputing the cleaning (the written tables also cut the lineage). Each
run writes a table to a folder of its own and only afterwards records it in the
manifest, which names the newest complete folder of each table; so a stop
leaves the tables of before readable. A run that was stopped is taken up again
and skips what it has recorded; once a run has ended, the next one rebuilds all.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans import approx, audit, customers, drivers, kpis, products, purchasing, rfm, subcategory
from salescope.plans import curated as cur
from salescope.plans.curated import LINE_FLAWS, Curated, from_curated_tables
from salescope.session import work_dir
from salescope.sources.tables import load_tables
from salescope.streaming.upsert import source_tag

CURATED: dict[str, Callable[[Curated], DataFrame]] = {
    "order_current": lambda c: c.orders,
    "order_line_clean": lambda c: c.lines,
    "order_line_quarantine": lambda c: c.lines_judged.where("rule IS NOT NULL").select(LINE_FLAWS),
    "order_reason_clean": lambda c: c.reasons,
    "purchase_current": lambda c: c.purchases,
    "purchase_line_clean": lambda c: c.purchase_lines,
    "product_hierarchy": lambda c: c.products,
    "cost_history_clean": lambda c: c.cost_periods,
    "order_history_versions": lambda c: cur.order_history_versions(c.t.order_header, c.order_tasks),
    "order_header_quarantine": lambda c: cur.order_header_quarantine(c.orders, c.t.territory, c.t.is_small("territory")),
}

REPORTS: dict[str, Callable[[Curated], DataFrame]] = {
    "revenue_growth": kpis.revenue_growth,
    "expense_growth": kpis.expense_growth,
    "profit_growth": kpis.profit_growth,
    "territory_revenue_growth": kpis.territory_revenue_growth,
    "quantity_growth": kpis.quantity_growth,
    "weekday_weekend_quantity": kpis.weekday_weekend_quantity,
    "weekday_weekend_quantity_exact": kpis.weekday_weekend_quantity_exact,
    "cost_vs_budget": kpis.cost_vs_budget,
    "sales_reason_counts": kpis.sales_reason_counts,
    "monthly_revenue_growth": kpis.monthly_revenue_growth,
    "revenue_by_channel_growth": kpis.revenue_by_channel_growth,
    "salesperson_revenue_growth": kpis.salesperson_revenue_growth,
    "vendor_spend_growth": kpis.vendor_spend_growth,
    "order_status_funnel": kpis.order_status_funnel,
    "ship_method_freight": kpis.ship_method_freight,
    "special_offer_uplift": kpis.special_offer_uplift,
    "salesperson_quota_attainment": kpis.salesperson_quota_attainment,
    "subcategory_revenue_growth": subcategory.subcategory_revenue_growth,
    "focus_revenue_growth": subcategory.focus_revenue_growth,
    "other_revenue_growth": subcategory.other_revenue_growth,
    "subcategory_revenue_per_order": subcategory.subcategory_revenue_per_order,
    "category_line_revenue": subcategory.category_line_revenue,
    "discount_cost": subcategory.discount_cost,
    "revenue_change_drivers": drivers.revenue_change_drivers,
    "revenue_expense_by_category": drivers.revenue_expense_by_category,
    "rfm_segments": rfm.rfm_segments,
    "rfm_segment_growth": rfm.rfm_segment_growth,
    "rfm_segment_customer_growth": rfm.rfm_segment_customer_growth,
    "rfm_yearly_snapshot": rfm.rfm_yearly_snapshot,
    "rfm_segment_transitions": rfm.rfm_segment_transitions,
    "customer_revenue_deciles": rfm.customer_revenue_deciles,
    "distinct_customers_yearly": customers.distinct_customers_yearly,
    "new_vs_returning_customers": customers.new_vs_returning_customers,
    "average_order_value_growth": customers.average_order_value_growth,
    "weekday_revenue_profile": customers.weekday_revenue_profile,
    "territory_revenue_share": customers.territory_revenue_share,
    "product_revenue_top10": products.product_revenue_top10,
    "gross_margin_by_subcategory": products.gross_margin_by_subcategory,
    "purchase_price_variance": purchasing.purchase_price_variance,
    "purchase_rejection_rate": purchasing.purchase_rejection_rate,
    "order_subtotal_reconciliation": audit.order_subtotal_reconciliation,
    "order_lead_time": audit.order_lead_time,
    "order_value_quantiles_approx": approx.order_value_quantiles_approx,
}

# Tables published at the same time, so that cores don't idle while the last tasks of one end or the next is planned.
AT_ONCE = 4


def _recorded(spark: SparkSession, folder: str, schema: str) -> list:
    try:
        return spark.read.schema(schema).parquet(os.path.join(folder, "*")).collect()
    except AnalysisException:
        # Nothing has been recorded there yet.
        return []


def _record_run(spark: SparkSession, out_dir: str, run: str, state: str) -> None:
    (spark.createDataFrame([(run, state, time.time())], "run string, state string, at double")
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "_runs", f"{run}-{state}")))


def _open_run(spark: SparkSession, out_dir: str) -> str:
    """Id of the newest run that was started and not finished, or of a new one."""
    runs = _recorded(spark, os.path.join(out_dir, "_runs"), "run string, state string, at double")
    newest = max((r for r in runs if r["state"] == "started"), key=lambda r: r["at"], default=None)
    if newest and newest["run"] not in {r["run"] for r in runs if r["state"] == "finished"}:
        return newest["run"]
    run = uuid.uuid4().hex
    _record_run(spark, out_dir, run, "started")
    return run


MANIFEST = "name string, path string, rows long, run string, at double"


def _publish(spark: SparkSession, df: DataFrame, out_dir: str, name: str, run: str) -> None:
    path = os.path.join(out_dir, name, run)
    df.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path).count()
    (spark.createDataFrame([(name, path, rows, run, time.time())], MANIFEST)
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "_manifest", f"{name}-{run}")))


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """``name, path, rows`` of the newest complete version of each published table."""
    manifest = spark.read.schema(MANIFEST).parquet(os.path.join(out_dir, "_manifest", "*"))
    newest = manifest.groupBy("name").agg(F.max_by(F.struct("path", "rows"), "at").alias("newest"))
    return newest.select("name", "newest.*")


def refresh(spark: SparkSession, data_dir: str, out_dir: str,
            reports: dict[str, Callable[[Curated], DataFrame]] | None = None) -> DataFrame:
    """Publish curated tables and reports under ``out_dir``; returns the manifest (name, path, rows)."""
    reports = REPORTS if reports is None else reports
    tables = load_tables(spark, data_dir)
    run = _open_run(spark, out_dir)
    done = {r["name"] for r in _recorded(spark, os.path.join(out_dir, "_manifest"), MANIFEST)
            if r["run"] == run}

    def publish_all(builds: dict[str, Callable[[Curated], DataFrame]], c: Curated) -> None:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            published = [pool.submit(lambda name=name, build=build: _publish(spark, build(c), out_dir, name, run))
                         for name, build in builds.items() if name not in done]
        for one in published:
            one.result()

    publish_all(CURATED, Curated(tables))
    tables_of_run = {name: spark.read.parquet(os.path.join(out_dir, name, run)) for name in CURATED}
    c = from_curated_tables(tables, tables_of_run)
    publish_all(reports, c)
    _record_run(spark, out_dir, run, "finished")
    return published(spark, out_dir)


def kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh into the shared work folder (one folder per input); returns the manifest."""
    return refresh(spark, data_dir, work_dir(spark, "kpi", source_tag(data_dir)))
