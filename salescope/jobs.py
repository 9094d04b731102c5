"""One function per published table or report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding one ``<table>.parquet`` per raw table. Each
function builds the tables it needs from the raw extracts and returns the
result DataFrame without running it; the caller decides to collect, show or
publish it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.plans import curated as cur
from salescope.plans import (
    approx,
    audit,
    customers,
    drivers,
    fulfilment,
    kpis,
    models,
    products,
    purchasing,
    reach,
    recommendations,
    refresh,
    rfm,
    scorecard,
    shared,
    star,
    store,
    subcategory,
    tree,
)
from salescope.streaming import daily, segments, upsert
from salescope.plans.curated import Curated
from salescope.sources.tables import load_tables


SHARE_TABLES = "salescope.shareTables"


def curated(spark: SparkSession, data_dir: str) -> Curated:
    """The curated tables of a folder; stored for later reports where the session sets ``salescope.shareTables``."""
    if spark.conf.get(SHARE_TABLES, "false") == "true":
        return shared.shared_curated(spark, data_dir)
    return Curated(load_tables(spark, data_dir))


# Curated tables

def order_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir).orders


def order_line_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir).lines


def order_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated(spark, data_dir)
    return c.lines_judged.where("rule IS NOT NULL").select("line_id", "order_id", "product_id", "order_qty", "rule")


def order_reason_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir).reasons


def purchase_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir).purchases


def purchase_line_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir).purchase_lines


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir).products


def cost_history_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated(spark, data_dir).cost_periods


def cost_history_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.cost_history_overlaps(load_tables(spark, data_dir).product_cost_history)


def order_header_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated(spark, data_dir)
    return cur.order_header_quarantine(c.orders, c.t.territory, c.t.is_small("territory"))


def order_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Curated(load_tables(spark, data_dir))
    return cur.order_history_versions(c.t.order_header, c.order_tasks)


# Yearly KPI reports

def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.revenue_growth(curated(spark, data_dir))


def expense_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.expense_growth(curated(spark, data_dir))


def profit_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.profit_growth(curated(spark, data_dir))


def territory_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.territory_revenue_growth(curated(spark, data_dir))


def quantity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.quantity_growth(curated(spark, data_dir))


def weekday_weekend_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.weekday_weekend_quantity(curated(spark, data_dir))


def weekday_weekend_quantity_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.weekday_weekend_quantity_exact(curated(spark, data_dir))


def cost_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.cost_vs_budget(curated(spark, data_dir))


def sales_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.sales_reason_counts(curated(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_revenue_growth(curated(spark, data_dir))


def revenue_by_channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.revenue_by_channel_growth(curated(spark, data_dir))


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.order_status_funnel(curated(spark, data_dir))


def ship_method_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.ship_method_freight(curated(spark, data_dir))


def special_offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.special_offer_uplift(curated(spark, data_dir))


def salesperson_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.salesperson_revenue_growth(curated(spark, data_dir))


def salesperson_quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.salesperson_quota_attainment(curated(spark, data_dir))


def vendor_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.vendor_spend_growth(curated(spark, data_dir))


# Product hierarchy reports

def subcategory_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return subcategory.subcategory_revenue_growth(curated(spark, data_dir))


def focus_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return subcategory.focus_revenue_growth(curated(spark, data_dir))


def other_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return subcategory.other_revenue_growth(curated(spark, data_dir))


def subcategory_revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return subcategory.subcategory_revenue_per_order(curated(spark, data_dir))


def category_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return subcategory.category_line_revenue(curated(spark, data_dir))


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return subcategory.discount_cost(curated(spark, data_dir))


# Customer segmentation

def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(curated(spark, data_dir))


def rfm_segments_rfm_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments_rfm_order(curated(spark, data_dir))


def rfm_segment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_growth(curated(spark, data_dir))


def rfm_segment_customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_customer_growth(curated(spark, data_dir))


def rfm_yearly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_yearly_snapshot(curated(spark, data_dir))


def rfm_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_transitions(curated(spark, data_dir))


def customer_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_revenue_deciles(curated(spark, data_dir))


def rfm_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores_approx(curated(spark, data_dir))


# Customer and calendar reports

def distinct_customers_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.distinct_customers_yearly(curated(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_summary(curated(spark, data_dir))


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning_customers(curated(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(curated(spark, data_dir))


def customer_order_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_order_interval(curated(spark, data_dir))


def territory_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.territory_revenue_share(curated(spark, data_dir))


def average_order_value_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.average_order_value_growth(curated(spark, data_dir))


def weekday_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.weekday_revenue_profile(curated(spark, data_dir))


def daily_revenue_rolling_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.daily_revenue_rolling_28d(curated(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.daily_revenue_anomalies(curated(spark, data_dir))


# Product reports

def product_revenue_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_revenue_top10(curated(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_revenue_pareto(curated(spark, data_dir))


def gross_margin_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.gross_margin_by_subcategory(curated(spark, data_dir))


def product_sales_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_sales_lifecycle(curated(spark, data_dir))


# Purchasing reports

def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchasing.purchase_price_variance(curated(spark, data_dir))


def purchase_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchasing.purchase_rejection_rate(curated(spark, data_dir))


# Feed audit and history

def order_subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.order_subtotal_reconciliation(curated(spark, data_dir))


def order_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.order_version_audit(curated(spark, data_dir))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_arrival_restatement(curated(spark, data_dir))


def order_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.order_lead_time(curated(spark, data_dir))


def reason_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reason_revenue(curated(spark, data_dir))


def reason_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reason_pair_counts(curated(spark, data_dir))


# Sketches and frequent patterns

def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.order_value_quantiles_approx(curated(spark, data_dir))


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_customers_approx(curated(spark, data_dir))


def heavy_hitter_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_products_approx(curated(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.frequent_itemsets(curated(spark, data_dir))


def basket_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.basket_pair_affinity(curated(spark, data_dir))


# Models

def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_kmeans_segments(curated(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_prediction(curated(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.revenue_forecast(curated(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_lifetime_value(curated(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.revenue_change_drivers(curated(spark, data_dir))


def revenue_expense_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.revenue_expense_by_category(curated(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfilment.open_order_backlog(curated(spark, data_dir))


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfilment.fifo_cost_of_sales(curated(spark, data_dir))


def comparable_days_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.comparable_days_scorecard(curated(spark, data_dir))


def segment_product_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_product_preferences(curated(spark, data_dir))


# Streams and the publishing run (these start work when called)

def order_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert.order_stream_upsert(spark, data_dir)


def purchase_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert.purchase_stream_upsert(spark, data_dir)


def daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_revenue_stream(spark, data_dir)


def watermarked_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.watermarked_daily_revenue(spark, data_dir)


def kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.kpi_refresh(spark, data_dir)


def curated_store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.curated_store_update(spark, data_dir)


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.sales_star_schema(curated(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.product_recommendations(curated(spark, data_dir))


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree.category_tree_revenue(curated(spark, data_dir))


def customer_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.customer_reach_rollup(curated(spark, data_dir))


def rfm_segments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rfm_segments_stream(spark, data_dir)
