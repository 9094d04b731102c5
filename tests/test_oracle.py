"""Every report against an independent plain-SQL statement of it, run by DuckDB at sf0.01."""

import pytest

from salescope import jobs
from salescope.plans import (
    curated_sql,
    drivers_sql,
    fulfilment_sql,
    kpis_sql,
    reports_sql,
    rfm_sql,
    scorecard_sql,
    star_sql,
    subcategory_sql,
    tree_sql,
)
from tests.compare import assert_same_rows, duck_connection

CASES = {
    "order_current": curated_sql.ORDER_CURRENT_SQL,
    "order_line_clean": curated_sql.ORDER_LINE_CLEAN_SQL,
    "order_line_quarantine": curated_sql.ORDER_LINE_QUARANTINE_SQL,
    "order_reason_clean": curated_sql.ORDER_REASON_CLEAN_SQL,
    "purchase_current": curated_sql.PURCHASE_CURRENT_SQL,
    "purchase_line_clean": curated_sql.PURCHASE_LINE_CLEAN_SQL,
    "product_hierarchy": curated_sql.PRODUCT_HIERARCHY_SQL,
    "cost_history_clean": curated_sql.COST_HISTORY_CLEAN_SQL,
    "cost_history_overlaps": curated_sql.COST_HISTORY_OVERLAPS_SQL,
    "order_header_quarantine": curated_sql.ORDER_HEADER_QUARANTINE_SQL,
    "order_history_versions": curated_sql.ORDER_HISTORY_VERSIONS_SQL,
    "revenue_growth": kpis_sql.REVENUE_GROWTH_SQL,
    "expense_growth": kpis_sql.EXPENSE_GROWTH_SQL,
    "profit_growth": kpis_sql.PROFIT_GROWTH_SQL,
    "territory_revenue_growth": kpis_sql.TERRITORY_REVENUE_GROWTH_SQL,
    "quantity_growth": kpis_sql.QUANTITY_GROWTH_SQL,
    "weekday_weekend_quantity": kpis_sql.WEEKDAY_WEEKEND_QUANTITY_SQL,
    "weekday_weekend_quantity_exact": kpis_sql.WEEKDAY_WEEKEND_QUANTITY_EXACT_SQL,
    "cost_vs_budget": kpis_sql.COST_VS_BUDGET_SQL,
    "sales_reason_counts": kpis_sql.SALES_REASON_COUNTS_SQL,
    "monthly_revenue_growth": kpis_sql.MONTHLY_REVENUE_GROWTH_SQL,
    "revenue_by_channel_growth": kpis_sql.REVENUE_BY_CHANNEL_GROWTH_SQL,
    "salesperson_revenue_growth": kpis_sql.SALESPERSON_REVENUE_GROWTH_SQL,
    "salesperson_quota_attainment": kpis_sql.SALESPERSON_QUOTA_ATTAINMENT_SQL,
    "order_status_funnel": kpis_sql.ORDER_STATUS_FUNNEL_SQL,
    "ship_method_freight": kpis_sql.SHIP_METHOD_FREIGHT_SQL,
    "special_offer_uplift": kpis_sql.SPECIAL_OFFER_UPLIFT_SQL,
    "vendor_spend_growth": kpis_sql.VENDOR_SPEND_GROWTH_SQL,
    "subcategory_revenue_growth": subcategory_sql.SUBCATEGORY_REVENUE_GROWTH_SQL,
    "focus_revenue_growth": subcategory_sql.FOCUS_REVENUE_GROWTH_SQL,
    "other_revenue_growth": subcategory_sql.OTHER_REVENUE_GROWTH_SQL,
    "subcategory_revenue_per_order": subcategory_sql.SUBCATEGORY_REVENUE_PER_ORDER_SQL,
    "category_line_revenue": subcategory_sql.CATEGORY_LINE_REVENUE_SQL,
    "discount_cost": subcategory_sql.DISCOUNT_COST_SQL,
    "revenue_change_drivers": drivers_sql.REVENUE_CHANGE_DRIVERS_SQL,
    "revenue_expense_by_category": drivers_sql.REVENUE_EXPENSE_BY_CATEGORY_SQL,
    "rfm_segments": rfm_sql.RFM_SEGMENTS_SQL,
    "rfm_segments_rfm_order": rfm_sql.RFM_SEGMENTS_RFM_ORDER_SQL,
    "rfm_segment_growth": rfm_sql.RFM_SEGMENT_GROWTH_SQL,
    "rfm_segment_customer_growth": rfm_sql.RFM_SEGMENT_CUSTOMER_GROWTH_SQL,
    "rfm_yearly_snapshot": rfm_sql.RFM_YEARLY_SNAPSHOT_SQL,
    "rfm_segment_transitions": rfm_sql.RFM_SEGMENT_TRANSITIONS_SQL,
    "customer_revenue_deciles": rfm_sql.CUSTOMER_REVENUE_DECILES_SQL,
    "distinct_customers_yearly": reports_sql.DISTINCT_CUSTOMERS_YEARLY_SQL,
    "customer_summary": reports_sql.CUSTOMER_SUMMARY_SQL,
    "new_vs_returning_customers": reports_sql.NEW_VS_RETURNING_CUSTOMERS_SQL,
    "cohort_retention": reports_sql.COHORT_RETENTION_SQL,
    "customer_order_interval": reports_sql.CUSTOMER_ORDER_INTERVAL_SQL,
    "territory_revenue_share": reports_sql.TERRITORY_REVENUE_SHARE_SQL,
    "average_order_value_growth": reports_sql.AVERAGE_ORDER_VALUE_GROWTH_SQL,
    "weekday_revenue_profile": reports_sql.WEEKDAY_REVENUE_PROFILE_SQL,
    "daily_revenue_rolling_28d": reports_sql.DAILY_REVENUE_ROLLING_28D_SQL,
    "daily_revenue_anomalies": reports_sql.DAILY_REVENUE_ANOMALIES_SQL,
    "product_revenue_top10": reports_sql.PRODUCT_REVENUE_TOP10_SQL,
    "product_revenue_pareto": reports_sql.PRODUCT_REVENUE_PARETO_SQL,
    "gross_margin_by_subcategory": reports_sql.GROSS_MARGIN_BY_SUBCATEGORY_SQL,
    "product_sales_lifecycle": reports_sql.PRODUCT_SALES_LIFECYCLE_SQL,
    "purchase_price_variance": reports_sql.PURCHASE_PRICE_VARIANCE_SQL,
    "purchase_rejection_rate": reports_sql.PURCHASE_REJECTION_RATE_SQL,
    "order_subtotal_reconciliation": reports_sql.ORDER_SUBTOTAL_RECONCILIATION_SQL,
    "order_version_audit": reports_sql.ORDER_VERSION_AUDIT_SQL,
    "late_arrival_restatement": reports_sql.LATE_ARRIVAL_RESTATEMENT_SQL,
    "order_lead_time": reports_sql.ORDER_LEAD_TIME_SQL,
    "reason_revenue": reports_sql.REASON_REVENUE_SQL,
    "reason_pair_counts": reports_sql.REASON_PAIR_COUNTS_SQL,
    "basket_pair_affinity": reports_sql.BASKET_PAIR_AFFINITY_SQL,
    "category_tree_revenue": tree_sql.CATEGORY_TREE_REVENUE_SQL,
    "sales_star_schema": star_sql.SALES_FACTS_SQL,
    "product_recommendations": star_sql.PRODUCT_RECOMMENDATIONS_SQL,
    "open_order_backlog": fulfilment_sql.OPEN_ORDER_BACKLOG_SQL,
    "fifo_cost_of_sales": fulfilment_sql.FIFO_COST_OF_SALES_SQL,
    "comparable_days_scorecard": scorecard_sql.COMPARABLE_DAYS_SCORECARD_SQL,
    "segment_product_preferences": rfm_sql.SEGMENT_PRODUCT_PREFERENCES_SQL,
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    rel = duck.sql(CASES[name])
    assert df.columns == rel.columns, f"{df.columns} != {rel.columns}"
    assert_same_rows(df.collect(), rel.fetchall(), df.columns)
