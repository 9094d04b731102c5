"""Reports on the hand-made data set against results worked out by hand."""

from decimal import Decimal

import pytest

from salescope.plans import kpis
from tests.golden import golden_curated


@pytest.fixture(scope="module")
def c(spark):
    return golden_curated(spark)


def rows(df, *cols):
    out = []
    for r in df.collect():
        vals = []
        for col in cols or df.columns:
            v = r[col]
            vals.append(float(v) if isinstance(v, Decimal) else v)
        out.append(tuple(vals))
    return out


def test_revenue_growth(c):
    got = sorted(rows(kpis.revenue_growth(c), "year", "revenue", "prev_revenue", "growth_label"))
    assert got == [(2011, 800.0, None, None), (2012, 801.0, 800.0, "0.13%"), (2014, 13000.5, 801.0, "1,523.03%")]


def test_expense_growth(c):
    got = sorted(rows(kpis.expense_growth(c), "year", "expense", "prev_expense", "growth_label"))
    assert got == [(2011, 1000.0, None, None), (2012, 400.5, 1000.0, "-59.95%"), (2013, 500.0, 400.5, "24.84%")]


def test_profit_growth_rounds_each_side_and_keeps_sign_of_base(c):
    got = rows(kpis.profit_growth(c), "year", "profit", "prev_profit", "growth_label")
    assert got == [(2011, -200.0, None, None), (2012, 400.0, -200.0, "-300.00%"),
                   (2013, -500.0, 400.0, "-225.00%"), (2014, 13001.0, -500.0, "-2700.20%")]


def test_territory_growth_merges_names_and_orders_nulls_first(c):
    got = rows(kpis.territory_revenue_growth(c))
    assert got == [
        (2014, None, None, None, 1000.5, None, None, None),
        (2011, "North", "CA", "America", 300.5, None, None, None),
        (2012, "North", "CA", "America", 300.0, 300.5, -0.17, "0.00%"),
        (2011, "North", "US", "America", 499.5, None, None, None),
        (2012, "North", "US", "America", 501.0, 499.5, 0.30, "0.00%"),
        (2014, "North", "US", "America", 12000.0, 501.0, 2295.21, "2295.00%"),
    ]


def test_quantity_growth(c):
    got = rows(kpis.quantity_growth(c), "year", "quantity", "prev_quantity", "growth_label")
    assert got == [(2011, 12, None, None), (2012, 5, 12, "-58.33%"), (2014, 12, 5, "140.00%")]


def test_weekday_weekend_quantity(c):
    assert rows(kpis.weekday_weekend_quantity(c)) == [(2011, 3, 5), (2012, 5, None), (2014, 5, 7)]
    assert rows(kpis.weekday_weekend_quantity_exact(c)) == [(2011, 3.5, 5.0), (2012, 5.0, None), (2014, 5.0, 7.0)]


def test_cost_vs_budget(c):
    assert rows(kpis.cost_vs_budget(c)) == [(1500.0, 240.0, 525.0, "525.00%")]


def test_sales_reason_counts_rarest_first(c):
    assert rows(kpis.sales_reason_counts(c)) == [(None, None, 0), ("Promo", "Marketing", 1), ("Price", "Other", 2)]


def test_cost_vs_budget_empty_inputs_give_one_null_row(spark):
    c = golden_curated(spark)
    empty = c.t.with_frames(purchase_detail=c.t.purchase_detail.limit(0),
                            product_cost_history=c.t.product_cost_history.limit(0))
    from salescope.plans.curated import Curated
    assert rows(kpis.cost_vs_budget(Curated(empty))) == [(None, None, None, None)]


def test_later_revision_replaces_order(spark):
    import datetime as dt
    from tests.golden import D, ts
    revised = dict(order_id=1, revision_number=2, order_date=ts("2012-01-10"), due_date=dt.date(2012, 1, 10),
                   status=5, online_order=True, order_number="SO1", customer_id=1, territory_id=1, ship_method_id=1,
                   subtotal=D(90), tax_amt=D(0), freight=D(0), total_due=D(200), modified_at=ts("2012-02-01"))
    c = golden_curated(spark, [revised, revised])
    got = sorted(rows(kpis.revenue_growth(c), "year", "revenue"))
    assert got == [(2011, 700.0), (2012, 1001.0), (2014, 13000.5)]
    versions = {r["order_id"]: r["versions"] for r in c.orders.collect()}
    assert versions[1] == 2 and versions[2] == 1
