"""Status funnel, ship-method freight and special-offer reports on hand-made rows.

The rows include a revised order, an unknown status code and an order without lines.
"""

import datetime as dt
from decimal import Decimal

import pytest

from salescope.plans import kpis
from tests.golden import D, golden_curated, ts

# Made up for the test: order 1 is revised to cancelled and charged freight; order 9
# carries an unknown status code, another ship method and a zero subtotal.
EXTRA = [
    dict(order_id=1, revision_number=2, order_date=ts("2011-01-03"), due_date=dt.date(2011, 1, 3), status=6,
         online_order=True, order_number="SO1", customer_id=1, territory_id=1, ship_method_id=1, subtotal=D(90),
         tax_amt=D(0), freight=D(5), total_due=D(100), modified_at=ts("2011-02-01")),
    dict(order_id=9, revision_number=1, order_date=ts("2012-05-01"), due_date=dt.date(2012, 5, 1), status=9,
         online_order=False, order_number="SO9", customer_id=6, territory_id=1, ship_method_id=2, subtotal=D(0),
         tax_amt=D(0), freight=D(3), total_due=D(3), modified_at=ts("2012-05-01")),
]


@pytest.fixture(scope="module")
def c(spark):
    return golden_curated(spark, EXTRA)


def test_status_funnel_counts_current_versions_and_shares(c):
    got = {(r.year, r.status): (r.status_name, r.orders, r.revenue, round(r.order_share, 6))
           for r in kpis.order_status_funnel(c).collect()}
    assert got == {
        (2011, 5): ("shipped", 2, Decimal("700.0000"), round(2 / 3, 6)),
        (2011, 6): ("cancelled", 1, Decimal("100.0000"), round(1 / 3, 6)),
        (2012, 5): ("shipped", 2, Decimal("801.0000"), round(2 / 3, 6)),
        (2012, 9): (None, 1, Decimal("3.0000"), round(1 / 3, 6)),
        (2014, 5): ("shipped", 3, Decimal("13000.5000"), 1.0),
    }


def test_freight_share_and_growth_per_method(c):
    got = {(r.year, r.ship_method_id): (r.orders, r.freight, r.subtotal, r.freight_share, r.prev_freight,
                                        r.growth_pct)
           for r in kpis.ship_method_freight(c).collect()}
    assert got[(2011, 1)] == (3, Decimal("5.0000"), Decimal("720.0000"), pytest.approx(5 / 720), None, None)
    assert got[(2012, 1)] == (2, Decimal("0.0000"), Decimal("720.0000"), 0.0, Decimal("5.0000"), Decimal("-100.00"))
    # Growth from a zero base is undefined.
    assert got[(2014, 1)] == (3, Decimal("0.0000"), Decimal("11700.0000"), 0.0, Decimal("0.0000"), None)
    # A zero subtotal gives no share.
    assert got[(2012, 2)] == (1, Decimal("3.0000"), Decimal("0.0000"), None, None, None)
    assert len(got) == 4


def test_special_offer_uplift_counts_lines_of_current_orders(c):
    got = sorted((r.year, r.special_offer_id, r.orders, r.lines, r.quantity, r.avg_discount, r.revenue,
                  r.prev_revenue, r.growth_pct) for r in kpis.special_offer_uplift(c).collect())
    # Order 1's revision adds no line; order 9 has none.
    assert got == [
        (2011, 1, 3, 5, 12, 0.0, Decimal("12.0000"), None, None),
        (2012, 1, 2, 2, 5, 0.0, Decimal("5.0000"), Decimal("12.0000"), Decimal("-58.33")),
        (2014, 1, 2, 2, 12, 0.0, Decimal("12.0000"), Decimal("5.0000"), Decimal("140.00")),
    ]
