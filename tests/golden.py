"""A small hand-made sales data set whose report results are worked out by hand.

The rows are made up for the tests. They cover: an order counted twice in one
subcategory, a code whose digit order changes its segment, ranks landing
exactly on the quarter boundaries, a product without a subcategory and a
subcategory without a category, an order without lines, a missing year, a
negative profit base, a growth of exactly 0.125%, the same territory name in
two countries, an unknown territory and an unknown sales reason.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from salescope.plans.curated import Curated
from salescope.sources.schemas import SCHEMAS
from salescope.sources.tables import Tables


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def _frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


ORDERS = [
    # order_id, customer_id, order_date, territory_id, subtotal, total_due
    (1, 1, "2011-01-03", 1, 90, 100), (2, 2, "2011-01-04", 2, 270, 300.5),
    (3, 3, "2011-01-08", 1, 360, 399.5), (4, 3, "2012-03-05", 1, 450, 501),
    (5, 5, "2012-03-05", 2, 270, 300), (6, 5, "2014-06-01", 9, 900, 1000.5),
    (7, 5, "2014-06-27", 1, 10755, 11950), (8, 4, "2014-06-30", 1, 45, 50),
]
LINES = [(1, 10, 1), (1, 11, 2), (2, 20, 4), (3, 10, 1), (3, 30, 4), (4, 10, 2), (5, 20, 3), (6, 40, 7), (7, 10, 5)]


def golden_curated(spark: SparkSession, extra_header_rows: list[dict] | None = None) -> Curated:
    header = [dict(order_id=o, revision_number=1, order_date=ts(d), due_date=dt.date.fromisoformat(d),
                   status=5, online_order=True, order_number=f"SO{o}", customer_id=cu, territory_id=te,
                   ship_method_id=1, subtotal=D(sub), tax_amt=D(0), freight=D(0), total_due=D(tot),
                   modified_at=ts(d))
              for o, cu, d, te, sub, tot in ORDERS] + list(extra_header_rows or [])
    detail = [dict(order_id=o, line_id=i, order_qty=q, product_id=p, special_offer_id=1, unit_price=D(1),
                   unit_price_discount=D(0), line_total=D(q), modified_at=ts("2011-01-01"))
              for i, (o, p, q) in enumerate(LINES, start=1)]
    frames = {
        "order_header": _frame(spark, "order_header", header),
        "order_detail": _frame(spark, "order_detail", detail),
        "territory": _frame(spark, "territory", [
            dict(territory_id=1, name="North", country_code="US", territory_group="America"),
            dict(territory_id=2, name="North", country_code="CA", territory_group="America")]),
        "product": _frame(spark, "product", [
            dict(product_id=p, name=f"P{p}", list_price=D(0), standard_cost=D(1), subcategory_id=s,
                 sell_start_date=ts("2010-01-01"), finished_goods=True)
            for p, s in [(10, 1), (11, 1), (20, 2), (30, 3), (40, None)]]),
        "product_subcategory": _frame(spark, "product_subcategory", [
            dict(subcategory_id=1, category_id=1, name="Road bikes"),
            dict(subcategory_id=2, category_id=2, name="Helmets"),
            dict(subcategory_id=3, category_id=9, name="Bike Racks")]),
        "product_category": _frame(spark, "product_category", [
            dict(category_id=1, name="Cycles"), dict(category_id=2, name="Gear")]),
        "purchase_header": _frame(spark, "purchase_header", [
            dict(purchase_id=i, revision_number=1, status=4, employee_id=1, vendor_id=1, ship_method_id=1,
                 order_date=ts(d), subtotal=D(t), tax_amt=D(0), freight=D(0), total_due=D(t), modified_at=ts(d))
            for i, (d, t) in enumerate([("2011-02-01", 1000), ("2012-02-01", 400.5), ("2013-02-01", 500)], 1)]),
        "purchase_detail": _frame(spark, "purchase_detail", [
            dict(purchase_id=1, line_id=i, due_date=dt.date(2011, 2, 1), order_qty=1, product_id=p,
                 unit_price=D(t), line_total=D(t), received_qty=D(1), rejected_qty=D(0), stocked_qty=D(1))
            for i, (p, t) in enumerate([(10, 600), (10, 400), (99, 500)], 1)]),
        "product_cost_history": _frame(spark, "product_cost_history", [
            dict(product_id=p, start_date=ts(s), standard_cost=D(c), modified_at=ts(s))
            for p, s, c in [(10, "2011-01-01", 100), (10, "2012-01-01", 120), (20, "2011-01-01", 20)]]),
        "sales_reason": _frame(spark, "sales_reason", [
            dict(reason_id=1, name="Price", reason_type="Other"),
            dict(reason_id=2, name="Promo", reason_type="Marketing"),
            dict(reason_id=3, name="Review", reason_type="Other")]),
        "order_reason": _frame(spark, "order_reason", [
            dict(order_id=o, reason_id=r, modified_at=ts("2011-01-01")) for o, r in [(1, 1), (1, 2), (2, 1), (3, 9)]]),
    }
    return Curated(Tables(spark, None, **frames))
