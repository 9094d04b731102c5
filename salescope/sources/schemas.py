"""Declared schemas of the raw sales, product and purchasing extracts.

Every table is read with its schema stated up front rather than inferred, so a
file that drifts (a renamed column, a widened type) fails at read time instead
of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
QTY_8_2 = T.DecimalType(8, 2)
QTY_9_2 = T.DecimalType(9, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TERRITORY = _schema(
    ("territory_id", T.LongType()),
    ("name", T.StringType()),
    ("country_code", T.StringType()),
    ("territory_group", T.StringType()),
    ("modified_at", T.TimestampNTZType()),
)

PRODUCT_CATEGORY = _schema(
    ("category_id", T.LongType()),
    ("name", T.StringType()),
    ("modified_at", T.TimestampNTZType()),
)

PRODUCT_SUBCATEGORY = _schema(
    ("subcategory_id", T.LongType()),
    ("category_id", T.LongType()),
    ("name", T.StringType()),
    ("modified_at", T.TimestampNTZType()),
)

PRODUCT = _schema(
    ("product_id", T.LongType()),
    ("product_number", T.StringType()),
    ("name", T.StringType()),
    ("color", T.StringType()),
    ("list_price", MONEY),
    ("standard_cost", MONEY),
    ("subcategory_id", T.LongType()),
    ("sell_start_date", T.TimestampNTZType()),
    ("sell_end_date", T.TimestampNTZType()),
    ("finished_goods", T.BooleanType()),
    ("modified_at", T.TimestampNTZType()),
)

PRODUCT_COST_HISTORY = _schema(
    ("product_id", T.LongType()),
    ("start_date", T.TimestampNTZType()),
    ("end_date", T.TimestampNTZType()),
    ("standard_cost", MONEY),
    ("modified_at", T.TimestampNTZType()),
)

SALES_REASON = _schema(
    ("reason_id", T.LongType()),
    ("name", T.StringType()),
    ("reason_type", T.StringType()),
    ("modified_at", T.TimestampNTZType()),
)

ORDER_HEADER = _schema(
    ("order_id", T.LongType()),
    ("revision_number", T.IntegerType()),
    ("order_date", T.TimestampNTZType()),
    ("due_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("status", T.IntegerType()),
    ("online_order", T.BooleanType()),
    ("order_number", T.StringType()),
    ("purchase_order_number", T.StringType()),
    ("account_number", T.StringType()),
    ("customer_id", T.LongType()),
    ("sales_person_id", T.LongType()),
    ("territory_id", T.LongType()),
    ("ship_method_id", T.IntegerType()),
    ("subtotal", MONEY),
    ("tax_amt", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("comment", T.StringType()),
    ("modified_at", T.TimestampNTZType()),
)

ORDER_DETAIL = _schema(
    ("order_id", T.LongType()),
    ("line_id", T.LongType()),
    ("carrier_tracking_number", T.StringType()),
    ("order_qty", T.IntegerType()),
    ("product_id", T.LongType()),
    ("special_offer_id", T.IntegerType()),
    ("unit_price", MONEY),
    ("unit_price_discount", MONEY),
    ("line_total", MONEY),
    ("modified_at", T.TimestampNTZType()),
)

ORDER_REASON = _schema(
    ("order_id", T.LongType()),
    ("reason_id", T.LongType()),
    ("modified_at", T.TimestampNTZType()),
)

PURCHASE_HEADER = _schema(
    ("purchase_id", T.LongType()),
    ("revision_number", T.IntegerType()),
    ("status", T.IntegerType()),
    ("employee_id", T.LongType()),
    ("vendor_id", T.LongType()),
    ("ship_method_id", T.IntegerType()),
    ("order_date", T.TimestampNTZType()),
    ("ship_date", T.DateType()),
    ("subtotal", MONEY),
    ("tax_amt", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("modified_at", T.TimestampNTZType()),
)

PURCHASE_DETAIL = _schema(
    ("purchase_id", T.LongType()),
    ("line_id", T.LongType()),
    ("due_date", T.DateType()),
    ("order_qty", T.IntegerType()),
    ("product_id", T.LongType()),
    ("unit_price", MONEY),
    ("line_total", MONEY),
    ("received_qty", QTY_8_2),
    ("rejected_qty", QTY_8_2),
    ("stocked_qty", QTY_9_2),
    ("modified_at", T.TimestampNTZType()),
)

SALES_QUOTA = _schema(
    ("sales_person_id", T.LongType()),
    ("year", T.IntegerType()),
    ("quota", MONEY),
    ("modified_at", T.TimestampNTZType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "territory": TERRITORY,
    "product_category": PRODUCT_CATEGORY,
    "product_subcategory": PRODUCT_SUBCATEGORY,
    "product": PRODUCT,
    "product_cost_history": PRODUCT_COST_HISTORY,
    "sales_reason": SALES_REASON,
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "order_reason": ORDER_REASON,
    "purchase_header": PURCHASE_HEADER,
    "purchase_detail": PURCHASE_DETAIL,
    "sales_quota": SALES_QUOTA,
}
