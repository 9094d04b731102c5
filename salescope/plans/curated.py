"""Curated tables: the cleaned, deduplicated inputs every report reads.

The raw extracts repeat rows, deliver several versions of an order, and hold
lines that point nowhere. Each function here turns raw DataFrames into one
well-keyed table; ``Curated`` memoises them so one job builds each once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.lookup import bounded, look_up
from salescope.operators.versions import clustered, distinct_by, latest_version, without_copies
from salescope.sources.tables import Tables


def order_current(order_header: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per order: the version with the highest revision_number, plus ``versions``.

    Invalid orders pass through unchanged. The result depends only on the set
    of rows, not their order or split, so loading in several runs and
    rerunning on loaded input give the same table.
    """
    return latest_version(order_header, "order_id", "revision_number", "versions", tasks)


def purchase_current(purchase_header: DataFrame) -> DataFrame:
    """One row per purchase order; repeated rows count once."""
    return distinct_by(purchase_header, ["purchase_id"])


def _flag_known(df: DataFrame, ids: DataFrame, key: str, flag: str, tasks: int | None) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` occurs in ``ids[key]``."""
    known = ids.select(key).where(F.col(key).isNotNull())
    known = (clustered(known, key, tasks) if tasks else known).distinct().withColumn(flag, F.lit(True))
    return df.join(known, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _flag_listed(df: DataFrame, catalogue: DataFrame, key: str, flag: str, small: bool | None, tasks: int | None) -> DataFrame:
    """Like ``_flag_known``, for the ids of a catalogue, which is broadcast if it is small."""
    known = catalogue.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return look_up(df, known, key, small=small, tasks=tasks).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


LINE_FLAWS = ["line_id", "order_id", "product_id", "order_qty", "rule"]
LINE_RULE_ORDER = ("orphan_order", "unknown_product", "bad_quantity")


def order_lines_judged(order_detail: DataFrame, order_header: DataFrame, product: DataFrame,
                       small_product: bool | None = None, tasks: int | None = None) -> DataFrame:
    """Distinct order lines with ``rule``: the first rule broken, or null when valid.

    Products are looked up first. Copies of a line share its order id, so lines
    are then clustered by order id, deduplicated within that clustering, and
    checked against the known order ids in the same partitions: one shuffle of
    the line table, or two where the catalogue is large.
    """
    lines = _flag_listed(order_detail, product, "product_id", "_known_product", small_product, tasks)
    lines = without_copies(clustered(lines, "order_id", tasks), ["order_id", "line_id"])
    lines = _flag_known(lines, order_header, "order_id", "_known_order", tasks)
    rule = (F.when(~F.col("_known_order"), F.lit("orphan_order"))
             .when(~F.col("_known_product"), F.lit("unknown_product"))
             .when(~(F.col("order_qty") > 0), F.lit("bad_quantity")))
    return lines.withColumn("rule", rule).drop("_known_order", "_known_product")


def order_line_clean(order_detail: DataFrame, order_header: DataFrame, product: DataFrame) -> DataFrame:
    """Distinct lines with a known order, a known product and a positive quantity."""
    judged = order_lines_judged(order_detail, order_header, product)
    return judged.where(F.col("rule").isNull()).select(*order_detail.columns)


def order_line_quarantine(order_detail: DataFrame, order_header: DataFrame, product: DataFrame) -> DataFrame:
    """Distinct lines the cleaning rejects, each with the first rule it breaks."""
    judged = order_lines_judged(order_detail, order_header, product)
    return judged.where(F.col("rule").isNotNull()).select("line_id", "order_id", "product_id", "order_qty", "rule")


def order_reason_clean(order_reason: DataFrame, order_header: DataFrame, sales_reason: DataFrame,
                       small_reason: bool | None = None, tasks: int | None = None) -> DataFrame:
    """Distinct order-reason links, flagged when the order or the reason is unknown."""
    links = _flag_listed(order_reason, sales_reason, "reason_id", "known_reason", small_reason, tasks)
    links = clustered(links, "order_id", tasks).dropDuplicates(["order_id", "reason_id"])
    links = _flag_known(links, order_header, "order_id", "known_order", tasks)
    return links.select("order_id", "reason_id", "modified_at", "known_order", "known_reason")


def purchase_line_judged(purchase_detail: DataFrame, purchase_header: DataFrame, product: DataFrame,
                         small_product: bool | None = None, tasks: int | None = None) -> DataFrame:
    """Distinct purchase lines with ``rule``: null when valid, else the first rule broken."""
    lines = _flag_listed(purchase_detail, product, "product_id", "_known_product", small_product, tasks)
    lines = without_copies(clustered(lines, "purchase_id", tasks), ["purchase_id", "line_id"])
    lines = _flag_known(lines, purchase_header, "purchase_id", "_known_purchase", tasks)
    rule = (F.when(~F.col("_known_purchase"), F.lit("orphan_purchase"))
             .when(~F.col("_known_product"), F.lit("unknown_product"))
             .when(~(F.col("order_qty") > 0), F.lit("bad_quantity"))
             .when(F.col("received_qty").isNull(), F.lit("missing_receipt")))
    return lines.withColumn("rule", rule).select(*purchase_detail.columns, "rule")


def product_hierarchy(product: DataFrame, product_subcategory: DataFrame, product_category: DataFrame,
                      small: bool | None = None) -> DataFrame:
    """One row per product with its subcategory and category names, exactly as stored."""
    sub = product_subcategory.select("subcategory_id", F.col("name").alias("subcategory"),
                                     "category_id")
    cat = product_category.select("category_id", F.col("name").alias("category"))
    sub = sub.join(bounded(cat, small), "category_id", "left")
    out = product.select("product_id", F.col("name").alias("product_name"), "subcategory_id",
                         "finished_goods").join(bounded(sub, small), "subcategory_id", "left")
    return out.select("product_id", "product_name", "subcategory_id", "subcategory", "category_id",
                      "category", "finished_goods")


def cost_history_clean(product_cost_history: DataFrame) -> DataFrame:
    """Non-overlapping cost periods: each start is valid until the product's next start.

    A later start supersedes an earlier period even when that period's end
    date runs past it; the latest start is open (null ``valid_until``).
    """
    rows = distinct_by(product_cost_history, ["product_id", "start_date"])
    w = Window.partitionBy("product_id").orderBy("start_date")
    return rows.select("product_id", "start_date", F.lead("start_date").over(w).alias("valid_until"),
                       "standard_cost")


def cost_history_overlaps(product_cost_history: DataFrame) -> DataFrame:
    """Cost periods whose end is open or not before the next start of the same product."""
    rows = distinct_by(product_cost_history, ["product_id", "start_date"])
    w = Window.partitionBy("product_id").orderBy("start_date")
    nxt = rows.withColumn("next_start", F.lead("start_date").over(w))
    overlapping = nxt.where(F.col("next_start").isNotNull()
                            & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("next_start"))))
    return overlapping.select("product_id", "start_date", "end_date", "next_start", "standard_cost")


def order_header_quarantine(current: DataFrame, territory: DataFrame, small: bool | None = None) -> DataFrame:
    """One row per current order and consistency rule it breaks."""
    ids = territory.select("territory_id").where(F.col("territory_id").isNotNull()).distinct()
    flagged = current.join(bounded(ids.withColumn("_known_territory", F.lit(True)), small), "territory_id", "left")
    order_day = F.to_date("order_date")
    checks = [
        (F.col("total_due").isNull(), "missing_total"),
        (F.col("_known_territory").isNull(), "unknown_territory"),
        (F.col("total_due").isNotNull()
         & (F.col("total_due") != F.col("subtotal") + F.col("tax_amt") + F.col("freight")), "total_mismatch"),
        (F.col("order_number").isNull()
         | (F.col("order_number") != F.concat(F.lit("SO"), F.col("order_id").cast("string"))), "bad_number"),
        ((F.col("due_date") < order_day)
         | (F.col("ship_date").isNotNull() & (F.col("ship_date") < order_day)), "dates_out_of_order"),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks])
    return (flagged
            .select("order_id", "revision_number", "order_date",
                    F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule")))


def order_history_versions(order_header: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every order version with the interval in which it was the latest known one."""
    versions = without_copies(clustered(order_header, "order_id", tasks), ["order_id", "revision_number"])
    w = Window.partitionBy("order_id").orderBy("revision_number")
    nxt = F.lead("modified_at").over(w)
    is_last = F.lead("revision_number").over(w).isNull()
    return versions.select("order_id", "revision_number", F.col("modified_at").alias("valid_from"),
                           nxt.alias("valid_to"), is_last.alias("is_current"), "status", "total_due",
                           "territory_id", "ship_date")


class Curated:
    """The curated tables of one data set, each built once per job on first use."""

    def __init__(self, tables: Tables, **prebuilt: DataFrame):
        self.t = tables
        self.spark = tables.spark
        for name, df in prebuilt.items():
            self.__dict__[name] = df

    @cached_property
    def order_tasks(self) -> int | None:
        """Tasks over which all rows with an order id are spread, so that their joins need no further shuffle."""
        return self.t.tasks("order_header")

    @cached_property
    def purchase_tasks(self) -> int | None:
        return self.t.tasks("purchase_header")

    @cached_property
    def orders(self) -> DataFrame:
        return order_current(self.t.order_header, self.order_tasks)

    @cached_property
    def lines_judged(self) -> DataFrame:
        return order_lines_judged(self.t.order_detail, self.t.order_header, self.t.product,
                                  self.t.is_small("product"), self.order_tasks)

    @cached_property
    def lines(self) -> DataFrame:
        return self.lines_judged.where(F.col("rule").isNull()).select(*self.t.order_detail.columns)

    @cached_property
    def reasons(self) -> DataFrame:
        return order_reason_clean(self.t.order_reason, self.t.order_header, self.t.sales_reason,
                                  self.t.is_small("sales_reason"), self.order_tasks)

    @cached_property
    def purchases(self) -> DataFrame:
        return purchase_current(self.t.purchase_header)

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return purchase_line_judged(self.t.purchase_detail, self.t.purchase_header, self.t.product,
                                    self.t.is_small("product"), self.purchase_tasks)

    @cached_property
    def products(self) -> DataFrame:
        return product_hierarchy(self.t.product, self.t.product_subcategory, self.t.product_category,
                                 self.small_products)

    @cached_property
    def small_products(self) -> bool:
        """Whether the product catalogue tables are proven small enough to broadcast."""
        return self.t.is_small("product", "product_subcategory", "product_category")

    @cached_property
    def cost_periods(self) -> DataFrame:
        return cost_history_clean(self.t.product_cost_history)


def from_curated_tables(raw: Tables, tables: Mapping[str, DataFrame]) -> Curated:
    """What reports read where the curated tables are stored, so that nothing is cleaned again."""
    lines = tables["order_line_clean"]
    judged = lines.withColumn("rule", F.lit(None).cast("string")).unionByName(tables["order_line_quarantine"], allowMissingColumns=True)
    return Curated(
        raw, orders=tables["order_current"], lines=lines, lines_judged=judged, reasons=tables["order_reason_clean"],
        purchases=tables["purchase_current"], purchase_lines=tables["purchase_line_clean"],
        products=tables["product_hierarchy"], cost_periods=tables["cost_history_clean"])
