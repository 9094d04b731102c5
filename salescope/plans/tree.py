"""Yearly revenue at every level of the product hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.hierarchy import tree_total
from salescope.plans.curated import Curated


def product_tree(c: Curated) -> DataFrame:
    """Products under their subcategory, subcategories under their category."""
    def nodes(rows: DataFrame, kind: str, parent: str | None) -> DataFrame:
        key = f"{kind}_id"
        return rows.where(F.col(key).isNotNull()).dropDuplicates([key]).select(
            F.lit(kind).alias("node_type"), F.col(key).alias("node_id"), F.lit(parent).cast("string").alias("parent_type"),
            (F.col(f"{parent}_id") if parent else F.lit(None).cast("long")).alias("parent_id"))
    return (nodes(c.t.product, "product", "subcategory").unionByName(nodes(c.t.product_subcategory, "subcategory", "category"))
            .unionByName(nodes(c.t.product_category, "category", None)))


def category_tree_revenue(c: Curated) -> DataFrame:
    """Yearly orders, credited order totals and line revenue from the whole company down to single products."""
    return tree_total(c.orders, c.lines, product_tree(c), "product", "product_id").select(
        "year", "node_type", "node_id", "depth", "orders", "revenue", "line_revenue")
