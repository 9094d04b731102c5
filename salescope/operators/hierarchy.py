"""Totals over parent-child hierarchies of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.lookup import bounded
from salescope.session import materialize

ROOT_TYPE, ROOT_ID = "all", 0
NODE = ["node_type", "node_id"]


def ancestors(nodes: DataFrame) -> DataFrame:
    """Every node with itself, all nodes above it and the root: ``leaf_type, leaf_id, node_type, node_id, depth``.

    ``nodes`` has ``node_type, node_id, parent_type, parent_id``, one row per
    node. A node whose parent is null or has no row hangs under the root, whose
    depth is 0. Each step climbs one level for all nodes at once. Raises
    ``ValueError`` if nodes are above themselves.
    """
    known = nodes.select(F.col("node_type").alias("parent_type"), F.col("node_id").alias("parent_id")).withColumn("_known", F.lit(True))
    links = materialize(nodes.join(known, ["parent_type", "parent_id"], "left").select(
        *NODE, F.when(F.col("_known"), F.col("parent_type")).alias("up_type"), F.when(F.col("_known"), F.col("parent_id")).alias("up_id")))
    above = links.select(F.col("node_type").alias("at_type"), F.col("node_id").alias("at_id"),
                         F.col("up_type").alias("next_type"), F.col("up_id").alias("next_id"))
    leaf = [F.col("node_type").alias("leaf_type"), F.col("node_id").alias("leaf_id")]
    found = links.select(*leaf, *NODE, F.lit(0).alias("height"))
    climbing = links.where("up_type IS NOT NULL").select(*leaf, F.col("up_type").alias("node_type"), F.col("up_id").alias("node_id"))
    height = 1
    while climbing.limit(1).count():
        if climbing.where("leaf_type = node_type AND leaf_id = node_id").limit(1).count():
            raise ValueError("the hierarchy contains a cycle")
        found = found.unionByName(climbing.withColumn("height", F.lit(height)))
        climbing = materialize(
            climbing.join(above, (F.col("node_type") == F.col("at_type")) & (F.col("node_id") == F.col("at_id")))
            .where("next_type IS NOT NULL").select("leaf_type", "leaf_id", F.col("next_type").alias("node_type"), F.col("next_id").alias("node_id")))
        height += 1
    tops = found.groupBy("leaf_type", "leaf_id").agg((F.max("height") + 1).alias("below_root"))
    inner = found.join(tops, ["leaf_type", "leaf_id"]).withColumn("depth", F.col("below_root") - F.col("height")).drop("height", "below_root")
    root = tops.select("leaf_type", "leaf_id", F.lit(ROOT_TYPE).alias("node_type"), F.lit(ROOT_ID).cast("long").alias("node_id"), F.lit(0).alias("depth"))
    return inner.unionByName(root)


def tree_total(orders: DataFrame, lines: DataFrame, nodes: DataFrame, line_type: str, line_id: str) -> DataFrame:
    """Per year and node with a line at or below it: ``orders, revenue, line_revenue``.

    ``orders`` has ``order_id, order_date, total_due``; ``lines`` has
    ``order_id, line_total`` and ``line_id``, the id of a node of ``line_type``.
    ``revenue`` adds an order's total once for each line, ``line_revenue`` the
    lines themselves. Lines are merged per order and node before they meet the
    orders; the nodes above a leaf are one row, so that a catalogue fits into
    every task and lines stay with their orders.
    """
    places = materialize(ancestors(nodes).where(F.col("leaf_type") == line_type).groupBy(F.col("leaf_id").alias(line_id))
                         .agg(F.collect_list(F.struct(*NODE, "depth")).alias("_places")))
    per_order = (lines.groupBy("order_id", line_id).agg(F.count("*").alias("_lines"), F.sum("line_total").alias("_amount"))
                 .join(bounded(places), line_id).select("order_id", "_lines", "_amount", F.inline("_places")).groupBy("order_id", *NODE, "depth").agg(F.sum("_lines").alias("_lines"), F.sum("_amount").alias("_amount")))
    due = orders.select("order_id", F.year("order_date").alias("year"), "total_due")
    credit = (F.col("total_due") * F.col("_lines")).cast("decimal(29,4)")
    return per_order.join(due, "order_id").groupBy("year", *NODE, "depth").agg(
        F.count("*").alias("orders"), F.sum(credit).cast("decimal(29,4)").alias("revenue"),
        F.sum("_amount").cast("decimal(29,4)").alias("line_revenue"))
