"""Products for each customer, from what customers with the same purchases buy."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.plans.curated import Curated
from salescope.session import materialize

# What one task holds at a time: pairs of products, sets of products, and cells of the table of their scores.
BLOCK_PAIRS = 1 << 19
SLICE_SETS = 1 << 14
CELLS = 1 << 21


def bought_together(bought: DataFrame) -> DataFrame:
    """``product_id, other_id, together``: customers who bought both, for pairs of different products.

    ``bought`` has one row per customer and product. A customer's products are
    few, as the catalogue is; pairs are counted before they are shuffled, so
    what moves grows with the pairs of products, not with the customers.
    """
    baskets = bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("products"))
    return (baskets.select(F.explode("products").alias("product_id"), "products")
            .select("product_id", F.explode("products").alias("other_id")).where("product_id <> other_id")
            .groupBy("product_id", "other_id").agg(F.count("*").alias("together")))


def _score_block(top_n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds up the pairs of each set's products and keeps its ``top_n`` other products."""

    def score(sets: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("product_id")
        known, first, degree = np.unique(pairs["product_id"].to_numpy(), return_index=True, return_counts=True)
        others, column = np.unique(pairs["other_id"].to_numpy(), return_inverse=True)
        together = pairs["together"].to_numpy()
        set_ids, products = sets["set_id"].to_numpy(), sets["products"].combine_chunks()
        owner, owned = np.repeat(np.arange(len(set_ids)), products.value_lengths().to_numpy()), products.flatten().to_numpy()
        found = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(known) and len(owned):
            at = np.minimum(np.searchsorted(known, owned), len(known) - 1)
            size = np.where(known[at] == owned, degree[at], 0)
            # Sets are scored in runs whose scores fit into the table of cells.
            cost = np.bincount(owner, size, len(set_ids)) + min(len(others), CELLS // 64)
            cuts = np.flatnonzero(np.diff(np.cumsum(cost) // CELLS)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(set_ids)], strict=True):
                run = slice(*np.searchsorted(owner, [low, high]))
                row, own, n = owner[run] - low, owned[run], size[run]
                pair = np.arange(n.sum()) + np.repeat(first[at[run]] - np.cumsum(n) + n, n)
                met = np.zeros(len(others), bool)
                met[column[pair]] = True
                place, names = np.cumsum(met) - 1, others[met]
                if not len(names):
                    continue
                scores = np.bincount(np.repeat(row, n) * len(names) + place[column[pair]], together[pair], (high - low) * len(names))
                scores = scores.reshape(high - low, len(names))
                has = np.minimum(np.searchsorted(names, own), len(names) - 1)
                scores[row[names[has] == own], has[names[has] == own]] = 0
                rows = np.arange(high - low)
                for _ in range(min(top_n, len(names))):
                    best = scores.argmax(axis=1)  # the smallest product of equal scores
                    value = scores[rows, best]
                    some = value > 0
                    for part, values in zip(found, (set_ids[low:high][some], names[best[some]], value[some].astype(np.int64)), strict=True):
                        part.append(values)
                    scores[rows, best] = 0
        return pa.table(dict(zip(("set_id", "other_id", "score"), map(np.concatenate, found), strict=True)))

    return score


def best_products(sets: DataFrame, pairs: DataFrame, top_n: int) -> DataFrame:
    """``set_id, rank, other_id, score``: the ``top_n`` products outside each set with the highest sum of ``together``.

    ``sets`` has ``set_id, products``. Sets times pairs is a product of two
    sparse matrices, so both are cut into blocks that a task can hold: pairs by
    their other product, sets into slices for each block in which they have
    products. What moves are sets and pairs, never a row per set and product.
    """
    blocks = max(1, math.ceil(pairs.count() / BLOCK_PAIRS))
    pairs = materialize(pairs.repartitionByRange(blocks, "other_id").withColumn("block", F.spark_partition_id()))
    places = pairs.select(F.explode(F.array("product_id", "other_id")).alias("product_id"), "block").distinct()
    asked = materialize(sets.select("set_id", F.explode("products").alias("product_id")).join(places, "product_id")
                        .groupBy("set_id", "block").agg(F.collect_list("product_id").alias("products")))
    slices = asked.groupBy("block").agg(F.ceil(F.count("*") / SLICE_SETS).cast("int").alias("slices"))
    asked = asked.join(slices, "block").withColumn("slice", F.pmod(F.xxhash64("set_id"), "slices").cast("int"))
    spread = pairs.join(slices, "block").select(
        F.col("block").alias("pair_block"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("pair_slice"),
        "product_id", "other_id", "together")
    scored = (asked.select("block", "slice", "set_id", "products").groupBy("block", "slice")
              .cogroup(spread.groupBy("pair_block", "pair_slice"))
              .applyInArrow(_score_block(top_n), "set_id long, other_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("score"), "other_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top_n)


def product_recommendations(c: Curated, top_n: int = 5) -> DataFrame:
    """The ``top_n`` products on offer that each customer hasn't bought, by how many customers share a purchase with them.

    A product's score is the sum, over the customer's products, of the number
    of customers who bought both. Customers with the same products get the same
    scores, so each distinct set of products is scored once.
    """
    orders = c.orders.select("order_id", "customer_id", "order_date")
    bought = c.lines.select("order_id", "product_id").join(orders, "order_id").select("customer_id", "product_id").distinct()
    baskets = materialize(bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    last_order = orders.agg(F.max("order_date")).first()[0]
    on_offer = c.t.product.where(F.col("finished_goods") & (F.col("sell_end_date").isNull() | (F.col("sell_end_date") > F.lit(last_order))))
    pairs = materialize(bought_together(baskets.select("customer_id", F.explode("products").alias("product_id")))
                        .join(on_offer.select(F.col("product_id").alias("other_id")).distinct(), "other_id", "left_semi"))
    sets = materialize(baskets.select("products").distinct().withColumn("set_id", F.monotonically_increasing_id()))
    best = sets.join(best_products(sets, pairs, top_n), "set_id")
    return baskets.join(best, "products").select("customer_id", F.col("rank").cast("int"), F.col("other_id").alias("product_id"), "score")
