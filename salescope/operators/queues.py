"""Values of the first units of a queue, such as what the oldest stock cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_of_first(items: DataFrame, marks: DataFrame, by: str, order: Sequence[Column], quantity: str = "quantity",
                   value: str = "value", mark: str = "mark", out: str = "mark_value") -> DataFrame:
    """Add to each row of ``marks`` the total value of the first ``mark`` units of its queue.

    ``items`` holds the queues, one for each value of ``by``; an item of
    ``quantity`` units is worth ``value`` per unit, and its share counts when
    a mark falls inside it. A mark lies between 0 and the length of its
    queue. ``marks`` must be unique and few for each queue.

    ``order`` sorts a queue from coarse to fine, and all of it together names
    one item. Each step totals the items by its key, finds the group in which
    a mark falls, and leaves only that group's items to the next step. So no
    task ever sorts a whole queue, however many items it has.
    """
    queue = items.select(by, F.col(quantity).alias("_quantity"), (F.col(quantity) * F.col(value)).alias("_worth"),
                         F.col(value).alias("_unit"), *[key.alias(f"_key{i}") for i, key in enumerate(order)])
    left = marks.select(by, mark).where(F.col(mark) > 0).withColumn("_left", F.col(mark).cast("decimal(38,2)"))
    left = left.withColumn("_before", F.lit(0).cast("decimal(38,6)"))
    path: list[str] = []
    for key in (f"_key{i}" for i in range(len(order))):
        groups = queue.groupBy(by, *path, key).agg(
            F.sum("_quantity").cast("decimal(38,2)").alias("_quantity"), F.sum("_worth").cast("decimal(38,6)").alias("_worth"),
            F.max("_unit").alias("_unit"))
        through = Window.partitionBy(by, mark).orderBy(key)
        met = left.drop("_unit").join(groups, [by, *path]).select(
            "*", F.sum("_quantity").over(through).alias("_to_quantity"), F.sum("_worth").over(through).alias("_to_worth"))
        passed = F.col("_to_quantity") - F.col("_quantity")
        path.append(key)
        left = met.where((passed < F.col("_left")) & (F.col("_left") <= F.col("_to_quantity"))).select(
            by, mark, *path, "_unit", (F.col("_left") - passed).cast("decimal(38,2)").alias("_left"),
            (F.col("_before") + F.col("_to_worth") - F.col("_worth")).cast("decimal(38,6)").alias("_before"))
    # The last step's groups are single items, so the mark falls inside an item of this unit value.
    found = left.select(by, mark, (F.col("_before") + F.col("_left").cast("decimal(18,2)") * F.col("_unit")).cast("decimal(38,6)").alias(out))
    return marks.join(found, [by, mark], "left").withColumn(out, F.coalesce(out, F.lit(0).cast("decimal(38,6)")))
