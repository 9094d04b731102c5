"""Curated tables kept in a catalog database and brought up to date by each delivery.

A delivery is any part of the raw tables, in any order and with repeats. Its
rows are first added to the stored raw rows, then the curated tables are built
anew for the id ranges it touches: those of its own orders and purchases, and
those with rows that waited for a product, reason or territory that it brings.
So the work follows the delivery, not the store, and a row that came before the
rows it refers to is judged again once they arrive.

Every step may be repeated: raw rows lie in a partition of their delivery, and a
range is replaced by what all its raw rows give. The journal names deliveries
that were started and not finished; the next one, or ``resume``, finishes them
first. While a delivery is being added, readers may find some ranges of before
and some of after it.

Each table ``name`` is a view over ``name_ranges``, whose partitions are the
ranges. A range holds one marker row beside its own ones, so that a range that
loses its last row is replaced too.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.plans import curated as cur
from salescope.plans.curated import LINE_FLAWS, Curated, from_curated_tables
from salescope.session import work_dir
from salescope.sources.schemas import SCHEMAS
from salescope.sources.tables import Tables, load_tables
from salescope.streaming.upsert import source_tag

# Ids per range: some hundred megabytes of order headers.
RANGE_BITS = 22
SALES = {"order_header": "order_id", "order_detail": "order_id", "order_reason": "order_id"}
PURCHASES = {"purchase_header": "purchase_id", "purchase_detail": "purchase_id"}
CATALOGUES = ("product", "product_subcategory", "product_category", "product_cost_history", "sales_reason", "territory", "sales_quota")
RAW = {**SALES, **PURCHASES, **dict.fromkeys(CATALOGUES)}

Builds = Mapping[str, Callable[[Curated], DataFrame]]
SALES_TABLES: Builds = {
    "order_current": lambda c: c.orders,
    "order_history_versions": lambda c: cur.order_history_versions(c.t.order_header, c.order_tasks),
    "order_header_quarantine": lambda c: cur.order_header_quarantine(c.orders, c.t.territory, c.t.is_small("territory")),
    "order_line_clean": lambda c: c.lines,
    "order_line_quarantine": lambda c: c.lines_judged.where("rule IS NOT NULL").select(LINE_FLAWS),
    "order_reason_clean": lambda c: c.reasons,
}
PURCHASE_TABLES: Builds = {
    "purchase_current": lambda c: c.purchases,
    "purchase_line_clean": lambda c: c.purchase_lines,
}
CATALOGUE_TABLES: Builds = {
    "product_hierarchy": lambda c: c.products,
    "cost_history_clean": lambda c: c.cost_periods,
}
TABLES = (*SALES_TABLES, *PURCHASE_TABLES, *CATALOGUE_TABLES)
# Rows of these tables change when a catalogue brings the id that they name.
WAITING = (
    ("order_line_quarantine", "product_id", "product"), ("order_reason_clean", "reason_id", "sales_reason"),
    ("order_current", "territory_id", "territory"), ("purchase_line_clean", "product_id", "product"),
)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _range_of(key: str | None):
    return F.shiftright(F.col(key), RANGE_BITS) if key else F.lit(0).cast("long")


class CuratedStore:
    """The curated tables of one catalog database, whose files lie under ``location``.

    ``sales``, ``purchases`` and ``catalogues`` name the tables to keep and how each is built; rows of the first two
    need the column ``order_id`` or ``purchase_id``, which tells their range.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, sales: Builds = SALES_TABLES,
                 purchases: Builds = PURCHASE_TABLES, catalogues: Builds = CATALOGUE_TABLES):
        self.spark, self.database, self.location = spark, database, location
        self.sales, self.purchases, self.catalogues = sales, purchases, catalogues
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self._table("deliveries", "delivery string, state string, at timestamp", [])
        for name, schema in ((name, SCHEMAS[name]) for name in RAW):
            self._table(f"raw_{name}", self._ddl(schema) + ", delivery string, id_range long", ["delivery", "id_range"])
        empty = Curated(Tables(spark, **{name: spark.createDataFrame([], SCHEMAS[name]) for name in RAW}))
        for name, build in {**sales, **purchases, **catalogues}.items():
            schema = build(empty).schema
            self._table(f"{name}_ranges", self._ddl(schema) + ", is_row boolean, id_range long", ["id_range"])
            columns = ", ".join(f"`{field.name}`" for field in schema)
            spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS SELECT {columns} FROM {self.name(name + '_ranges')} WHERE is_row")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name(name))

    @staticmethod
    def _ddl(schema: StructType) -> str:
        return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)

    def _table(self, name: str, columns: str, partitions: list[str]) -> None:
        """Register a table over its folder, with the rows that may lie there already."""
        if self.spark.catalog.tableExists(self.name(name)):
            return
        by = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        self.spark.sql(f"CREATE TABLE {self.name(name)} ({columns}) USING parquet "
                       f"OPTIONS (partitionOverwriteMode 'dynamic') {by} LOCATION '{self.location}/{name}'")
        if partitions:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(folder)
            self.spark.catalog.recoverPartitions(self.name(name))

    def _replace(self, name: str, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` have rows for."""
        rows.select(*self.table(name).columns).write.insertInto(self.name(name), overwrite=True)

    def _note(self, delivery: str, state: str) -> None:
        (self.spark.range(1).select(F.lit(delivery), F.lit(state), F.current_timestamp()).coalesce(1)
         .write.insertInto(self.name("deliveries")))

    def add(self, delivery: str, tables: Mapping[str, DataFrame]) -> None:
        """Add a delivery: raw tables by name, any of ``RAW``. Adding it again under its name replaces its rows."""
        self._note(delivery, "started")
        for name, rows in tables.items():
            # Repeats are left to the cleaning.
            self._replace(f"raw_{name}", rows.select(*SCHEMAS[name].names)
                          .withColumns({"delivery": F.lit(delivery), "id_range": F.coalesce(_range_of(RAW[name]), F.lit(-1))}))
        self.resume()

    def resume(self) -> None:
        """Finish every delivery that was started."""
        last = self.table("deliveries").groupBy("delivery").agg(F.max_by("state", "at").alias("state"))
        for row in last.where("state = 'started'").orderBy("delivery").collect():
            self._apply(row["delivery"])
            self._note(row["delivery"], "finished")

    def compact(self) -> None:
        """Merge the raw rows of all deliveries into one part per range, so that reads don't slow down with their number.

        The rows are written before the old parts leave the catalog; a stop in between leaves some rows twice, which
        the cleaning takes for repeats. Files stay where they are.
        """
        self.resume()
        merged = f"merged {uuid.uuid4().hex}"
        for name in RAW:
            old = self.raw(name).select("delivery", "id_range").distinct().collect()
            if len({part["delivery"] for part in old}) > 1:
                self._replace(f"raw_{name}", self.raw(name).drop("delivery").distinct().withColumn("delivery", F.lit(merged)))
                parts = ", ".join(f"PARTITION (delivery = {_quoted(d)}, id_range = {r})" for d, r in old)
                self.spark.sql(f"ALTER TABLE {self.name('raw_' + name)} DROP {parts}")

    def raw(self, name: str) -> DataFrame:
        """All raw rows of a table so far; repeats across deliveries are left to the cleaning."""
        return self.table(f"raw_{name}")

    def _apply(self, delivery: str) -> None:
        own = F.col("delivery") == delivery
        catalogues = {name: self.raw(name).drop("delivery", "id_range").distinct() for name in CATALOGUES}

        def waiting(table: str, key: str, catalogue: str) -> DataFrame:
            """Ranges of ``table`` with rows that name an id which only this delivery has."""
            brought = self.raw(catalogue).groupBy(key).agg(F.every(own).alias("new")).where("new").select(key)
            return self.table(table).where("is_row").join(brought, key, "left_semi").select("id_range")

        for sources, builds in ((SALES, self.sales), (PURCHASES, self.purchases)):
            touched = [self.raw(name).where(own).select("id_range") for name in sources]
            touched += [waiting(f"{name}_ranges", key, catalogue) for name, key, catalogue in WAITING if name in builds]
            # One number for every four million ids.
            ranges = [r[0] for r in reduce(DataFrame.unionByName, touched).distinct().collect()]
            if ranges and builds:
                within = F.col("id_range").isin(ranges)
                frames = {name: self.raw(name).where(within).drop("delivery", "id_range") for name in sources}
                self._rebuild(Curated(Tables(self.spark, **catalogues, **frames)), builds, next(iter(sources.values())), ranges)
        if self.catalogues and any(self.raw(name).where(own).limit(1).count() for name in CATALOGUES):
            self._rebuild(Curated(Tables(self.spark, **catalogues)), self.catalogues, None, [0])

    def _rebuild(self, c: Curated, builds: Builds, key: str | None, ranges: list[int]) -> None:
        markers = self.spark.createDataFrame([(r, False) for r in ranges], "id_range long, is_row boolean")
        for name, build in builds.items():
            rows = build(c).withColumns({"id_range": F.coalesce(_range_of(key), F.lit(-1)), "is_row": F.lit(True)})
            self._replace(f"{name}_ranges", rows.unionByName(markers, allowMissingColumns=True))
            if name == "order_current":
                # What is built from the orders next reads them as they are stored now.
                stored = self.table(f"{name}_ranges").where(F.col("is_row") & F.col("id_range").isin(ranges))
                c.orders = stored.drop("is_row", "id_range")

    def curated(self) -> Curated:
        """What reports read: the stored tables, with nothing left to clean."""
        raw = {name: self.raw(name).drop("delivery", "id_range") for name in RAW}
        raw |= {name: raw[name].distinct() for name in CATALOGUES}
        return from_curated_tables(Tables(self.spark, **raw), {name: self.table(name) for name in TABLES})

    def row_counts(self) -> DataFrame:
        """``table_name, row_count`` of each curated table."""
        return reduce(DataFrame.unionByName, (
            self.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in TABLES))


def store_of(spark: SparkSession, data_dir: str) -> CuratedStore:
    """The store of a data folder, under the shared work folder."""
    tag = source_tag(data_dir)
    return CuratedStore(spark, f"curated_{tag}", work_dir(spark, "curated", tag))


def curated_store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver a data folder to its store; returns the number of rows of each curated table."""
    store, tables = store_of(spark, data_dir), load_tables(spark, data_dir)
    store.add("whole folder", {name: getattr(tables, name) for name in RAW})
    return store.row_counts()
