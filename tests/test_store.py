"""The curated store: deliveries in any order, repeated or stopped, end in the tables of one full run."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.plans import store
from salescope.plans.curated import order_current, order_history_versions
from salescope.sources.tables import load_tables


def new_store(spark, folder):
    return store.CuratedStore(spark, f"t{uuid.uuid4().hex}", str(folder))


def assert_same_tables(spark, kept, data_dir):
    for name in store.TABLES:
        stored, whole = kept.table(name), getattr(jobs, name)(spark, data_dir)
        assert stored.columns == whole.columns
        assert Counter(stored.collect()) == Counter(whole.collect()), name


@pytest.fixture(scope="module")
def parts(spark, sf0001):
    """The smallest tables in three deliveries that overlap: lines before their orders, catalogues last."""
    tables = load_tables(spark, sf0001)

    def third(name, number):
        rows = getattr(tables, name)
        if store.RAW[name] is None:
            return rows.where(F.pmod(F.xxhash64(*rows.columns[:1]), F.lit(2)) == number % 2) if number else rows.limit(0)
        return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(4)).isin(number, 3))
    return [{name: third(name, number) for name in store.RAW} for number in range(3)]


def test_deliveries_in_any_order_and_twice(spark, sf0001, parts, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "RANGE_BITS", 12)
    kept = new_store(spark, tmp_path)
    kept.add("the c's", parts[2])
    kept.add("a", parts[0])
    kept.compact()
    assert kept.raw("order_header").select("delivery").distinct().count() == 1
    for name, number in (("b", 1), ("again", 2)):
        kept.add(name, parts[number])
    assert_same_tables(spark, kept, sf0001)


def test_stop_and_new_session_lose_nothing(spark, sf0001, parts, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "RANGE_BITS", 12)
    kept = new_store(spark, tmp_path)
    kept.add("a", parts[0])
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise RuntimeError("stopped")
        stopped.setattr(kept, "_rebuild", stop)
        with pytest.raises(RuntimeError):
            kept.add("b", parts[1])
    # A catalog that has forgotten the tables finds them in their folder.
    again = new_store(spark, tmp_path)
    again.add("c", parts[2])
    assert_same_tables(spark, again, sf0001)
    assert {r.table_name: r.row_count for r in again.row_counts().collect()} == {name: again.table(name).count() for name in store.TABLES}


def test_rows_wait_for_what_they_refer_to(spark, tmp_path, sf0001):
    tables = load_tables(spark, sf0001)
    line = tables.order_detail.where("order_qty > 0").join(tables.product.select("product_id"), "product_id", "left_semi").join(
        tables.order_header.select("order_id"), "order_id", "left_semi").limit(1)
    first = line.first()
    kept = new_store(spark, tmp_path)

    def state():
        return [r.rule for r in kept.table("order_line_quarantine").collect()], kept.table("order_line_clean").count()
    kept.add("line", {"order_detail": line})
    assert state() == (["orphan_order"], 0)
    kept.add("order", {"order_header": tables.order_header.where(F.col("order_id") == first["order_id"])})
    assert state() == (["unknown_product"], 0)
    kept.add("product", {"product": tables.product.where(F.col("product_id") == first["product_id"])})
    assert state() == ([], 1)


def test_versions_are_merged_by_one_shuffle_and_one_sort(spark, sf0001):
    tables = load_tables(spark, sf0001)
    for merged in (order_current(tables.order_header, 4), order_history_versions(tables.order_header, 4)):
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == plan.count("Sort [") == 1
        assert "Aggregate" not in plan
