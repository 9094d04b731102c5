"""Broadcast bounds, and approximate reports against exact ones."""

from salescope import jobs
from salescope.operators.lookup import fits_broadcast


def test_broadcast_needs_few_rows_and_few_bytes(spark):
    rows = spark.range(1000)
    assert fits_broadcast(rows) and not fits_broadcast(rows, max_rows=999)
    for column in ("repeat('x', 1000)", "array_repeat(id, 400)", "cast(repeat('x', 1000) AS binary)"):
        wide = rows.selectExpr(f"{column} AS c", "NULL AS n")
        assert fits_broadcast(wide) and not fits_broadcast(wide, max_bytes=500_000)
    assert fits_broadcast(rows.limit(0))


def test_approximate_scores_are_near_the_exact_ones(spark, sf001):
    exact = {r.customer_id: r for r in jobs.rfm_segments(spark, sf001).collect()}
    found = {r.customer_id: r for r in jobs.rfm_scores_approx(spark, sf001).collect()}
    both = exact.keys() & found.keys()
    assert len(both) > 0.98 * max(len(exact), len(found))
    for score in ("m_score", "f_score", "r_score"):
        assert sum(abs(exact[c][score] - found[c][score]) > 1 for c in both) == 0
        assert sum(exact[c][score] != found[c][score] for c in both) <= 0.02 * len(both)


def test_products_with_a_large_share_of_units(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_detail.parquet").where("order_qty > 0").dropDuplicates(["line_id"])
    units = {r[0]: r[1] for r in lines.groupBy("product_id").sum("order_qty").collect()}
    found = {r.product_id: r.units_estimate for r in jobs.heavy_hitter_products_approx(spark, sf001).collect()}
    assert found == {p: n for p, n in units.items() if n >= 0.01 * sum(units.values())} != {}
