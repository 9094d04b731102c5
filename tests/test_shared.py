"""Shared curated tables: built once, and again when an input file changes."""

import pytest

from salescope import jobs
from salescope.plans import shared
from salescope.plans.curated import Curated


@pytest.fixture
def built(monkeypatch):
    """Names of the tables that were cleaned, in order."""
    names = []
    whole = shared.stored

    def stored(spark, name, paths, build):
        def noted():
            names.append(name)
            return build()
        return whole(spark, name, paths, noted)
    monkeypatch.setattr(shared, "stored", stored)
    return names


def test_a_stopped_build_is_not_read(spark, sf0001, tmp_path):
    paths = [f"{sf0001}/territory.parquet"]
    rows = spark.range(3)

    def stops():
        raise RuntimeError("stopped")
    with pytest.raises(RuntimeError):
        shared.stored(spark, "stopped", paths, stops)
    assert shared.stored(spark, "stopped", paths, lambda: rows).count() == 3
    assert shared.stored(spark, "stopped", paths, stops).count() == 3


def test_sessions_choose_to_share(spark, sf0001):
    assert type(jobs.curated(spark, sf0001)) is Curated
    spark.conf.set(jobs.SHARE_TABLES, "true")
    try:
        assert isinstance(jobs.curated(spark, sf0001), shared.SharedCurated)
    finally:
        spark.conf.unset(jobs.SHARE_TABLES)
