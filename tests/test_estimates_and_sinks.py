"""Estimated reports stay within 5% of the exact ones; warehouse writes are repeatable and safe."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from kestrel.plans import reports
from kestrel.sources import warehouse as wh


def _by_dt(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("exact, approx", [
    (reports.rolling_active_owners, reports.approx_rolling_active_owners),
    (reports.daily_active_by_kind, reports.approx_daily_active_by_kind),
    (reports.weekly_activity_and_balance, reports.approx_weekly_activity_and_balance),
])
def test_estimates_within_five_percent(spark, sf001, exact, approx):
    truth, guess = _by_dt(exact(spark, sf001)), _by_dt(approx(spark, sf001))
    assert truth.keys() == guess.keys()
    for day, values in truth.items():
        for want, got in zip(values, guess[day]):
            if want == 0:
                assert got == 0
            else:
                assert abs(got - want) <= 0.05 * want, (day, want, got)


def test_replace_table_can_read_itself(spark, scratch):
    path = f"{scratch}/t"
    spark.range(5).write.parquet(path)
    current = spark.read.parquet(path)
    wh.replace_table(current.withColumn("id", F.col("id") * 10), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 10, 20, 30, 40]


def test_failed_replace_keeps_the_old_table(spark, scratch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    failing = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("id"))
    with pytest.raises(Exception):
        wh.replace_table(failing, path)
    assert spark.read.parquet(path).count() == 3


def test_replace_partitions_rewrites_only_its_days(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "day int, v string")
    wh.replace_partitions(rows, path, ["day"])
    wh.replace_partitions(spark.createDataFrame([(2, "z")], "day int, v string"), path, ["day"])
    wh.replace_partitions(spark.createDataFrame([(2, "z")], "day int, v string"), path, ["day"])
    got = sorted((r.day, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (1, "b"), (2, "z")]


def test_broadcast_only_within_the_limit(spark, scratch):
    staged = wh.stage(spark.range(10), f"{scratch}/s")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        wh.broadcast_if_small(staged, limit=10).explain(True)
    assert "broadcast" in out.getvalue().lower()
    assert wh.broadcast_if_small(staged, limit=9) is staged


def test_sketch_refresh_matches_a_full_estimate(spark, sf001, scratch):
    full = _by_dt(reports.approx_rolling_active_owners(spark, sf001))
    first = _by_dt(reports.refresh_rolling_estimate(spark, sf001, warehouse_dir=scratch))
    again = _by_dt(reports.refresh_rolling_estimate(spark, sf001, warehouse_dir=scratch))
    assert first == full
    assert again == full
