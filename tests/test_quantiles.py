"""Exact quantiles per group against plain Python."""

from __future__ import annotations

import random

from kestrel.operators.quantiles import group_quantiles


def test_quantiles_of_a_large_group_come_from_several_slices(spark, scratch):
    draw = random.Random(1)
    values = {"large": [draw.randrange(-50, 5000) / 4 for _ in range(6000)], None: [3.0, 3.0, 1.0, 9.0], "one": [7.5], "even": [1.0, 2.0],
              "same": [4.0] * 40, "none": [None, None]}
    rows = [(group, v) for group, held in values.items() for v in held]
    table = spark.createDataFrame(rows, "grp string, v double").repartition(4)
    percents = {"least": 1, "median": 50, "p95": 95, "most": 100}
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        got = {r.grp: r for r in group_quantiles(table, ["grp"], "v", percents, f"{scratch}/q").collect()}
    finally:
        spark.conf.unset(merging)
    slices = spark.read.parquet(f"{scratch}/q/slices")
    assert slices.where("grp = 'large'").select("slice").distinct().count() > 2
    assert set(got) == set(values) - {"none"}
    for group, row in got.items():
        held = sorted(values[group])
        assert row.measured == len(held)
        for name, percent in percents.items():
            assert row[name] == next(v for i, v in enumerate(held, 1) if sum(x <= v for x in held) * 100 >= percent * len(held)), (group, name)
