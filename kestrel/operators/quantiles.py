"""Exact quantiles per group, however large a group is.

Equal values are counted first. The counts are then dealt out in order of group and value, so a large group lies in several slices. How many
values stand before each slice follows from one total per slice, which tells the slice that holds a quantile; only there are values
counted up one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.warehouse import stage


def group_quantiles(values: DataFrame, groups: list[str], value: str, percents: dict[str, int], folder: str,
                    times: str | None = None) -> DataFrame:
    """The smallest value of each group that at least so many percent of its values do not exceed, for each name in ``percents``.

    Returns the group columns, ``measured`` (how many values a group has) and the named quantiles. Null values don't count, and a group without
    others has no row; null group columns form groups. A row counts as often as its column ``times`` says, if that is named. ``folder`` is a new folder
    for written intermediates.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.sum(times or F.lit(1)).alias("n"))
    slices = stage(counts.repartitionByRange(*groups, value).withColumn("slice", F.spark_partition_id()), f"{folder}/slices")
    # One row per slice and group in it.
    in_order = Window.partitionBy(*groups).orderBy("slice")
    totals = (slices.groupBy(*groups, "slice").agg(F.sum("n").alias("here"))
              .withColumn("upto", F.sum("here").over(in_order)).withColumn("measured", F.sum("here").over(Window.partitionBy(*groups))))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"(measured * {percent} + 99) div 100").alias("position"))
                                 for name, percent in percents.items()])).alias("wanted")
    sought = (totals.select(*groups, "slice", "measured", "upto", "here", wanted).select("*", "wanted.*")
              .where((F.col("position") <= F.col("upto")) & (F.col("position") > F.col("upto") - F.col("here")))
              .withColumn("position", F.col("position") - F.col("upto") + F.col("here")))
    counted = slices.withColumn("passed", F.sum("n").over(Window.partitionBy(*groups, "slice").orderBy(value)))
    same = F.col("c.slice") == F.col("s.slice")
    for column in groups:
        same &= F.col(f"c.{column}").eqNullSafe(F.col(f"s.{column}"))
    found = (counted.alias("c").join(sought.alias("s"), same).where((F.col("passed") >= F.col("position")) & (F.col("passed") - F.col("n") < F.col("position")))
             .select(*[F.col(f"s.{column}") for column in groups], "measured", "name", F.col(f"c.{value}").alias("quantile")))
    return found.groupBy(*groups).agg(F.max("measured").alias("measured"),
                                      *[F.max(F.when(F.col("name") == name, F.col("quantile"))).alias(name) for name in percents])
