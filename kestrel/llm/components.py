"""Connected components of a link table, for near-duplicate groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.warehouse import stage


def components(links: DataFrame) -> DataFrame:
    """Label every id of ``links`` (columns ``a`` and ``b``, bigint) with the smallest id it can reach.

    Returns ``id`` and ``component``. Each round an id takes the smallest label among its neighbours, then the
    label of that label, which halves the distance that labels still have to travel. Every round is written to the
    shared scratch folder, so a lost executor costs no earlier round, and the driver sees only a count of changes.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    one_way = links.where("a is not null and b is not null and a <> b").select("a", "b")
    edges = stage(one_way.union(one_way.select("b", "a")).distinct(), f"{folder}/edges")
    labels = stage(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                   .select("id", F.least("id", "near").alias("component")), f"{folder}/round-0")
    number = 0
    while True:
        number += 1
        offered = (edges.join(labels.withColumnRenamed("id", "b"), "b")
                   .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("offered")))
        nearer = (labels.join(offered, "id")
                  .select("id", F.col("component").alias("old"), F.least("component", "offered").alias("step")))
        jump = labels.select(F.col("id").alias("step"), F.col("component").alias("jumped"))
        moved = stage(nearer.join(jump, "step", "left")
                      .select("id", "old", F.least("step", "jumped").alias("component")), f"{folder}/round-{number}")
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
