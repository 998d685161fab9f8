"""Joining values of groups back to their rows when a few groups may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with more than this share of all rows is frequent, so there are never more than its inverse.
FREQUENT = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add the columns of ``groups`` to the ``rows`` with the same ``key``; null keys match each other.

    ``groups`` has one row per key with its number of rows in ``copies``, which is not added. It is read three times, so it should be
    written. Frequent groups, a thousand at most, are broadcast and their rows stay where they are; only the others are shuffled by key.
    """
    total = groups.agg(F.sum("copies")).first()[0] or 0
    often = F.col("copies") > total * FREQUENT
    values = groups.withColumnRenamed(key, "_key")
    frequent = F.broadcast(values.where(often).drop("copies"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    others = rows.join(F.broadcast(frequent.select("_key")), same, "left_anti")
    return rows.join(frequent, same).unionByName(others.join(values.where(~often).drop("copies"), same)).drop("_key")
