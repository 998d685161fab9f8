"""Load freshness: how far each load trails what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_freshness(sources: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per source: ``source, newest_landed, newest_loaded, lag_days``.

    ``sources`` maps a name to two one-column DataFrames of days: what has landed and what has been loaded.
    Each side is reduced to its maximum (one row), so the rows are built from scalars.
    """
    rows = None
    for name, (landed, loaded) in sources.items():
        newest_landed = landed.agg(F.max(landed.columns[0])).scalar()
        newest_loaded = loaded.agg(F.max(loaded.columns[0])).scalar()
        row = landed.sparkSession.range(1).select(
            F.lit(name).alias("source"), newest_landed.alias("newest_landed"), newest_loaded.alias("newest_loaded"))
        row = row.withColumn("lag_days", F.date_diff("newest_landed", "newest_loaded"))
        rows = row if rows is None else rows.unionByName(row)
    return rows
