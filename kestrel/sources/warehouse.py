"""Warehouse sinks: path-based Parquet tables with replace, append and replace-by-day writes.

Plain Parquet has no multi-table transactions, so the jobs follow three rules:

* data is written before the marker that records progress (checkpoint, freshness stamp);
* every data write is repeatable: appends are computed against the target first and staged, day-partitioned
  tables are rewritten per day (dynamic partition overwrite);
* a whole-table replace is written beside the old table and swapped in by two renames, so a failed write
  leaves the previous table in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc, jvm = _fs(spark, src)
    if not fs.rename(hsrc, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote earlier in the same run."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


# Folders that this process has put in place.
_put_in_place: set[str] = set()


def swap_in(spark: SparkSession, staged: str, path: str) -> None:
    """Put a fully written folder in place of ``path``.

    Old content that an earlier run wrote stays beside it as ``<path>.replaced-<id>`` for the caller to expire; only what this process
    itself put there is removed.
    """
    aside = None
    if exists(spark, path):
        aside = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}"
        _rename(spark, path, aside)
    try:
        _rename(spark, staged, path)
    except Exception:
        if aside is not None:
            _rename(spark, aside, path)
        raise
    if aside is not None and path in _put_in_place:
        remove_own(spark, aside)
    _put_in_place.add(path)


def recover_table(spark: SparkSession, path: str) -> None:
    """Put the old table back if a replacement was stopped between its two renames."""
    fs, hpath, jvm = _fs(spark, path)
    if fs.exists(hpath):
        return
    aside = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-*")) or []
    if len(aside):
        _rename(spark, max(aside, key=lambda found: found.getModificationTime()).getPath().toString(), path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "zstd") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the new table.

    ``df`` may read the table it replaces: it is written beside it first.
    """
    spark = df.sparkSession
    staged = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    swap_in(spark, staged, path)
    reader = spark.read if partition_by else spark.read.schema(df.schema)
    return reader.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``, creating it when missing."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Rewrite exactly the partitions present in ``df``; other partitions stay untouched.

    With ``rebalance`` rows are first rebalanced by the partition columns, so each partition is written by
    few tasks (no flood of small files); adaptive execution splits a partition that is too large and merges
    small ones. Skip it for large inputs already clustered by the partition columns (such as time-ordered
    logs by day), where it would only add a full shuffle.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_days(df: DataFrame, path: str, days: list[dt.date], rebalance: bool = True) -> None:
    """Rewrite the given ``day`` partitions of a table with the rows of ``df``; a day without rows becomes empty.

    ``df`` has a column ``day`` and only rows of these days. It may not read the table itself. Other days stay untouched.
    """
    present = {r.day for r in df.select("day").distinct().collect()}
    replace_partitions(df, path, ["day"], rebalance)
    nothing = df.drop("day").limit(0)
    for day in sorted(set(days) - present):
        nothing.write.mode("overwrite").parquet(f"{path}/day={day}")


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and return it read back.

    This freezes a result that is computed against a table about to change, and cuts its lineage.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_stamp(spark: SparkSession, path: str, when: dt.datetime | None = None, column: str = "loaded_asof") -> DataFrame:
    """Replace a one-row freshness stamp with ``when`` (default: now, UTC wall clock)."""
    when = when or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    one = spark.range(1).select(F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz").alias(column))
    return replace_table(one.coalesce(1), path)


# Row limit under which a staged side of a join is broadcast instead of shuffling the other side.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(staged: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a written (staged) table for broadcast when its row count is within ``limit``.

    Counting a staged Parquet table reads only its footers. Beyond the limit the join shuffles both sides,
    and adaptive execution still splits skewed partitions.
    """
    return F.broadcast(staged) if staged.count() <= limit else staged


class Warehouse:
    """A folder of path-based tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def scratch(self, name: str) -> str:
        """A new folder for staged intermediates of one write."""
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))
