"""Snapshot jobs: copy operational tables whole into a warehouse namespace.

Every source is read and written to a staging namespace before anything is replaced; the staged namespace
is then swapped in for the previous one. A failure at any point leaves the previous namespace as it was.
Only columns and rows are copied (no keys, indexes, defaults, owners or grants), values unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.common import warehouse
from kestrel.sources import warehouse as wh
from kestrel.sources.snapshot import portable_types, read_source_table

# Account tables of the operational database that exist as landed tables, with their case-insensitive or
# enumerated columns (copied as plain text).
ACCOUNT_TABLES: dict[str, list[str]] = {
    "owners": ["email", "status"],
    "access_keys": ["kind"],
    "account_owners": [],
    "daily_balances": [],
}

# The user tables of the second operational database.
USER_TABLES: dict[str, list[str]] = {
    "users": ["email", "role"],
    "user_correspondents": [],
}


def snapshot_tables(spark: SparkSession, source: str, tables: dict[str, list[str]], namespace_path: str) -> DataFrame:
    """Copy ``tables`` from ``source`` into the namespace folder; one (table_name, row_count) row per table."""
    staged_ns = f"{namespace_path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    for table, text_columns in tables.items():
        copy = portable_types(read_source_table(spark, source, table), text_columns)
        copy.write.mode("errorifexists").parquet(f"{staged_ns}/{table}")
    wh.swap_in(spark, staged_ns, namespace_path)
    counts = [spark.read.parquet(f"{namespace_path}/{table}").agg(
        F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for table in tables]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def snapshot_account_tables(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Copy the account tables whole into a fresh ``accounts_snapshot`` namespace."""
    store = warehouse(spark, "snapshot_account_tables", warehouse_dir)
    return snapshot_tables(spark, data_dir, ACCOUNT_TABLES, store.path("accounts_snapshot"))


def snapshot_user_tables(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Copy the user tables into a fresh ``users_snapshot`` namespace with portable text types."""
    store = warehouse(spark, "snapshot_user_tables", warehouse_dir)
    return snapshot_tables(spark, data_dir, USER_TABLES, store.path("users_snapshot"))
