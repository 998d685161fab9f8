"""Shared plumbing of the query-level plans: landed inputs, the session settings, and a warehouse per run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from kestrel import session as kestrel_session
from kestrel.sources.tables import Tables
from kestrel.sources.warehouse import Warehouse, broadcast_if_small

__all__ = ["inputs", "today", "warehouse", "broadcast_if_small"]


def today() -> str:
    """The date of the clock (UTC), on which a job runs that is not told another."""
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def inputs(spark: SparkSession, data_dir: str) -> Tables:
    """The landed tables in ``data_dir``, after applying the session settings the parsers rely on."""
    kestrel_session.prepare(spark)
    return Tables(spark, data_dir)


def warehouse(spark: SparkSession, name: str, root: str | None = None) -> Warehouse:
    """The warehouse to write to: ``root`` when given, else a new folder under the session's scratch root."""
    return Warehouse(spark, root or kestrel_session.run_folder(spark, name))

