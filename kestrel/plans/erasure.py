"""Erasing owners who closed their account from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import erasure as er
from kestrel.plans.activity import rebuild_tables
from kestrel.plans.common import inputs, warehouse
from kestrel.sources import warehouse as wh


def erase_owners(requests: DataFrame, names: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Replace the request table by the requests that name none of ``names``, rebuild all that derives from it, and return it.

    How many requests went is appended to ``erasures``, without any name. A second run removes nothing.
    Tables that an earlier run wrote stay beside the new ones as ``<table>.replaced-<id>``; the caller must expire them to complete the erasure.
    """
    spark = requests.sparkSession
    staged = wh.broadcast_if_small(wh.stage(names, store.scratch("names")))
    before = requests.count()
    kept = wh.replace_table(er.naming_nobody(requests, staged), store.path("http_logs"))
    rebuild_tables(kept, store)
    record = spark.range(1).select(F.lit(before - kept.count()).cast("bigint").alias("removed"), F.current_timestamp().alias("at"))
    wh.append_rows(record, store.path("erasures"))
    return kept


def erase_closed_owners(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The request table without the requests that name an owner whose account is closed, one of their keys or an account of theirs alone."""
    store = warehouse(spark, "erase_closed_owners", warehouse_dir)
    t = inputs(spark, data_dir)
    return erase_owners(t.http_logs, er.identifiers(t.owners, t.access_keys, t.account_owners), store)
