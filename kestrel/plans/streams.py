"""Streaming jobs over the landed tables, each run until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.common import inputs, today, warehouse
from kestrel.sources.tables import stream_table
from kestrel.streaming import jobs


def stream_categorise_requests(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Categorise requests as they arrive with the incremental rules, late rows included."""
    store = warehouse(spark, "stream_categorise_requests", warehouse_dir)
    inputs(spark, data_dir)
    return jobs.categorise_stream(stream_table(spark, data_dir, "http_logs", files_per_trigger), store)


def stream_key_mapping(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the key-to-owner mapping as requests arrive."""
    store = warehouse(spark, "stream_key_mapping", warehouse_dir)
    inputs(spark, data_dir)
    return jobs.key_mapping_stream(stream_table(spark, data_dir, "http_logs", files_per_trigger), store)


def stream_direct_activity(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Maintain requests per New York day, owner and kind as requests arrive."""
    store = warehouse(spark, "stream_direct_activity", warehouse_dir)
    inputs(spark, data_dir)
    return jobs.direct_activity_stream(stream_table(spark, data_dir, "http_logs", files_per_trigger), store)


def stream_rolling_active_owners(spark: SparkSession, data_dir: str, as_of: str | None = None,
                                 warehouse_dir: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Keep the 30-day rolling count of API-active owners current as requests arrive."""
    store = warehouse(spark, "stream_rolling_active_owners", warehouse_dir)
    inputs(spark, data_dir)
    return jobs.rolling_stream(stream_table(spark, data_dir, "http_logs", files_per_trigger), store, as_of or today())


def stream_ingest_logs(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Ingest archive lines as whole files land, rejecting bad files and keeping broker-API requests."""
    store = warehouse(spark, "stream_ingest_logs", warehouse_dir)
    inputs(spark, data_dir)
    return jobs.ingest_stream(stream_table(spark, data_dir, "log_lines", files_per_trigger), store)


def stream_bar_load(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Load response pages as they land, adding bars for (asof, symbol) pairs not yet stored."""
    store = warehouse(spark, "stream_bar_load", warehouse_dir)
    t = inputs(spark, data_dir)
    return jobs.bar_load_stream(stream_table(spark, data_dir, "bar_responses", files_per_trigger), t.daily_bars, store)
