"""Market-bar jobs: inspect landed responses and load new bars into the stored bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import market as mk
from kestrel.operators import orders
from kestrel.plans.common import inputs, today, warehouse
from kestrel.sources import warehouse as wh
from kestrel.sources.market import market_responses
from kestrel.sources.tables import SCHEMAS


def explode_bar_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response page flattened to one row per bar, malformed symbols included."""
    return mk.explode_bars(inputs(spark, data_dir).bar_responses)


def rejected_bar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed symbols the load discards, with how often and on how many dates each occurred."""
    return mk.rejected_symbols(mk.explode_bars(inputs(spark, data_dir).bar_responses))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose values changed between fetches of the same date (revisions the load never applies)."""
    return mk.bar_revisions(mk.explode_bars(inputs(spark, data_dir).bar_responses))


def stored_bar_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(asof, symbol) pairs stored more than once in the bar table."""
    return mk.stored_duplicates(inputs(spark, data_dir).daily_bars)


def order_flow_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """What owners try to trade through the API per New York day and symbol, and how many limit prices the market reached."""
    t = inputs(spark, data_dir)
    return orders.order_flow(orders.placed_orders(t.http_logs), t.daily_bars)


def bar_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays on which a symbol has no stored bar between its first and last one."""
    return mk.bar_gap_days(inputs(spark, data_dir).daily_bars)


def empty_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested market dates for which no fetch returned a bar, with the statuses seen."""
    return mk.empty_days(inputs(spark, data_dir).bar_responses)


def load_bars(responses: DataFrame, stored: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Append the new bars of a batch of responses to ``bars`` and replace the ``data_version`` stamp.

    ``stored`` is the bar table as it stands (it may include ``bars`` itself). New bars are staged before the
    append, so a rerun on the same responses adds nothing. The stamp is replaced even when nothing was added.
    Returns the appended bars.
    """
    new = wh.stage(mk.bars_to_add(mk.explode_bars(responses), stored, responses), store.scratch("new_bars"))
    wh.append_rows(new, store.path("bars"))
    wh.write_stamp(responses.sparkSession, store.path("data_version"))
    return new


def stored_bars(spark: SparkSession, data_dir: str, store: wh.Warehouse) -> DataFrame:
    """The bar table: the landed stored bars plus the bars this warehouse has appended."""
    bars = inputs(spark, data_dir).daily_bars
    if store.has("bars"):
        bars = bars.unionByName(store.read("bars", SCHEMAS["daily_bars"]))
    return bars


def load_daily_bars(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load all landed responses: add bars for (asof, symbol) pairs not yet stored, earliest fetch first."""
    store = warehouse(spark, "load_daily_bars", warehouse_dir)
    return load_bars(inputs(spark, data_dir).bar_responses, stored_bars(spark, data_dir, store), store)


def load_recent_bars(spark: SparkSession, data_dir: str, run_date: str | None = None,
                     warehouse_dir: str | None = None) -> DataFrame:
    """The nightly load: apply the responses fetched on ``run_date``, by default today (the five most recent market dates)."""
    store = warehouse(spark, "load_recent_bars", warehouse_dir)
    batch = inputs(spark, data_dir).bar_responses.where(
        F.col("fetched_at").cast("date") == F.lit(run_date or today()).cast("date"))
    return load_bars(batch, stored_bars(spark, data_dir, store), store)


def load_fetched_bars(spark: SparkSession, fetch, stored: DataFrame, store: wh.Warehouse,
                      dates: list | None = None) -> DataFrame:
    """The nightly load straight from the market API: fetch each date once (staged, since the load reads the
    responses more than once), land the responses, then load them like landed ones."""
    responses = wh.stage(market_responses(spark, fetch, dates), store.scratch("responses"))
    wh.append_rows(responses, store.path("bar_responses"))
    return load_bars(responses, stored, store)


def refresh_bars(responses: DataFrame, stored: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Bring the bar table ``current_bars``, kept in day folders, up to the latest fetches and return it.

    For every date and symbol in ``responses`` the latest bar replaces what is stored. Only days whose bars change are rewritten, so a second run on
    the same responses writes none; later runs read no other days than those of the responses. The first run fills the table
    from ``stored``. The ``data_version`` stamp is replaced last.
    """
    spark = responses.sparkSession
    path = store.path("current_bars")
    schema = f"{SCHEMAS['daily_bars']}, day date"
    latest = wh.stage(mk.latest_bars(mk.explode_bars(responses)), store.scratch("latest_bars"))
    if store.has("current_bars"):
        # One row per market date, so the days become a filter on folders.
        days = [r.asof for r in latest.select("asof").distinct().collect()]
        before = store.read("current_bars", schema).where(F.col("day").isin(days)).drop("day")
        after = wh.stage(mk.refreshed_bars(before, latest), store.scratch("refreshed_bars"))
        changed = [r.asof for r in mk.changed_days(before, after).collect()]
        if changed:
            wh.replace_days(after.where(F.col("asof").isin(changed)).withColumn("day", F.col("asof")), path, changed)
    else:
        wh.replace_table(mk.refreshed_bars(stored, latest).withColumn("day", F.col("asof")).hint("rebalance", "day"), path, ["day"])
    wh.write_stamp(spark, store.path("data_version"))
    return store.read("current_bars", schema).drop("day")


def refresh_stored_bars(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The whole bar table after applying the latest fetch of every bar: revisions, missing bars, and no repeats."""
    store = warehouse(spark, "refresh_stored_bars", warehouse_dir)
    t = inputs(spark, data_dir)
    return refresh_bars(t.bar_responses, t.daily_bars, store)
