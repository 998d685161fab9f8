"""Engagement reports: rolling, daily and weekly active owners, exact and estimated, and the nightly run.

Reports cover the days (weeks, months) before ``as_of``, by default the day on which they run.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timefn import local_date
from kestrel.operators import activity as act
from kestrel.operators import categorise as cat
from kestrel.operators import reports as rep
from kestrel.plans.activity import activity_rows, categorised_requests, rebuild_tables
from kestrel.plans.common import inputs, today, warehouse
from kestrel.sources import warehouse as wh

REQUEST_DAYS = "dt date, requests bigint"


def rolling_active_owners(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per day before ``as_of``: distinct owners using the trading or data APIs in the 30 days ending that day."""
    return rep.rolling_active_owners(activity_rows(spark, data_dir), as_of or today())


def daily_active_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per New York day, ascending: distinct owners active in each of the six access groups."""
    return rep.daily_active_by_kind(activity_rows(spark, data_dir))


def weekly_active_owners(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Distinct owners active in each completed ISO week before the week of ``as_of``."""
    return rep.weekly_active_owners(activity_rows(spark, data_dir), as_of or today())


def weekly_funded_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week, owners of an account with positive equity on any day of it, since 2019."""
    t = inputs(spark, data_dir)
    return rep.weekly_funded_owners(t.daily_balances, t.account_owners)


def align_weekly_owners(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Each (week, owner) that was active, funded or both, with the two flags."""
    t = inputs(spark, data_dir)
    return rep.align_weekly_owners(rep.weekly_active_owners(activity_rows(spark, data_dir), as_of or today()),
                                   rep.weekly_funded_owners(t.daily_balances, t.account_owners))


def weekly_activity_and_balance(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per week ascending: active owners, funded owners and owners that were either."""
    return rep.weekly_activity_and_balance(align_weekly_owners(spark, data_dir, as_of))


def _active_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    categorised = categorised_requests(spark, data_dir)
    return act.active_owners(categorised, act.key_mapping(categorised))


def approx_rolling_active_owners(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Estimated 30-day rolling distinct API-active owners, from one mergeable sketch per day."""
    return rep.approx_rolling_active_owners(_active_owners(spark, data_dir), as_of or today())


def approx_daily_active_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily distinct owners in the six access groups."""
    return rep.approx_daily_active_by_kind(_active_owners(spark, data_dir))


def approx_weekly_activity_and_balance(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Estimated weekly active, funded and either owners, from per-week sketches."""
    t = inputs(spark, data_dir)
    return rep.approx_weekly_activity_and_balance(
        rep.owners_by_week(_active_owners(spark, data_dir), as_of or today()),
        rep.weekly_funded_owners(t.daily_balances, t.account_owners))


def refresh_rolling_estimate(spark: SparkSession, data_dir: str, as_of: str | None = None,
                             warehouse_dir: str | None = None) -> DataFrame:
    """Refresh the stored per-day owner sketches and return the rolling estimate merged from them.

    How many requests each day had is stored with the sketches. A day whose number has changed since, by late rows too, is sketched again; the first
    run sketches every day. Finding those days reads only the request times. The key mapping comes from all requests, but a key's new owner reaches only
    the days that are sketched again.
    """
    store = warehouse(spark, "refresh_rolling_estimate", warehouse_dir)
    logs = cat.since(inputs(spark, data_dir).http_logs, cat.FULL_REBUILD_SINCE, inclusive=True)
    day = local_date(F.col("ts"))
    sizes = wh.stage(logs.groupBy(day.alias("dt")).agg(F.count(F.lit(1)).alias("requests")), store.scratch("request_days"))
    changed = sizes.join(store.read("request_days", REQUEST_DAYS), ["dt", "requests"], "left_anti") if store.has("request_days") else sizes
    # One row per calendar day.
    touched = [r.dt for r in changed.select("dt").collect()]
    categorised = cat.categorise_full(logs)
    activity = act.build_activity(categorised.where(day.isin(touched)), act.key_mapping(categorised))
    sketches = wh.stage(rep.daily_owner_sketches(activity), store.scratch("owner_sketches"))
    wh.replace_days(sketches.withColumn("day", F.col("dt")), store.path("owner_sketches"), touched)
    wh.replace_table(sizes, store.path("request_days"))
    return rep.rolling_from_sketches(store.read("owner_sketches").select("dt", "sketch"), as_of or today())


def monthly_active_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: distinct owners of the trading or data APIs, and distinct owners of any kind."""
    return rep.monthly_active_owners(activity_rows(spark, data_dir))


def owner_churn(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per calendar month: active owners, owners not active the next month, and owners back after a gap."""
    return rep.owner_churn(activity_rows(spark, data_dir), as_of or today())


def owner_retention(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per week in which owners began to use the trading or data APIs: how many of them were active in each week since."""
    return rep.owner_retention(activity_rows(spark, data_dir), as_of or today())


def onboarding_funnel(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per month of registration: how many owners got a key, tried paper trading, traded live and funded an account."""
    t = inputs(spark, data_dir)
    return rep.onboarding_funnel(t.owners, t.access_keys, activity_rows(spark, data_dir), rep.weekly_funded_owners(t.daily_balances, t.account_owners),
                                 as_of or today())


def funded_idle_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week: owners with a funded account that week and no API activity in the four weeks before."""
    t = inputs(spark, data_dir)
    return rep.funded_idle_owners(activity_rows(spark, data_dir),
                                  rep.weekly_funded_owners(t.daily_balances, t.account_owners))


def write_reports(activity: DataFrame, balances: DataFrame, account_owners: DataFrame, as_of: str | dt.date,
                  store: wh.Warehouse) -> DataFrame:
    """Write the three engagement reports from an activity table; one (report, row_count) row per report."""
    spark = activity.sparkSession
    reports = {
        "rolling_active_owners": rep.rolling_active_owners(activity, as_of),
        "daily_active_by_kind": rep.daily_active_by_kind(activity),
        "weekly_activity_and_balance": rep.weekly_activity_and_balance(rep.align_weekly_owners(
            rep.weekly_active_owners(activity, as_of), rep.weekly_funded_owners(balances, account_owners))),
    }
    counts = []
    for name, report in reports.items():
        written = wh.replace_table(report, store.path(name))
        counts.append(written.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def nightly_reports(spark: SparkSession, data_dir: str, as_of: str | None = None,
                    warehouse_dir: str | None = None) -> DataFrame:
    """The nightly run: rebuild the activity table once, then write the three reports for ``as_of``."""
    store = warehouse(spark, "nightly_reports", warehouse_dir)
    t = inputs(spark, data_dir)
    activity = wh.replace_table(activity_rows(spark, data_dir, store.root), store.path("activity"))
    return write_reports(activity, t.daily_balances, t.account_owners, as_of or today(), store)


# Tables of the nightly warehouse run, and what tells the day of a row.
NIGHTLY_TABLES = {"categorised": "ts", "key_mapping": None, "activity": "dt", "rolling_active_owners": "dt", "daily_active_by_kind": "dt",
                  "weekly_activity_and_balance": "dt"}


def nightly_warehouse_run(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the warehouse from raw requests and balances, with reports up to the day (UTC) on which the run starts.

    Returns one row per written table: its name, its number of rows and its latest day.
    """
    as_of = today()
    store = warehouse(spark, "nightly_warehouse_run", warehouse_dir)
    t = inputs(spark, data_dir)
    write_reports(rebuild_tables(t.http_logs, store), t.daily_balances, t.account_owners, as_of, store)
    found = [store.read(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                  (F.max(day) if day else F.lit(None)).cast("date").alias("last_day"))
             for name, day in NIGHTLY_TABLES.items()]
    return functools.reduce(DataFrame.unionByName, found)
