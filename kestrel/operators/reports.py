"""Engagement reports over the activity table, exact and sketch-based.

The exact rolling count avoids expanding every owner-day into 30 rows: per owner, each active day covers the
days up to 29 later, cut where the owner's next active day starts. Each covered span becomes a +1 and a -1
event, events are summed per day and a running sum over the calendar gives the distinct owners per day. The
only non-parallel step is that running sum, over one row per calendar day.

Sketch versions keep one HyperLogLog sketch per day or week; rolling windows and unions merge sketches
instead of rows, which is what makes a daily refresh cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.rules import REPORT_GROUPS, TRADING_AND_DATA_KINDS, report_group
from kestrel.functions.timefn import date_literal, week_start

ROLLING_DAYS = 30
FUNDED_SINCE = "2019-01-01"
# Sketch size for the estimated reports: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14


def _group_of(kind: str) -> Column:
    return report_group(kind)


def active_owner_days(activity: DataFrame, kinds: list[str] = TRADING_AND_DATA_KINDS) -> DataFrame:
    """Distinct (dt, owner_id) with activity of the given kinds."""
    return (activity.where(F.col("access_kind").isin(kinds) & F.col("owner_id").isNotNull())
            .select("dt", "owner_id").distinct())


def rolling_active_owners(activity: DataFrame, as_of: dt.date | str, days: int = ROLLING_DAYS,
                          kinds: list[str] = TRADING_AND_DATA_KINDS) -> DataFrame:
    """Per day D before ``as_of``: distinct owners active in [D - days + 1, D]; days with nobody have no row."""
    owner_days = active_owner_days(activity, kinds)
    by_owner = Window.partitionBy("owner_id").orderBy("dt")
    spans = owner_days.select(
        F.col("dt").alias("start"),
        F.least(F.date_add("dt", days - 1), F.date_sub(F.lead("dt").over(by_owner), 1)).alias("end"),
    )
    events = spans.select(F.col("start").alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.select(F.date_add("end", 1).alias("day"), F.lit(-1).alias("delta")))
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"))
    calendar = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    running = calendar.join(per_day, "day", "left").select(
        "day", F.sum(F.coalesce("delta", F.lit(0))).over(Window.orderBy("day")).alias("count"))
    return (running.where((F.col("count") >= 1) & (F.col("day") < date_literal(as_of)))
            .select(F.col("day").alias("dt"), F.col("count").cast("bigint").alias("count")))


def daily_active_by_kind(activity: DataFrame) -> DataFrame:
    """Per day, distinct owners in each of the six access groups, ascending by day.

    Owners are first reduced to distinct (day, group, owner) rows, so one pass of counts replaces six
    distinct aggregates (which Spark would run through a six-fold row expansion).
    """
    reduced = activity.select("dt", _group_of("access_kind").alias("grp"), "owner_id").distinct()
    counts = [F.count(F.when(F.col("grp") == F.lit(name), F.col("owner_id"))).alias(name) for name, _ in REPORT_GROUPS]
    return reduced.groupBy("dt").agg(*counts).orderBy(F.asc_nulls_last("dt"))


def owners_by_week(activity: DataFrame, as_of: dt.date | str) -> DataFrame:
    """(Monday of ISO week, owner) of each activity row, for weeks before the week of ``as_of``."""
    return (activity.where(F.col("dt") < week_start(date_literal(as_of)))
            .select(week_start(F.col("dt")).alias("dt"), "owner_id"))


def weekly_active_owners(activity: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Distinct (Monday of ISO week, owner) over all kinds, for weeks before the week of ``as_of``."""
    return owners_by_week(activity, as_of).distinct()


def weekly_funded_owners(balances: DataFrame, account_owners: DataFrame, since: str = FUNDED_SINCE) -> DataFrame:
    """Distinct (Monday of ISO week, owner) for owners of an account with equity > 0 that week, from ``since``."""
    funded_weeks = (balances.where((F.col("equity") > 0) & (F.col("asof") >= date_literal(since)))
                    .select("account_id", week_start(F.col("asof")).alias("dt")).distinct())
    return (funded_weeks.join(account_owners.select("account_id", "owner_id"), "account_id", "inner")
            .select("dt", "owner_id").distinct())


def align_weekly_owners(active: DataFrame, funded: DataFrame) -> DataFrame:
    """Each (week, owner) in either input, flagged ``active`` and ``funded`` (a full outer join by union)."""
    both = (active.select("dt", "owner_id", F.lit(True).alias("active"), F.lit(False).alias("funded"))
            .unionByName(funded.select("dt", "owner_id", F.lit(False).alias("active"), F.lit(True).alias("funded"))))
    return both.groupBy("dt", "owner_id").agg(F.bool_or("active").alias("active"), F.bool_or("funded").alias("funded"))


def weekly_activity_and_balance(aligned: DataFrame) -> DataFrame:
    """Per week ascending: active owners, funded owners, and owners that were either."""
    return (aligned.groupBy("dt")
            .agg(F.count_if("active").alias("activity_active"), F.count_if("funded").alias("db_active"),
                 F.count(F.lit(1)).alias("total_active"))
            .orderBy(F.asc_nulls_last("dt")))


def _sketch_key(owner: Column) -> Column:
    """The value a sketch counts for an owner. Sketches skip empty text, but '' is a real owner id here."""
    return F.concat(F.lit("o:"), owner)


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def daily_owner_sketches(activity: DataFrame, kinds: list[str] = TRADING_AND_DATA_KINDS,
                         lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HyperLogLog sketch of the active owners per day: ``dt, sketch``. Sketches of days merge exactly."""
    return (activity.where(F.col("access_kind").isin(kinds) & F.col("owner_id").isNotNull())
            .groupBy("dt").agg(F.hll_sketch_agg(_sketch_key(F.col("owner_id")), lg_k).alias("sketch")))


def rolling_from_sketches(sketches: DataFrame, as_of: dt.date | str, days: int = ROLLING_DAYS) -> DataFrame:
    """Estimated distinct owners over each ``days``-day window ending before ``as_of``, from daily sketches.

    Each day's sketch is merged into the windows it belongs to: at most ``days`` small rows per stored day.
    """
    spread = sketches.select(F.explode(F.sequence("dt", F.date_add("dt", days - 1))).alias("day"), "sketch")
    merged = (spread.where(F.col("day") < date_literal(as_of))
              .groupBy("day").agg(F.hll_union_agg("sketch", True).alias("sketch")))
    return merged.select(F.col("day").alias("dt"), _estimate(F.col("sketch")).alias("count"))


def approx_rolling_active_owners(activity: DataFrame, as_of: dt.date | str, days: int = ROLLING_DAYS,
                                 kinds: list[str] = TRADING_AND_DATA_KINDS, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated rolling distinct owners: one sketch per day, merged over each window."""
    return rolling_from_sketches(daily_owner_sketches(activity, kinds, lg_k), as_of, days)


def approx_daily_active_by_kind(activity: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated daily distinct owners per access group; a group with no owner that day is 0."""
    grp = _group_of("access_kind")
    sketches = [F.hll_sketch_agg(F.when(grp == F.lit(name), _sketch_key(F.col("owner_id"))), lg_k).alias(name)
                for name, _ in REPORT_GROUPS]
    per_day = activity.groupBy("dt").agg(*sketches)
    return per_day.select("dt", *[_estimate(F.col(name)).alias(name) for name, _ in REPORT_GROUPS]).orderBy("dt")


def approx_weekly_activity_and_balance(active: DataFrame, funded: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated weekly active, funded and either owners: per-week sketches, the union merged from both."""
    sides = (active.select("dt", "owner_id", F.lit("a").alias("side"))
             .unionByName(funded.select("dt", "owner_id", F.lit("f").alias("side"))))
    per_side = sides.groupBy("dt", "side").agg(F.hll_sketch_agg(_sketch_key(F.col("owner_id")), lg_k).alias("sketch"))
    per_week = per_side.groupBy("dt").agg(
        F.first(F.when(F.col("side") == "a", F.col("sketch")), ignorenulls=True).alias("a"),
        F.first(F.when(F.col("side") == "f", F.col("sketch")), ignorenulls=True).alias("f"),
        F.hll_union_agg("sketch", True).alias("both"))
    return per_week.select(
        "dt",
        _estimate(F.col("a")).alias("activity_active"),
        _estimate(F.col("f")).alias("db_active"),
        _estimate(F.col("both")).alias("total_active"),
    ).orderBy("dt")


def monthly_active_owners(activity: DataFrame, kinds: list[str] = TRADING_AND_DATA_KINDS) -> DataFrame:
    """Per calendar month of the activity's day: distinct owners of the trading or data APIs, and of any kind.

    One distinct pass over (month, owner, is-API) rows, then one count per month.
    """
    month = F.trunc(F.col("dt"), "month")
    api = F.col("access_kind").isin(kinds)
    reduced = (activity.where(F.col("owner_id").isNotNull())
               .groupBy(month.alias("month"), "owner_id").agg(F.bool_or(api).alias("api")))
    return (reduced.groupBy("month")
            .agg(F.count_if("api").alias("api_owners"), F.count(F.lit(1)).alias("all_owners"))
            .orderBy("month"))


def owner_churn(activity: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per calendar month with activity before ``as_of``: owners active (any kind), owners active that month but not the next (``churned``,
    NULL for the latest month, whose next month has not happened yet), and owners back after at least one
    idle month (``returning``).

    Owners are reduced to distinct active months first; the per-owner window then sees at most one row per
    month, however many requests an owner makes.
    """
    months = (activity.where(F.col("owner_id").isNotNull() & (F.col("dt") < date_literal(as_of)))
              .select(F.trunc(F.col("dt"), "month").alias("month"), "owner_id").distinct())
    by_owner = Window.partitionBy("owner_id").orderBy("month")
    marked = months.select(
        "month",
        (F.lead("month").over(by_owner).isNull()
         | (F.lead("month").over(by_owner) > F.add_months("month", 1))).alias("leaves"),
        (F.lag("month").over(by_owner) < F.add_months("month", -1)).alias("returns"),
    )
    latest = months.agg(F.max("month")).scalar()
    return (marked.groupBy("month")
            .agg(F.count(F.lit(1)).alias("active"),
                 F.count_if("leaves").alias("churned"),
                 F.count_if(F.coalesce("returns", F.lit(False))).alias("returning"))
            .select("month", "active",
                    F.when(F.col("month") < latest, F.col("churned")).alias("churned"), "returning")
            .orderBy("month"))


def funded_idle_owners(activity: DataFrame, funded: DataFrame, weeks: int = 4) -> DataFrame:
    """Per ISO week: owners funded that week who used no trading or data API in any of the ``weeks`` weeks before it.

    Weeks whose look-back begins before the first activity are left out: nothing is known about those days.
    Each active (week, owner) marks the ``weeks`` following weeks as covered (a fixed fan-out of ``weeks`` rows
    per pair); funded pairs without such a mark are the idle ones, found with an anti join.
    """
    active_weeks = (active_owner_days(activity).select(week_start(F.col("dt")).alias("week"), "owner_id").distinct())
    first_day = activity.agg(F.min("dt")).scalar()
    covered = active_weeks.select(
        F.explode(F.sequence(F.date_add("week", 7), F.date_add("week", 7 * weeks), F.expr("interval 7 days")))
        .alias("dt"), "owner_id")
    known = funded.where(F.date_sub("dt", 7 * weeks) >= first_day).select("dt", "owner_id")
    return known.join(covered, ["dt", "owner_id"], "left_anti")


def owner_retention(activity: DataFrame, as_of: dt.date | str, kinds: list[str] = TRADING_AND_DATA_KINDS) -> DataFrame:
    """How many owners who began in one week are active in each later one, up to the last week before ``as_of``.

    Owners are reduced to their weeks first. The weeks in which nobody was active come from the calendar, one row per pair of weeks.
    """
    before = date_literal(as_of)
    weeks = active_owner_days(activity.where(F.col("dt") < before), kinds).select("owner_id", week_start(F.col("dt")).alias("week")).distinct()
    started = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("owner_id")))
    counts = started.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_owners"))
    last = week_start(F.date_sub(before, 1))
    grid = (counts.where(F.col("week") == F.col("cohort_week"))
            .select("cohort_week", F.col("active_owners").alias("cohort_size"),
                    F.explode(F.sequence("cohort_week", last, F.expr("interval 7 days"))).alias("week")))
    return grid.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week", "week", "cohort_size", F.coalesce("active_owners", F.lit(0)).alias("active_owners"))


def onboarding_funnel(owners: DataFrame, keys: DataFrame, activity: DataFrame, funded: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per month in which owners were created: how many there are, and how many of them took each step towards trading at any time before ``as_of``.

    The steps don't require one another. Owners missing from ``owners`` count nowhere.
    """
    def first_day(kinds: list[str]) -> Column:
        return F.min(F.when(F.col("access_kind").isin(kinds), F.col("dt")))

    used = (activity.where(F.col("dt") < F.lit(str(as_of)).cast("date")).groupBy("owner_id")
            .agg(first_day(["paper_v1", "paper_v2"]).alias("paper"), first_day(["live_v1", "live_v2"]).alias("live")))
    steps = (owners.select("owner_id", F.trunc("created_at", "month").alias("month"))
             .join(keys.select("owner_id").distinct().withColumn("key", F.lit(True)), "owner_id", "left")
             .join(used, "owner_id", "left")
             .join(funded.select("owner_id").distinct().withColumn("funded", F.lit(True)), "owner_id", "left"))
    live, has_funds = F.col("live").isNotNull(), F.col("funded").isNotNull()
    return steps.groupBy("month").agg(
        F.count(F.lit(1)).alias("owners"), F.count("key").alias("with_key"), F.count("paper").alias("paper"), F.count("live").alias("live"),
        F.count_if(F.col("paper") < F.col("live")).alias("paper_then_live"), F.count_if(has_funds).alias("funded"),
        F.count_if(live & has_funds).alias("live_and_funded"))
