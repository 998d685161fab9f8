"""Categorising and activity jobs over the request table.

Each function takes the session and the folder of landed tables, and returns the job's result. Jobs that
write take an optional warehouse folder; without one they write into a new folder under the session's
scratch root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.logline import written_number
from kestrel.functions.rules import classify
from kestrel.functions.timefn import stored_date
from kestrel.operators import activity as act
from kestrel.operators import categorise as cat
from kestrel.operators.quantiles import group_quantiles
from kestrel.plans.common import inputs, today, warehouse
from kestrel.sources import warehouse as wh
from kestrel.sources.tables import HTTP_COLUMNS

CATEGORISED_SCHEMA = "ts timestamp_ntz, path string, owner_id string, key_id string, access_kind string"
ACTIVITY_SCHEMA = "dt date, owner_id string, access_kind string, count bigint"
MAPPING_SCHEMA = "key_id string, owner_id string"


def categorised_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-rebuild categorised rows, computed from the request table."""
    return cat.categorise_full(inputs(spark, data_dir).http_logs)


def key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-to-owner pairs of the full-rebuild categorised rows."""
    return act.key_mapping(categorised_requests(spark, data_dir))


def activity_rows(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The activity table's rows, computed from the request table with the mapping built from it.

    The three rollups come from one scan of the requests, staged in the warehouse's scratch space.
    """
    store = warehouse(spark, "activity", warehouse_dir)
    rolled = wh.stage(act.activity_rollups(categorised_requests(spark, data_dir)), store.scratch("rollups"))
    direct, per_key, mapping = act.split_rollups(rolled)
    return act.union_activity(direct, act.attribute(per_key, mapping))


# ---- categorising -------------------------------------------------------------------------------------------

def recover_api_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with the caller's key recovered from the body on market-data proxy paths."""
    return cat.recover_api_keys(inputs(spark, data_dir).http_logs)


def classify_paths_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request path labelled by the eight prefix rules of the full rebuild."""
    return cat.label_paths(inputs(spark, data_dir).http_logs, "full")


def classify_paths_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request path labelled by the nine prefix rules of the incremental load."""
    return cat.label_paths(inputs(spark, data_dir).http_logs, "incremental")


def classify_paths_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request path labelled by the eighteen substring patterns of the detailed categoriser."""
    return cat.label_paths(inputs(spark, data_dir).http_logs, "pattern")


def path_label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths on which the three rule sets disagree, with how many requests each carries."""
    return cat.path_label_comparison(inputs(spark, data_dir).http_logs)


def broker_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose path contains ``brokerapi`` (case-sensitive), all columns unchanged."""
    logs = inputs(spark, data_dir).http_logs
    return logs.where(F.col("path").contains("brokerapi")).select(*HTTP_COLUMNS)


def categorise_logs(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the categorised table: requests since 2019, keys recovered, eight prefix rules, identified only."""
    store = warehouse(spark, "categorise_logs", warehouse_dir)
    rows = categorised_requests(spark, data_dir)
    return wh.replace_table(rows, store.path("categorised"))


def append_new_requests(logs: DataFrame, target_path: str, staging_dir: str) -> DataFrame:
    """Append requests newer than the categorised table's latest ``ts`` (all when it is missing or empty).

    Labels use the incremental rule set; only identified requests are kept. Rows at or before the latest time,
    late ones included, are skipped. The new rows are staged before the append, so the filter is evaluated
    once against the table as it was; an immediate rerun appends nothing. Requests kept in ``day`` folders by local date are read from the
    latest time's folder on. Returns the appended rows.
    """
    spark = logs.sparkSession
    if wh.exists(spark, target_path):
        latest = spark.read.schema(CATEGORISED_SCHEMA).parquet(target_path).agg(F.max("ts")).scalar()
        # A local date may be one day behind the stored one.
        fresh = act.in_day_folders(logs, F.date_sub(latest.cast("date"), 1)).where(latest.isNull() | (F.col("ts") > latest))
    else:
        fresh = logs
    rows = cat.categorise(fresh, "incremental", identified_only=True)
    staged = wh.stage(rows, staging_dir)
    wh.append_rows(staged, target_path)
    return staged


def categorise_and_count(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Label every request after 2022-03-14 with the detailed patterns, store it, and count per day.

    Both tables are partitioned by day and rewritten per day, so a rerun replaces rather than doubles.
    Returns the counts: requests per stored calendar day, owner and kind.
    """
    store = warehouse(spark, "categorise_and_count", warehouse_dir)
    labelled = cat.categorise_detailed(inputs(spark, data_dir).http_logs)
    return write_labelled_and_counts(labelled, store)


def write_labelled_and_counts(labelled: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Rewrite the days present in ``labelled`` in the labelled table and in the daily counts table.

    Requests are read and labelled once: they are staged clustered by day, and both tables come from that copy. Returns the counts.
    """
    dated = labelled.withColumn("day", F.col("ts").cast("date")).hint("rebalance", "day")
    rows = wh.stage(dated, store.scratch("labelled"))
    counts = wh.stage(cat.daily_access_counts(rows.drop("day")), store.scratch("daily_counts"))
    wh.replace_partitions(rows, store.path("labelled"), ["day"], rebalance=False)
    wh.replace_partitions(counts.withColumn("day", F.col("dt")), store.path("daily_counts"), ["day"])
    return counts


def backfill_categorised_days(spark: SparkSession, data_dir: str, first_day: str, last_day: str,
                              warehouse_dir: str | None = None) -> DataFrame:
    """Re-label a range of stored-calendar days with the detailed patterns, replacing only those days.

    Days of the range without any request are emptied in both tables, so every day of the range ends up
    exactly as recomputed. Returns the labelled rows of the range, one per input request.
    """
    store = warehouse(spark, "backfill_categorised_days", warehouse_dir)
    logs = inputs(spark, data_dir).http_logs
    day = F.col("ts").cast("date")
    in_range = logs.where((day >= F.lit(first_day).cast("date")) & (day <= F.lit(last_day).cast("date")))
    labelled = cat.categorise_detailed(in_range)
    counts = write_labelled_and_counts(labelled, store)
    present = {r.dt for r in counts.select("dt").distinct().collect()}
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    empty = {"labelled": CATEGORISED_SCHEMA, "daily_counts": "dt date, owner_id string, access_kind string, count bigint"}
    for offset in range((last - first).days + 1):
        missing = first + dt.timedelta(days=offset)
        if missing in present:
            continue
        for table, schema in empty.items():
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{store.path(table)}/day={missing}")
    days = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return store.read("labelled").where(days).select(*cat.CATEGORISED_COLUMNS)


# ---- mapping and activity -----------------------------------------------------------------------------------

def build_key_mapping(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the key-to-owner mapping (many-to-many) and replace the mapping table."""
    store = warehouse(spark, "build_key_mapping", warehouse_dir)
    return wh.replace_table(key_pairs(spark, data_dir), store.path("key_mapping"))


def direct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per New York day, owner (as made) and kind."""
    return act.direct_activity(categorised_requests(spark, data_dir))


def key_attributed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-data requests attributed to owners through their keys, per New York day, owner and kind."""
    categorised = categorised_requests(spark, data_dir)
    return act.key_attributed_activity(categorised, act.key_mapping(categorised))


def build_activity(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the activity table (distinct union of direct and key-attributed counts) and replace it."""
    store = warehouse(spark, "build_activity", warehouse_dir)
    return wh.replace_table(activity_rows(spark, data_dir), store.path("activity"))


def rebuild_tables(requests: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Rebuild the categorised requests, the key mapping and the activity table from the requests; returns the activity."""
    categorised = wh.replace_table(cat.categorise_full(requests), store.path("categorised"))
    rolled = wh.stage(act.activity_rollups(categorised), store.scratch("rollups"))
    direct, per_key, pairs = act.split_rollups(rolled)
    mapping = wh.replace_table(pairs, store.path("key_mapping"))
    return wh.replace_table(act.union_activity(direct, act.attribute(per_key, mapping)), store.path("activity"))


def owner_access_summary(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Requests per owner (filled from the key mapping), stored calendar day and kind; writes the summary."""
    store = warehouse(spark, "owner_access_summary", warehouse_dir)
    categorised = categorised_requests(spark, data_dir)
    summary = act.owner_access_summary(categorised, act.key_mapping(categorised))
    return wh.replace_table(summary, store.path("owner_access_summary"))


def activity_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity groups (day, owner, kind) that carry more than one count row."""
    return act.activity_duplicate_groups(activity_rows(spark, data_dir))


def unattributed_key_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-data requests per New York day and kind whose key maps to no real owner."""
    categorised = categorised_requests(spark, data_dir)
    return act.unattributed_key_requests(categorised, act.key_mapping(categorised))


def owner_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: first and last active day, active days and the access kinds used."""
    return act.owner_activity_profile(activity_rows(spark, data_dir))


def key_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per API key: first and last request, request count, real owners seen and access kinds used."""
    return act.key_usage_summary(categorised_requests(spark, data_dir))


def latency_by_kind(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Handling times of requests per stored calendar day and access kind: how many were measured, their median, 95th percentile and maximum."""
    store = warehouse(spark, "latency_by_kind", warehouse_dir)
    logs = inputs(spark, data_dir).http_logs
    timed = logs.select(stored_date(F.col("ts")).alias("dt"), classify("path", "pattern").alias("access_kind"),
                        written_number(F.col("elapsed")).alias("ms"))
    counts = wh.stage(timed.groupBy("dt", "access_kind", "ms").agg(F.count(F.lit(1)).alias("times")), store.scratch("times"))
    totals = counts.groupBy("dt", "access_kind").agg(F.sum("times").alias("requests"), F.max("ms").alias("max_ms"))
    middle = group_quantiles(counts, ["dt", "access_kind"], "ms", {"median_ms": 50, "p95_ms": 95}, store.scratch("latency"), "times")
    return totals.join(middle, ["dt", "access_kind"], "left").select(
        "dt", "access_kind", "requests", F.coalesce("measured", F.lit(0)).alias("measured"), "median_ms", "p95_ms", "max_ms")


def key_lifecycle(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per registered key: creation, first and last use before ``as_of`` (default: today), revocation, and uses since then."""
    return act.key_lifecycle(inputs(spark, data_dir).access_keys, categorised_requests(spark, data_dir), as_of or today())


def write_activity(rows: DataFrame, path: str) -> None:
    """Replace an activity table with ``rows``, kept in folders by day so that later jobs can rewrite single days."""
    wh.replace_table(rows.withColumn("day", F.col("dt")).hint("rebalance", "day"), path, ["day"])


def stored_activity(spark: SparkSession, path: str) -> DataFrame:
    """An activity table as ``write_activity`` keeps it, with its ``day`` folders as a column."""
    return spark.read.schema(f"{ACTIVITY_SCHEMA}, day date").parquet(path)


def append_activity(categorised: DataFrame, mapping: DataFrame, target_path: str, staging_dir: str) -> DataFrame:
    """Append activity for requests after 00:00 of the day after the activity table's last day.

    The key mapping is used as it stands. Rows of the last day that arrive later are not revisited; use
    ``recompute_activity`` or ``plans.landing`` for that. Returns the appended rows.
    """
    fresh = act.after_last_day(categorised, stored_activity(categorised.sparkSession, target_path))
    staged = wh.stage(act.build_activity(fresh, mapping), staging_dir)
    wh.append_rows(staged.withColumn("day", F.col("dt")), target_path, ["day"])
    return staged


def recompute_activity(categorised: DataFrame, mapping: DataFrame, target_path: str, staging_dir: str) -> DataFrame:
    """Refresh the activity table from its last day on: replace those days by what all requests say now.

    Only requests and activity from the last day on are read or written, and running it again gives the same table. Returns the whole
    table.
    """
    spark = categorised.sparkSession
    last = stored_activity(spark, target_path).agg(F.max("day")).first()[0]
    rebuilt = wh.stage(act.build_activity(act.from_local_day(categorised, F.lit(last).cast("date")), mapping), staging_dir)
    wh.replace_days(rebuilt.withColumn("day", F.col("dt")), target_path, [last] if last else [])
    return stored_activity(spark, target_path).drop("day")
