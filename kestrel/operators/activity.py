"""Key mapping, activity rollups and their audits.

Shuffle notes (a single owner or key may carry a large share of all requests):

* every rollup aggregates before it joins, so a hot key reaches the join as a handful of pre-counted rows;
* joins against the key mapping are left to adaptive execution, which broadcasts the mapping when its
  measured size is small and otherwise splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.keys import is_filled
from kestrel.functions.rules import KEY_ATTRIBUTED_KINDS, OTHER
from kestrel.functions.timefn import REPORTING_ZONE, local_date, stored_date

ACTIVITY_COLUMNS = ["dt", "owner_id", "access_kind", "count"]


def key_mapping(categorised: DataFrame) -> DataFrame:
    """Distinct (key_id, owner_id) pairs with a non-empty key; NULL and '' owners are kept as values."""
    return (categorised.where(is_filled(F.col("key_id")))
            .select("key_id", "owner_id").distinct())


def direct_activity(categorised: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Requests per local day, owner (as made) and kind."""
    return (categorised.groupBy(local_date(F.col("ts"), zone).alias("dt"), "owner_id", "access_kind")
            .agg(F.count(F.lit(1)).alias("count")))


def _key_requests(categorised: DataFrame, zone: str) -> DataFrame:
    """Market-data requests with a key, counted per (local day, key, kind)."""
    return (categorised
            .where(F.col("access_kind").isin(KEY_ATTRIBUTED_KINDS) & is_filled(F.col("key_id")))
            .groupBy(local_date(F.col("ts"), zone).alias("dt"), "key_id", "access_kind")
            .agg(F.count(F.lit(1)).alias("count")))


def key_attributed_activity(categorised: DataFrame, mapping: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Market-data requests attributed to every owner their key maps to, per local day, owner and kind.

    A key without mapping pairs keeps one NULL owner. The request's own owner plays no part.
    """
    return attribute(_key_requests(categorised, zone), mapping)


def active_owners(categorised: DataFrame, mapping: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """The activity table's (dt, owner, kind) without counts, for estimates: rows may repeat, so nothing is aggregated for them.

    Only the days of each key are reduced first, before the mapping gives them their owners.
    """
    day = local_date(F.col("ts"), zone).alias("dt")
    direct = categorised.select(day, "owner_id", "access_kind")
    by_key = (categorised.where(F.col("access_kind").isin(KEY_ATTRIBUTED_KINDS) & is_filled(F.col("key_id")))
              .select(day, "key_id", "access_kind").distinct()
              .join(mapping, "key_id").select("dt", "owner_id", "access_kind"))
    return direct.unionByName(by_key).where(F.col("owner_id").isNotNull())


def activity_rollups(categorised: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Direct counts, per-key market-data counts and key pairs as grouping sets of one aggregation.

    One scan and one shuffle of the requests serve all three; ``split_rollups`` separates them. Write the
    result before splitting it, or the optimizer pushes each branch's filter below the aggregation and the
    requests are read three times.
    """
    kind, key = F.col("access_kind"), F.col("key_id")
    base = categorised.select(
        local_date(F.col("ts"), zone).alias("dt"), "owner_id", "access_kind",
        F.when(kind.isin(KEY_ATTRIBUTED_KINDS) & is_filled(key), key).alias("attr_key"),
        F.when(is_filled(key), key).alias("map_key"),
    )
    sets = [["dt", "owner_id", "access_kind"], ["dt", "attr_key", "access_kind"], ["map_key", "owner_id"]]
    return base.groupingSets(sets, "dt", "owner_id", "access_kind", "attr_key", "map_key").agg(
        F.count(F.lit(1)).alias("count"), F.grouping("owner_id").alias("g_owner"),
        F.grouping("attr_key").alias("g_attr"), F.grouping("map_key").alias("g_map"))


def split_rollups(rolled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(direct counts, per-key counts, key mapping) from ``activity_rollups``."""
    direct = (rolled.where((F.col("g_owner") == 0) & (F.col("g_attr") == 1) & (F.col("g_map") == 1))
              .select("dt", "owner_id", "access_kind", "count"))
    per_key = (rolled.where((F.col("g_owner") == 1) & F.col("attr_key").isNotNull())
               .select("dt", F.col("attr_key").alias("key_id"), "access_kind", "count"))
    mapping = (rolled.where((F.col("g_map") == 0) & F.col("map_key").isNotNull())
               .select(F.col("map_key").alias("key_id"), "owner_id"))
    return direct, per_key, mapping


def attribute(per_key: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per-key counts joined to every owner of the key (NULL owner without pairs), summed per owner."""
    joined = per_key.join(mapping.select("key_id", "owner_id"), "key_id", "left")
    return (joined.groupBy("dt", "owner_id", "access_kind")
            .agg(F.sum("count").cast("bigint").alias("count")))


def union_activity(direct: DataFrame, attributed: DataFrame) -> DataFrame:
    """Distinct union of direct and attributed counts, NULL owners dropped ('' stays)."""
    return (direct.unionByName(attributed).distinct()
            .where(F.col("owner_id").isNotNull())
            .select(*ACTIVITY_COLUMNS))


def build_activity(categorised: DataFrame, mapping: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Distinct union of direct and key-attributed counts, NULL owners dropped ('' stays).

    Equal rows collapse while rows differing only in ``count`` both stay, so (dt, owner, kind) is not unique.
    """
    return union_activity(direct_activity(categorised, zone), key_attributed_activity(categorised, mapping, zone))


def owner_access_summary(categorised: DataFrame, mapping: DataFrame) -> DataFrame:
    """Requests per owner, stored calendar day and kind, a NULL owner filled from the key mapping.

    Every request is joined to each mapping pair of its key (n pairs give n rows); '' owners are not replaced;
    ``other`` requests drop; the NULL-owner group stays. Requests are pre-counted per (key, owner, day, kind)
    so the join sees one row per group. Groups without a key have no pairs and go round the join, where they would all meet
    in one partition.
    """
    pre = (categorised.where(F.col("access_kind") != F.lit(OTHER))
           .groupBy("key_id", "owner_id", stored_date(F.col("ts")).alias("dt"), "access_kind")
           .agg(F.count(F.lit(1)).alias("n")))
    pairs = mapping.select("key_id", F.col("owner_id").alias("mapped_owner"))
    keyed = is_filled(F.col("key_id"))
    joined = pre.where(keyed).join(pairs, "key_id", "left").unionByName(pre.where(~keyed), allowMissingColumns=True)
    return (joined.groupBy(F.coalesce(F.col("owner_id"), F.col("mapped_owner")).alias("owner_id"), "dt", "access_kind")
            .agg(F.sum("n").cast("bigint").alias("count")))


def activity_duplicate_groups(activity: DataFrame) -> DataFrame:
    """(dt, owner, kind) groups with several count rows, with their counts ascending."""
    return (activity.groupBy("dt", "owner_id", "access_kind")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_list("count")).alias("counts"))
            .where(F.col("row_count") >= 2))


def unattributed_key_requests(categorised: DataFrame, mapping: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Market-data requests per local day and kind, and those whose key maps to no real owner."""
    attributed = (mapping.where(is_filled(F.col("owner_id"))).select("key_id").distinct()
                  .withColumn("attributed", F.lit(True)))
    per_key = _key_requests(categorised, zone).join(attributed, "key_id", "left")
    loose = F.col("attributed").isNull()
    return (per_key.groupBy("dt", "access_kind")
            .agg(F.sum("count").cast("bigint").alias("requests"),
                 F.coalesce(F.sum(F.when(loose, F.col("count"))), F.lit(0)).cast("bigint").alias("unattributed"),
                 F.count(F.when(loose, F.col("key_id"))).alias("keys")))


def owner_activity_profile(activity: DataFrame) -> DataFrame:
    """Per owner: first and last active day, number of active days, kinds used (ascending)."""
    return (activity.groupBy("owner_id")
            .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                 F.count_distinct("dt").alias("active_days"),
                 F.sort_array(F.collect_set("access_kind")).alias("kinds")))


def in_day_folders(requests: DataFrame, first_day: Column) -> DataFrame:
    """Leave out the ``day`` folders (local dates) before ``first_day``, if the requests are kept in such folders.

    This spares reading them; a filter on the time alone would open every file.
    """
    return requests.where(first_day.isNull() | (F.col("day") >= first_day)) if "day" in requests.columns else requests


def after_last_day(categorised: DataFrame, activity: DataFrame) -> DataFrame:
    """Requests strictly after 00:00 of the day after the activity table's last day (all when it is empty).

    The bound is a scalar subquery, so it reaches the scan as a pushed filter, and its folders if there are any: that midnight still belongs to
    the last day in zones west of Greenwich.
    """
    last = activity.agg(F.max("dt")).scalar()
    bound = F.date_add(last, 1).cast("timestamp_ntz")
    return in_day_folders(categorised, last).where(bound.isNull() | (F.col("ts") > bound))


def from_local_day(categorised: DataFrame, first_day: Column, zone: str = REPORTING_ZONE) -> DataFrame:
    """Requests whose local date is on or after ``first_day``."""
    return in_day_folders(categorised, first_day).where(first_day.isNull() | (local_date(F.col("ts"), zone) >= first_day))


def key_usage_summary(categorised: DataFrame) -> DataFrame:
    """Per API key (as recovered): first and last request, requests, real owners seen and kinds used.

    Requests are first reduced per (key, owner, kind), so a heavily used key reaches the final grouping as a
    few rows.
    """
    keyed = categorised.where(is_filled(F.col("key_id")))
    per_pair = keyed.groupBy("key_id", "owner_id", "access_kind").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("key_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("n").cast("bigint").alias("requests"),
        F.count_distinct(F.when(is_filled(F.col("owner_id")), F.col("owner_id"))).alias("owners"),
        F.sort_array(F.collect_set("access_kind")).alias("kinds"))


def key_lifecycle(keys: DataFrame, categorised: DataFrame, as_of: str) -> DataFrame:
    """One row per registered key with its first and last use before ``as_of`` and its uses at or after revocation.

    Equal times of a key are counted before the registry is joined.
    """
    counted = (categorised.where((F.col("ts") < F.lit(as_of).cast("timestamp_ntz")) & is_filled(F.col("key_id")))
              .groupBy("key_id", "ts").agg(F.count(F.lit(1)).alias("n")))
    uses = (keys.select("key_id", "revoked_at").join(counted, "key_id")
            .groupBy("key_id").agg(F.min("ts").alias("first_use"), F.max("ts").alias("last_use"), F.sum("n").alias("uses"),
                                   F.sum(F.when(F.col("ts") >= F.col("revoked_at"), F.col("n"))).alias("late")))
    return keys.join(uses, "key_id", "left").select(
        "key_id", "owner_id", "created_at", "first_use", "last_use", "revoked_at",
        F.date_diff(F.col("first_use").cast("date"), F.col("created_at").cast("date")).alias("days_to_first_use"),
        F.coalesce("uses", F.lit(0)).alias("uses"), F.coalesce("late", F.lit(0)).alias("uses_after_revocation"))
