"""Categorising requests: recover API keys, label access kinds, keep identified requests.

All of these are narrow transforms (no shuffle) except the per-path reports, which aggregate by path first
and label each distinct path once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.keys import is_filled, recovered_key
from kestrel.functions.rules import classify
from kestrel.functions.timefn import stored_date, ts_literal

CATEGORISED_COLUMNS = ["ts", "path", "owner_id", "key_id", "access_kind"]

# Lower time bounds of the categorisers: the full rebuild keeps requests from 2019 on (inclusive), the
# detailed categoriser those strictly after 2022-03-14 00:00.
FULL_REBUILD_SINCE = "2019-01-01 00:00:00"
DETAILED_SINCE = "2022-03-14 00:00:00"


def recover_api_keys(logs: DataFrame) -> DataFrame:
    """Every request with ``key_id`` recovered from the body on market-data proxy paths."""
    return logs.select(
        "ts", "path", "owner_id",
        recovered_key(F.col("path"), F.col("key_id"), F.col("body")).alias("key_id"),
        "body",
    )


def since(df: DataFrame, cutoff: str, inclusive: bool, column: str = "ts") -> DataFrame:
    """Rows at or after (``inclusive``) or strictly after a fixed UTC wall-clock time."""
    bound = ts_literal(cutoff)
    return df.where(F.col(column) >= bound if inclusive else F.col(column) > bound)


def identified(df: DataFrame) -> Column:
    """A request is identified when its owner or its (recovered) key is neither NULL nor ''."""
    return is_filled(F.col("owner_id")) | is_filled(F.col("key_id"))


def categorise(logs: DataFrame, rule_set: str = "full", identified_only: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Label requests: ``ts, path, owner_id, key_id, access_kind``, and any ``extra`` columns unchanged.

    ``rule_set`` is ``full``, ``incremental`` or ``pattern``. With ``identified_only`` requests without owner
    and key are dropped; the key is checked after recovery.
    """
    out = logs.select(
        "ts", "path", "owner_id",
        recovered_key(F.col("path"), F.col("key_id"), F.col("body")).alias("key_id"),
        classify("path", rule_set).alias("access_kind"),
        *extra,
    )
    if identified_only:
        out = out.where(identified(out))
    return out


def categorise_full(logs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The full rebuild: requests since 2019, eight prefix rules, identified requests only."""
    return categorise(since(logs, FULL_REBUILD_SINCE, inclusive=True), "full", identified_only=True, extra=extra)


def categorise_detailed(logs: DataFrame) -> DataFrame:
    """The detailed categoriser: requests after 2022-03-14, eighteen patterns, every request kept."""
    return categorise(since(logs, DETAILED_SINCE, inclusive=False), "pattern", identified_only=False)


def daily_access_counts(labelled: DataFrame) -> DataFrame:
    """Requests per calendar day of ``ts`` as stored, owner and kind; NULL and '' owners are their own groups."""
    return (labelled.groupBy(stored_date(F.col("ts")).alias("dt"), "owner_id", "access_kind")
            .agg(F.count(F.lit(1)).alias("count")))


def label_paths(logs: DataFrame, rule_set: str) -> DataFrame:
    """Each distinct path (NULL included) with its access kind."""
    return logs.select("path").distinct().select("path", classify("path", rule_set).alias("access_kind"))


def path_label_comparison(logs: DataFrame) -> DataFrame:
    """Paths whose full, incremental and pattern labels are not all equal, with their request counts."""
    per_path = logs.groupBy("path").agg(F.count(F.lit(1)).alias("requests"))
    labelled = per_path.select(
        "path",
        classify("path", "full").alias("full_label"),
        classify("path", "incremental").alias("incremental_label"),
        classify("path", "pattern").alias("pattern_label"),
        "requests",
    )
    return labelled.where((F.col("full_label") != F.col("incremental_label"))
                          | (F.col("full_label") != F.col("pattern_label")))
