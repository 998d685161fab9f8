"""Landing archive days in the categorised table, with the activity of every day they touch.

Requests arrive up to days after they were made. The categorised table is kept in folders by local date and, below, by the archive day that
brought the rows. Landing an archive day again replaces its own folders, and a touched date is rebuilt from its folders alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timefn import local_date
from kestrel.operators import activity as act
from kestrel.operators import categorise as cat
from kestrel.plans.activity import CATEGORISED_SCHEMA, MAPPING_SCHEMA, stored_activity, write_activity
from kestrel.plans.ingest import accepted_requests, staged_file_stats
from kestrel.sources import warehouse as wh

FOLDERS = ["day", "landed"]


def categorised_lines(lines: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Categorised requests of the accepted files with their local date (``day``) and archive day (``landed``), written to scratch space."""
    requests = accepted_requests(lines, staged_file_stats(lines, store)).withColumnRenamed("day", "landed")
    rows = cat.categorise_full(requests, extra=("landed",))
    return wh.stage(rows.withColumn("day", local_date(F.col("ts"))).hint("rebalance", "day"), store.scratch("categorised"))


def stored_requests(spark: SparkSession, store: wh.Warehouse) -> DataFrame:
    """The categorised table with its folders as columns."""
    return store.read("categorised", f"{CATEGORISED_SCHEMA}, day date, landed date")


def start_history(lines: DataFrame, store: wh.Warehouse) -> None:
    """Fill the categorised table, the key mapping and the activity table from the archive lines of a first load."""
    wh.replace_table(categorised_lines(lines, store), store.path("categorised"), FOLDERS)
    loaded = stored_requests(lines.sparkSession, store)
    mapping = wh.replace_table(act.key_mapping(loaded), store.path("key_mapping"))
    write_activity(act.build_activity(loaded, mapping), store.path("activity"))


def land_requests(lines: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Add the lines of new archive days to the categorised table and rebuild the activity of the dates that they touch.

    Files are accepted or rejected whole, and the key mapping is used as it stands. Dates without a new request keep their activity. A stop
    part-way is mended by landing the same lines again, which otherwise changes nothing. Returns the activity of the touched dates.
    """
    spark = lines.sparkSession
    landed = categorised_lines(lines, store)
    # One row per date, so the dates become a filter on folders.
    touched = [r.day for r in landed.select("day").distinct().collect()]
    wh.replace_partitions(landed, store.path("categorised"), FOLDERS, rebalance=False)
    rows = stored_requests(spark, store).where(F.col("day").isin(touched))
    rebuilt = wh.stage(act.build_activity(rows, store.read("key_mapping", MAPPING_SCHEMA)), store.scratch("activity"))
    wh.replace_days(rebuilt.withColumn("day", F.col("dt")), store.path("activity"), touched)
    return stored_activity(spark, store.path("activity")).where(F.col("day").isin(touched)).drop("day")
