"""Structured Streaming versions of the incremental jobs.

Each job reads its source as a stream, keeps its progress in a checkpoint folder, and writes so that a
restart neither skips nor repeats input: either through the file sink (whose commit log makes output
exactly-once) or through ``foreachBatch`` writes that replace the partition of their own batch id, which
makes a replayed batch idempotent. The functions run until all available input is processed
(``availableNow``) and return the maintained table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.keys import is_filled
from kestrel.functions.rules import TRADING_AND_DATA_KINDS
from kestrel.functions.timefn import REPORTING_ZONE, local_date
from kestrel.operators import categorise as cat
from kestrel.operators import logs as lg
from kestrel.operators import market as mk
from kestrel.operators import reports as rep
from kestrel.sources import warehouse as wh


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _by_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of a table; a replayed batch rewrites the same partition."""
    wh.replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written per batch; a batch without rows leaves no file, so the schema is never inferred."""
    if not wh.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# The batch id of merged rows. No batch has it, so a batch that is delivered again never replaces them, and all count as later.
MERGED = -1
PAIRS_SCHEMA = "key_id string, owner_id string, batch_id bigint"
COUNTS_SCHEMA = "dt date, owner_id string, access_kind string, count bigint, batch_id bigint"


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest count of each group in a table of updates."""
    return (_read_batches(spark, path, COUNTS_SCHEMA).groupBy("dt", "owner_id", "access_kind")
            .agg(F.max_by("count", "batch_id").alias("count")))


def compact_state(spark: SparkSession, store: wh.Warehouse) -> None:
    """Merge what ``key_mapping_stream`` and ``direct_activity_stream`` have stored per batch into one piece each.

    Run it while the streams are stopped; they go on from there. The merged rows replace the old pieces only when all are written, so a merge
    that stops part-way is simply run again. The last batch before it may still be delivered once more: its pairs are known by then, and its counts
    are those already merged.
    """
    merged = {"key_mapping": lambda path: _read_batches(spark, path, PAIRS_SCHEMA).drop("batch_id"),
              "direct_activity_updates": lambda path: latest_counts(spark, path)}
    for name, rows in merged.items():
        path = store.path(name)
        wh.recover_table(spark, path)
        if wh.exists(spark, path):
            wh.replace_table(rows(path).withColumn("batch_id", F.lit(MERGED).cast("bigint")), path, ["batch_id"])


def categorise_stream(requests: DataFrame, store: wh.Warehouse, rule_set: str = "incremental") -> DataFrame:
    """Categorise every arriving request (however late) into ``categorised``; exactly-once via the file sink."""
    rows = cat.categorise(requests, rule_set, identified_only=True)
    _run(rows.writeStream.format("parquet").option("path", store.path("categorised"))
         .option("checkpointLocation", store.path("_checkpoints/categorised")))
    return requests.sparkSession.read.parquet(store.path("categorised"))


def key_mapping_stream(requests: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Add each (key, owner) pair the first time it is seen; pairs are never removed.

    Each batch reduces its rows to distinct pairs (combined map-side, so a key carrying most requests costs
    no more than others), drops pairs already stored by earlier batches, and writes the rest under its
    batch id.
    """
    spark = requests.sparkSession
    path = store.path("key_mapping")
    wh.recover_table(spark, path)
    pairs = cat.categorise_full(requests).where(is_filled(F.col("key_id"))).select("key_id", "owner_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = _read_batches(spark, path, PAIRS_SCHEMA).where(F.col("batch_id") < batch_id)
        fresh = batch.distinct().join(known, (batch["key_id"] == known["key_id"])
                                      & batch["owner_id"].eqNullSafe(known["owner_id"]), "left_anti")
        _by_batch(fresh, path, batch_id)

    _run(pairs.writeStream.foreachBatch(apply).option("checkpointLocation", store.path("_checkpoints/key_mapping")))
    return _read_batches(spark, path, PAIRS_SCHEMA).drop("batch_id")


def direct_activity_stream(requests: DataFrame, store: wh.Warehouse, zone: str = REPORTING_ZONE) -> DataFrame:
    """Keep requests per local day, owner and kind current; late rows update their own day.

    Each batch writes the groups it changed (update mode) under its batch id; the current table is the
    latest count of each group.
    """
    counts = (cat.categorise_full(requests)
              .groupBy(local_date(F.col("ts"), zone).alias("dt"), "owner_id", "access_kind")
              .agg(F.count(F.lit(1)).alias("count")))
    path = store.path("direct_activity_updates")
    wh.recover_table(requests.sparkSession, path)
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(lambda batch, batch_id: _by_batch(batch, path, batch_id))
         .option("checkpointLocation", store.path("_checkpoints/direct_activity")))
    return latest_counts(requests.sparkSession, path)


ROLLING_STATE = {
    "owner_days": "dt date, owner_id string, batch_id bigint",
    "key_days": "dt date, key_id string, batch_id bigint",
    "key_owners": "key_id string, owner_id string, batch_id bigint",
}


def _state(spark: SparkSession, store: wh.Warehouse, name: str, below: int | None = None) -> DataFrame:
    df = _read_batches(spark, store.path(name), ROLLING_STATE[name])
    if below is not None:
        df = df.where(F.col("batch_id") < below)
    return df.drop("batch_id")


def _active_pairs(owner_days: DataFrame, key_days: DataFrame, key_owners: DataFrame) -> DataFrame:
    attributed = key_days.join(key_owners.where(F.col("owner_id").isNotNull()), "key_id").select("dt", "owner_id")
    return owner_days.unionByName(attributed)


def rolling_stream(requests: DataFrame, store: wh.Warehouse, as_of: str, days: int = rep.ROLLING_DAYS,
                   zone: str = REPORTING_ZONE) -> DataFrame:
    """Keep the rolling count of API-active owners current as requests arrive, late ones included.

    State kept per batch: owner-days of direct trading or data activity, key-days of data requests, and key
    owners. A batch can only raise counts of days from its earliest new active day to 29 days after its
    latest, so only that range is recomputed and replaced in the ``rolling_counts`` table, which holds one row per
    day. Those counts need every owner active from 29 days before the range to its end, whichever batch brought them.
    """
    spark = requests.sparkSession
    categorised = cat.categorise_full(requests)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ts", "owner_id", "key_id", "access_kind", local_date(F.col("ts"), zone).alias("dt"))
        owner_days = (rows.where(F.col("access_kind").isin(TRADING_AND_DATA_KINDS) & F.col("owner_id").isNotNull())
                      .select("dt", "owner_id").distinct())
        key_days = (rows.where((F.col("access_kind") == "data") & is_filled(F.col("key_id")))
                    .select("dt", "key_id").distinct())
        key_owners = rows.where(is_filled(F.col("key_id"))).select("key_id", "owner_id").distinct()
        for name, df in [("owner_days", owner_days), ("key_days", key_days), ("key_owners", key_owners)]:
            _by_batch(df, store.path(name), batch_id)
        all_key_days = _state(spark, store, "key_days")
        all_key_owners = _state(spark, store, "key_owners")
        touched = (owner_days
                   .unionByName(key_days.join(all_key_owners.where(F.col("owner_id").isNotNull()), "key_id")
                                .select("dt", "owner_id"))
                   .unionByName(all_key_days.join(key_owners.where(F.col("owner_id").isNotNull()), "key_id")
                                .select("dt", "owner_id")))
        lo, hi = touched.agg(F.min("dt"), F.max("dt")).first()
        if lo is None:
            return
        pairs = _active_pairs(_state(spark, store, "owner_days"), all_key_days, all_key_owners)
        window_pairs = pairs.where(F.col("dt").between(F.date_sub(F.lit(lo), days - 1), F.date_add(F.lit(hi), days - 1)))
        fresh = rep.rolling_active_owners(window_pairs.withColumn("access_kind", F.lit("data")),
                                          "9999-12-31", days)
        fresh = fresh.where(F.col("dt").between(F.lit(lo), F.date_add(F.lit(hi), days - 1)))
        counts_path = store.path("rolling_counts")
        old = _read_batches(spark, counts_path, "dt date, count bigint")
        kept = old.where(~F.col("dt").between(F.lit(lo), F.date_add(F.lit(hi), days - 1)))
        wh.replace_table(kept.unionByName(fresh).coalesce(1), counts_path)

    _run(categorised.writeStream.foreachBatch(apply)
         .option("checkpointLocation", store.path("_checkpoints/rolling")))
    counts = _read_batches(spark, store.path("rolling_counts"), "dt date, count bigint")
    return counts.where(F.col("dt") < F.lit(as_of).cast("date"))


def ingest_stream(lines: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Ingest archive lines arriving a whole file at a time: reject bad files whole (quarantined with their
    reason), keep broker-API requests of accepted files. Each batch writes under its batch id."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        stats = wh.stage(lg.file_stats(lg.parse(batch)), store.scratch(f"file_stats-{batch_id}"))
        rejected = lg.rejected_files(stats)
        _by_batch(rejected, store.path("rejected_files"), batch_id)
        candidates = lg.may_mention(batch, lg.BROKER_NEEDLE)
        rows = lg.broker_only(lg.request_fields(
            lg.accepted_lines(candidates, wh.broadcast_if_small(rejected.select("file")))))
        _by_batch(rows.select("file", "line_no", *lg.REQUEST_COLUMNS), store.path("requests"), batch_id)

    _run(lines.writeStream.foreachBatch(apply).option("checkpointLocation", store.path("_checkpoints/ingest")))
    spark = lines.sparkSession
    schema = ("file string, line_no bigint, path string, owner_id string, acc_id string, elapsed string, "
              "method string, query string, key_id string, correspondent string, body string, "
              "ts timestamp_ntz, env string, batch_id bigint")
    return _read_batches(spark, store.path("requests"), schema).drop("batch_id")


def bar_load_stream(responses: DataFrame, stored: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Apply response pages as they land: each batch adds bars for keys not yet stored, earliest fetch first.

    ``stored`` is the bar table as it was before the stream started; bars added by earlier batches are read
    from ``bars``. A replayed batch sees only earlier batches' bars, so it rewrites the same rows.
    """
    spark = responses.sparkSession
    schema = ("asof date, symbol string, open decimal(38,10), high decimal(38,10), low decimal(38,10), "
              "close decimal(38,10), volume decimal(38,10), batch_id bigint")

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = _read_batches(spark, store.path("bars"), schema).where(F.col("batch_id") < batch_id)
        current = stored.unionByName(earlier.drop("batch_id"))
        _by_batch(mk.bars_to_add(mk.explode_bars(batch), current, batch), store.path("bars"), batch_id)

    _run(responses.writeStream.foreachBatch(apply).option("checkpointLocation", store.path("_checkpoints/bars")))
    return _read_batches(spark, store.path("bars"), schema).drop("batch_id")
