"""Log-archive jobs: pending days, line quarantine, file reports, and the incremental ingest itself.

The archive is given as a DataFrame of ``file, line_no, line`` (see ``kestrel.sources.archive`` for reading
gzip objects into that shape); the landed ``log_lines`` table is such a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import freshness
from kestrel.operators import logs as lg
from kestrel.operators import market as mk
from kestrel.operators import service
from kestrel.operators.quantiles import group_quantiles
from kestrel.plans.common import broadcast_if_small, inputs, warehouse
from kestrel.plans.market import stored_bars
from kestrel.sources import archive
from kestrel.sources import warehouse as wh
from kestrel.sources.tables import SCHEMAS

CHECKPOINT_SCHEMA = "ts timestamp_ntz"
REQUESTS_SCHEMA = f"{SCHEMAS['http_logs']}, day date"


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.parse(inputs(spark, data_dir).log_lines)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive line holding a non-blank character, unchanged."""
    return lg.non_blank_lines(inputs(spark, data_dir).log_lines)


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-blank line split into timestamp, kind and JSON text, with its validity."""
    return lg.parsed_lines(_parsed(spark, data_dir))


def invalid_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: each line that fails to parse, with the first failing check."""
    return lg.invalid_lines(_parsed(spark, data_dir))


def rejected_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a load rejects whole: at least one invalid line."""
    return lg.rejected_files(lg.file_stats(_parsed(spark, data_dir))).drop("reason")


def log_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: line counts, parse failures, acceptance and events outside the folder day."""
    return lg.file_stats(_parsed(spark, data_dir)).select(
        "file", "day", "line_count", "blank_lines", "bad_lines", "accepted", "early_lines", "future_lines")


def staged_file_stats(lines: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Per-file statistics of an archive, written to the store's scratch space (one small row per file)."""
    return wh.stage(lg.file_stats(lg.parse(lines)), store.scratch("file_stats"))


def accepted_requests(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """Request rows of every valid line of the accepted files, given their staged statistics."""
    rejected = broadcast_if_small(lg.rejected_files(stats).select("file"))
    return lg.request_fields(lg.accepted_lines(lines, rejected))


def accepted_broker_requests(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """Broker-API request rows of the accepted files. Lines that cannot mention the broker API are dropped by
    a substring test before their JSON is parsed; the path filter after parsing keeps the result exact."""
    return lg.broker_only(accepted_requests(lg.may_mention(lines, lg.BROKER_NEEDLE), stats))


def extract_http_fields(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Typed request rows for every valid line of every accepted file, all days and all paths.

    The archive is read twice: once to find rejected files (staged, one row per file), once to extract the
    lines of the others. That costs a second read rather than a shuffle of every line by file.
    """
    store = warehouse(spark, "extract_http_fields", warehouse_dir)
    lines = inputs(spark, data_dir).log_lines
    return accepted_requests(lines, staged_file_stats(lines, store)).drop("day")


def pending_log_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive days the next incremental load reads: after the last mark's date, never the newest day."""
    t = inputs(spark, data_dir)
    return lg.pending_days(t.log_lines, t.log_checkpoints)


def _pending_stats(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = inputs(spark, data_dir)
    lines = t.log_lines
    pending = lg.pending_days(lines, t.log_checkpoints)
    return pending, lg.file_stats(lg.parse(lg.lines_of_days(lines, pending)))


def log_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checkpoint the next load writes: latest event time among lines it stages."""
    _, stats = _pending_stats(spark, data_dir)
    return lg.high_water_mark(stats)


def ingest_day_report(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per pending day: files seen, accepted and rejected, lines staged and broker rows kept."""
    store = warehouse(spark, "ingest_day_report", warehouse_dir)
    t = inputs(spark, data_dir)
    pending = wh.stage(lg.pending_days(t.log_lines, t.log_checkpoints), store.scratch("pending_days"))
    lines = lg.lines_of_days(t.log_lines, pending)
    stats = staged_file_stats(lines, store)
    broker = (accepted_broker_requests(lines, stats)
              .groupBy("file").agg(F.count(F.lit(1)).alias("broker_rows")))
    return lg.day_report(stats, broker, pending)


def stranded_log_days(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Archive days the incremental load will never read, because the new mark has passed them."""
    store = warehouse(spark, "stranded_log_days", warehouse_dir)
    t = inputs(spark, data_dir)
    days = wh.stage(lg.day_line_counts(t.log_lines), store.scratch("days"))
    pending = wh.stage(lg.pending_of(days.select("day"), t.log_checkpoints), store.scratch("pending_days"))
    stats = staged_file_stats(lg.lines_of_days(t.log_lines, pending), store)
    return lg.stranded_days(days, t.log_checkpoints, pending, lg.high_water_mark(stats))


def load_days(lines: DataFrame, pending: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Load the archive lines of the pending days into the request table, then advance the checkpoint.

    * per-file statistics are staged first (one small row per file), giving the rejected files, which are
      written with their first reason, and the new mark; an unreadable object stops the run here, before any write;
    * broker-API rows of accepted files replace their archive days in ``requests`` (partitioned by day), so a
      rerun after a stop part-way neither loses nor doubles rows;
    * the new mark is appended to ``log_checkpoints`` last, NULL when nothing was staged.

    Returns the request table's rows of the pending days.
    """
    stats = staged_file_stats(lines, store)
    wh.replace_partitions(lg.rejected_files(stats), store.path("rejected_files"), ["day"])
    rows = accepted_broker_requests(lines, stats)
    wh.replace_partitions(rows.select(*lg.REQUEST_COLUMNS, "day"), store.path("requests"), ["day"])
    wh.append_rows(lg.high_water_mark(stats).coalesce(1), store.path("log_checkpoints"))
    return (store.read("requests", REQUESTS_SCHEMA).join(F.broadcast(pending), "day", "left_semi")
            .select(*lg.REQUEST_COLUMNS))


def staged_pending(keys: DataFrame, checkpoints: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Pending days of an archive given the ``file`` of each line or object, staged (one row per calendar day)."""
    days = wh.stage(lg.archive_days(keys), store.scratch("archive_days"))
    return wh.stage(lg.pending_of(days, checkpoints), store.scratch("pending_days"))


def ingest_archive(lines: DataFrame, checkpoints: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Load the pending days of an archive given as lines (``file, line_no, line``); see ``load_days``.

    Pending days come from the latest mark in ``checkpoints``; the newest day is held back.
    """
    pending = staged_pending(lines, checkpoints, store)
    return load_days(lg.lines_of_days(lines, pending), pending, store)


def ingest_objects(objects: DataFrame, checkpoints: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Load the pending days of an archive given as gzip objects (``key, content``); see ``load_days``.

    Pending days follow from the keys alone, and only objects of those days are opened.
    """
    pending = staged_pending(objects.select(F.col("key").alias("file")), checkpoints, store)
    chosen = lg.lines_of_days(objects.withColumn("file", F.col("key")), pending)
    return load_days(archive.object_lines(chosen), pending, store)


def ingest_folder(spark: SparkSession, root: str, checkpoints: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Load the pending days of an archive in storage; see ``load_days``. Only folders of those days are read."""
    days = spark.createDataFrame([(d,) for d in archive.listed_days(spark, root)], "day date")
    pending = wh.stage(lg.pending_of(days, checkpoints), store.scratch("pending_days"))
    folders = archive.day_folders(root, [r.day for r in pending.orderBy("day").collect()])
    lines = archive.read_archive(spark, root, folders) if folders else spark.createDataFrame([], SCHEMAS["log_lines"])
    return load_days(lines, pending, store)


def checkpoint_history(spark: SparkSession, data_dir: str, store: wh.Warehouse) -> DataFrame:
    """Marks of earlier runs: the landed history plus any the warehouse has recorded since."""
    history = inputs(spark, data_dir).log_checkpoints
    if store.has("log_checkpoints"):
        history = history.unionByName(store.read("log_checkpoints", CHECKPOINT_SCHEMA))
    return history


def ingest_logs(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the pending archive days into the request table, rejecting bad files whole; advance the mark."""
    store = warehouse(spark, "ingest_logs", warehouse_dir)
    t = inputs(spark, data_dir)
    return ingest_archive(t.log_lines, checkpoint_history(spark, data_dir, store), store)


def archive_gzip_ingest(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the pending days straight from the archive's gzip objects, opening no other day's objects."""
    store = warehouse(spark, "archive_gzip_ingest", warehouse_dir)
    return ingest_objects(inputs(spark, data_dir).log_objects, checkpoint_history(spark, data_dir, store), store)


def rebuild_requests(lines: DataFrame, store: wh.Warehouse) -> DataFrame:
    """Rebuild the request table from the whole archive but its newest day, and return it.

    An invalid line is left out alone and listed in ``invalid_lines``; the other lines of its file stay. Lines with the same text are
    one request, however often they were shipped. The request table is replaced, and last the progress marks, so that
    the next load starts after the newest day read.
    """
    days = wh.stage(lg.archive_days(lines), store.scratch("archive_days"))
    read = days.where(F.col("day") < days.agg(F.max("day")).scalar())
    chosen = lg.lines_of_days(lines, read)
    requests = lg.distinct_requests(chosen).select(*lg.REQUEST_COLUMNS, "day").hint("rebalance", "day")
    wh.replace_table(requests, store.path("requests"), ["day"])
    wh.replace_table(lg.invalid_lines(lg.parse(chosen)), store.path("invalid_lines"))
    wh.replace_table(read.agg(F.max("day").cast("timestamp_ntz").alias("ts")), store.path("log_checkpoints"))
    return store.read("requests", REQUESTS_SCHEMA).select(*lg.REQUEST_COLUMNS)


def rebuild_request_history(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every broker-API request of the archive once, valid lines of spoiled files included."""
    store = warehouse(spark, "rebuild_request_history", warehouse_dir)
    return rebuild_requests(inputs(spark, data_dir).log_lines, store)


def partner_service_report(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per day and correspondent: broker-API requests, accounts, errors by kind, and the 95th percentile of handling times.

    All valid lines of the archive count, also those of rejected files; a line that was shipped again counts once.
    """
    store = warehouse(spark, "partner_service_report", warehouse_dir)
    served = wh.stage(service.served_requests(inputs(spark, data_dir).log_lines), store.scratch("served"))
    firm = ["dt", "correspondent"]
    slow = group_quantiles(served, firm, "ms", {"p95_ms": 95}, store.scratch("times")).drop("measured")
    totals = service.service_totals(served).alias("t")
    same = F.col("t.dt").eqNullSafe(F.col("s.dt")) & F.col("t.correspondent").eqNullSafe(F.col("s.correspondent"))
    return totals.join(slow.alias("s"), same, "left").select("t.*", "p95_ms")


def load_freshness(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """How far the loads trail the landed data: the log archive's newest day against the date of the latest mark, and the
    newest market date with a bar against the newest stored bar. What the loads wrote to the warehouse counts."""
    store = warehouse(spark, "load_freshness", warehouse_dir)
    t = inputs(spark, data_dir)
    landed_bars = mk.valid_bars(mk.explode_bars(t.bar_responses))
    return freshness.load_freshness({
        "log_archive": (lg.archive_days(t.log_lines), checkpoint_history(spark, data_dir, store).select(F.col("ts").cast("date"))),
        "daily_bars": (landed_bars.select("asof"), stored_bars(spark, data_dir, store).select("asof")),
    })
