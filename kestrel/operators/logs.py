"""The request-log archive: choose pending days, parse lines, reject bad files whole, extract request rows.

Input is one row per archive line: ``file`` (object key ``.../YYYY/MM/DD/<name>``), ``line_no`` (1-based) and
``line``. Lines are parsed with JVM-side expressions only. A file is accepted when none of its non-blank lines
is invalid; the per-file statistics are a small aggregate, so joining lines against the rejected files lets
adaptive execution broadcast that side instead of shuffling the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import logline as ll
from kestrel.functions.timefn import archive_day

BROKER_NEEDLE = "brokerapi"
REQUEST_COLUMNS = ["path", "owner_id", "acc_id", "elapsed", "method", "query", "key_id", "correspondent", "body",
                   "ts", "env"]


def split_line(lines: DataFrame) -> DataFrame:
    """Lines with their fields: ``file, line_no, line, day, blank, three, f0, f1, f2, ts_value``.

    No JSON is parsed here; ``ts_value`` is the first field read as a timestamp (NULL when it is not one).
    """
    parts = ll.fields(F.col("line"))
    three = F.size(parts) == 3
    return lines.select(
        "file", "line_no", "line",
        archive_day(F.col("file")).alias("day"),
        ll.is_blank(F.col("line")).alias("blank"),
        three.alias("three"),
        F.when(three, F.get(parts, 0)).alias("f0"),
        F.when(three, F.get(parts, 1)).alias("f1"),
        F.when(three, F.get(parts, 2)).alias("f2"),
    ).withColumn("ts_value", ll.timestamp_field(F.col("f0")))


def parse(lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``file, line_no, line, day, blank, ts, kind, b, reason, valid``.

    ``reason`` is the first failing check (``fields``, ``timestamp``, ``json``) of a non-blank line, NULL when
    it passes. The JSON check runs only on lines that passed the other two.
    """
    staged = split_line(lines)
    ts_ok = (F.col("f0") == "") | F.col("ts_value").isNotNull()
    json_text = F.when(~F.col("blank") & F.col("three") & ts_ok & (F.col("f2") != ""), F.col("f2"))
    wrapped = ll.json_array_wrapped(json_text)
    json_ok = (F.col("f2") == "") | ll.is_single_json(F.col("f2"), wrapped)
    reason = (F.when(F.col("blank"), F.lit(None).cast("string"))
              .when(~F.col("three"), F.lit("fields"))
              .when(~ts_ok, F.lit("timestamp"))
              .when(~json_ok, F.lit("json")))
    staged = staged.withColumn("reason", reason)
    valid = ~F.col("blank") & F.col("reason").isNull()
    return staged.select(
        "file", "line_no", "line", "day", "blank",
        F.when(valid, F.col("ts_value")).alias("ts"),
        F.when(valid, ll.empty_to_null(F.col("f1"))).alias("kind"),
        F.when(valid, ll.empty_to_null(F.col("f2"))).alias("b"),
        "reason",
        valid.alias("valid"),
    )


def non_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines holding at least one non-blank character, unchanged."""
    return lines.where(~ll.is_blank(F.col("line"))).select("file", "line_no", "line")


def parsed_lines(parsed: DataFrame) -> DataFrame:
    """Non-blank lines as ``file, line_no, ts, kind, b, valid``."""
    return parsed.where(~F.col("blank")).select("file", "line_no", "ts", "kind", "b", "valid")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Non-blank lines that fail to parse, with the first reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def file_stats(parsed: DataFrame) -> DataFrame:
    """Per file: line counts, parse failures, acceptance, the latest valid time and out-of-day events."""
    valid_ts = F.col("valid") & F.col("ts").isNotNull()
    event_day = F.col("ts").cast("date")
    return parsed.groupBy("file").agg(
        F.first("day").alias("day"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if("blank").alias("blank_lines"),
        F.count(F.col("reason")).alias("bad_lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
        F.min_by(F.col("reason"), F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_reason"),
        F.count_if("valid").alias("valid_lines"),
        F.max(F.when(F.col("valid"), F.col("ts"))).alias("max_ts"),
        F.count_if(valid_ts & (event_day < F.col("day"))).alias("early_lines"),
        F.count_if(valid_ts & (event_day > F.col("day"))).alias("future_lines"),
    ).withColumn("accepted", F.col("bad_lines") == 0)


def rejected_files(stats: DataFrame) -> DataFrame:
    """Files with at least one invalid line: ``file, day, bad_lines, first_bad_line, reason``."""
    return (stats.where(~F.col("accepted"))
            .select("file", "day", "bad_lines", "first_bad_line", F.col("first_reason").alias("reason")))


def accepted_lines(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Non-blank lines of files without an invalid line, split into fields (all of them are valid).

    ``rejected`` should be small or broadcast-marked by the caller after checking its size.
    """
    kept = lines.join(rejected.select("file"), "file", "left_anti")
    return split_line(kept).where(~F.col("blank")).select(
        "file", "line_no", "day", F.col("ts_value").alias("ts"), ll.empty_to_null(F.col("f2")).alias("b"))


def request_fields(accepted: DataFrame) -> DataFrame:
    """Typed request rows: ``file, line_no, day`` and the eleven request columns.

    Text members are strings unquoted, numbers as written (also within other values), other values as JSON text, NULL when missing or
    JSON null; a repeated member counts by its last value. ``body`` is JSON text: missing or ``""`` is NULL,
    JSON null is ``null``.
    """
    doc = ll.request_document(F.col("b"))
    texts = accepted.select("file", "line_no", "day", "ts", doc.alias("m"))
    return texts.select(
        "file", "line_no", "day",
        *[ll.text_member("m", name).alias(name) for name in ll.TEXT_MEMBERS],
        F.nullif(ll.as_written(F.to_json(F.col("m.body"))), F.lit('""')).alias("body"),
        "ts",
        ll.text_member("m", "env").alias("env"),
    )


def may_mention(lines: DataFrame, needle: str) -> DataFrame:
    """Lines whose JSON text could hold a string containing ``needle``, as a cheap test before parsing.

    A decoded JSON string contains ``needle`` only if the raw text does, or if the text uses ``\\u`` escapes
    (the only way to escape a letter). So the test is exact for a needle of letters, digits and other
    characters JSON never has to escape, and it lets most lines skip the JSON parse when few match.
    """
    return lines.where(F.col("line").contains(needle) | F.col("line").contains("\\u"))


def broker_only(requests: DataFrame, needle: str = BROKER_NEEDLE) -> DataFrame:
    """Requests whose path contains the needle, case-sensitively; NULL paths drop."""
    return requests.where(F.col("path").contains(needle))


def distinct_requests(lines: DataFrame, needle: str = BROKER_NEEDLE) -> DataFrame:
    """Requests whose path contains the needle, one for each distinct valid line, with the first archive day (``day``) that holds it.

    Lines are reduced before their JSON is parsed, so a line that was shipped very often costs no more than others.
    """
    once = may_mention(lines, needle).groupBy("line").agg(F.min(archive_day(F.col("file"))).alias("day"))
    # The folder of that day stands for the files that hold the line.
    placed = once.select(F.date_format("day", "yyyy/MM/dd/").alias("file"), F.lit(0).alias("line_no"), "line")
    return broker_only(request_fields(parse(placed).where("valid")), needle)


def archive_days(lines: DataFrame) -> DataFrame:
    """Distinct archive days named by the files' folders (one row per calendar day)."""
    return lines.select(archive_day(F.col("file")).alias("day")).distinct()


def latest_mark(checkpoints: DataFrame) -> Column:
    """The latest non-NULL progress mark, as a scalar subquery (NULL when there is none)."""
    return checkpoints.agg(F.max("ts")).scalar()


def pending_days(lines: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Archive days strictly after the latest mark's date, never the newest archive day.

    Event times inside the lines play no part. With no mark every day but the newest is pending.
    """
    return pending_of(archive_days(lines), checkpoints)


def pending_of(days: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """``pending_days`` from the archive's days (better staged, as they are read twice)."""
    mark_day = latest_mark(checkpoints).cast("date")
    newest = days.agg(F.max("day")).scalar()
    return days.where((mark_day.isNull() | (F.col("day") > mark_day)) & (F.col("day") < newest))


def lines_of_days(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Lines of files in the given archive days. ``days`` is one row per calendar day, so it is broadcast."""
    return (lines.withColumn("day", archive_day(F.col("file")))
            .join(F.broadcast(days.select("day")), "day", "left_semi").drop("day"))


def high_water_mark(stats: DataFrame) -> DataFrame:
    """The next checkpoint: latest valid event time over accepted files (NULL when nothing was staged)."""
    return stats.where(F.col("accepted")).agg(F.max("max_ts").alias("ts"))


def day_report(stats: DataFrame, broker_counts: DataFrame, days: DataFrame) -> DataFrame:
    """Per day: files, rejected files, lines staged from accepted files, broker rows kept."""
    per_file = stats.join(broker_counts, "file", "left")
    agg = per_file.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("accepted")).alias("rejected_files"),
        F.sum(F.when(F.col("accepted"), F.col("valid_lines")).otherwise(0)).cast("bigint").alias("staged_lines"),
        F.sum(F.when(F.col("accepted"), F.coalesce(F.col("broker_rows"), F.lit(0))).otherwise(0))
        .cast("bigint").alias("broker_rows"),
    )
    return days.select("day").join(agg, "day", "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                 for c in ["files", "rejected_files", "staged_lines", "broker_rows"]])


def day_line_counts(lines: DataFrame) -> DataFrame:
    """Non-blank lines per archive day; a day of blank lines has 0."""
    return (lines.groupBy(archive_day(F.col("file")).alias("day"))
            .agg(F.count_if(~ll.is_blank(F.col("line"))).alias("line_count")))


def stranded_days(days: DataFrame, checkpoints: DataFrame, pending: DataFrame, new_mark: DataFrame) -> DataFrame:
    """Archive days never read: not pending, after the previous mark's date, on or before the new mark's date.

    ``days`` holds ``day, line_count`` and should be staged, like ``pending``: both are read several times.
    """
    prev_day = latest_mark(checkpoints).cast("date")
    new_day = new_mark.agg(F.max("ts")).scalar().cast("date")
    return (days.join(F.broadcast(pending.select("day")), "day", "left_anti")
            .where((prev_day.isNull() | (F.col("day") > prev_day)) & new_day.isNotNull() & (F.col("day") <= new_day))
            .select("day", "line_count"))
