"""How well the broker API served each partner firm, from the archive's request lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import logline as ll
from kestrel.functions.timefn import stored_date
from kestrel.operators import logs as lg


def served_requests(lines: DataFrame, needle: str = lg.BROKER_NEEDLE) -> DataFrame:
    """One row per distinct valid line whose path contains the needle: ``dt, correspondent, acc_id, status, ms``."""
    once = lg.may_mention(lines, needle).select("line").distinct()
    parsed = lg.parse(once.select(F.lit("").alias("file"), F.lit(0).alias("line_no"), "line")).where("valid")
    document = parsed.select("ts", ll.request_document(F.col("b"), ["status"]).alias("m"))
    return document.where(ll.text_member("m", "path").contains(needle)).select(
        stored_date(F.col("ts")).alias("dt"), ll.text_member("m", "correspondent").alias("correspondent"),
        ll.text_member("m", "acc_id").alias("acc_id"), ll.written_number(ll.text_member("m", "status")).alias("status"),
        ll.written_number(ll.text_member("m", "elapsed")).alias("ms"))


def service_totals(served: DataFrame) -> DataFrame:
    """Requests, accounts, and throttled, refused and failed requests per day and correspondent."""
    status = F.col("status")

    def counted(condition: Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    # Per account first, so that distinct accounts of a large firm are counted as rows.
    accounts = served.groupBy("dt", "correspondent", "acc_id").agg(
        F.count(F.lit(1)).alias("requests"), counted(status == 429, "throttled"),
        counted(status.between(400, 499) & (status != 429), "client_errors"), counted(status.between(500, 599), "server_errors"))
    return accounts.groupBy("dt", "correspondent").agg(
        F.sum("requests").alias("requests"), F.count_if(F.col("acc_id") != "").alias("accounts"),
        *[F.sum(name).alias(name) for name in ("throttled", "client_errors", "server_errors")])
