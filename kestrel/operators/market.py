"""Daily market bars: flatten landed API responses, check symbols, and insert only bars not yet stored.

A fetch is the set of response pages sharing (asof, fetched_at). Fetches are applied in ``fetched_at`` order
and a stored bar is never updated, so for each (asof, symbol) absent from the store the bars of the earliest
fetch carrying it are the ones added. That is computed in one pass: an anti join against the store, limited
to the batch's dates, then a per-key minimum of ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.symbols import is_valid_symbol

PRICE = "decimal(38,10)"
# The part of a response page the loader reads. Only `T` is declared: `t` (the bar's epoch) would clash with it
# under case-insensitive resolution.
RESPONSE_SCHEMA = (
    f"struct<status: string, results: array<struct<T: string, o: {PRICE}, h: {PRICE}, l: {PRICE}, "
    f"c: {PRICE}, v: {PRICE}>>>"
)
BAR_COLUMNS = ["asof", "symbol", "open", "high", "low", "close", "volume"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Response pages with their parsed payload as ``doc``."""
    return responses.select("asof", "fetched_at", "page", F.from_json("payload", RESPONSE_SCHEMA).alias("doc"))


def explode_bars(responses: DataFrame) -> DataFrame:
    """One row per element of every page's ``results``: ``asof, fetched_at, page, idx`` and the bar.

    ``asof`` is the requested date of the row, not a payload member. Pages without results give no rows.
    Symbols are kept as given, malformed ones included.
    """
    parsed = parse_responses(responses)
    exploded = parsed.select("asof", "fetched_at", "page", F.posexplode("doc.results").alias("idx", "bar"))
    return exploded.select(
        "asof", "fetched_at", "page", F.col("idx").cast("int").alias("idx"),
        F.col("bar.T").alias("symbol"), F.col("bar.o").alias("open"), F.col("bar.h").alias("high"),
        F.col("bar.l").alias("low"), F.col("bar.c").alias("close"), F.col("bar.v").alias("volume"),
    )


def valid_bars(bars: DataFrame) -> DataFrame:
    return bars.where(is_valid_symbol(F.col("symbol")))


def rejected_symbols(bars: DataFrame) -> DataFrame:
    """Malformed symbols with how many bars and distinct dates carry each."""
    return (bars.where(~F.coalesce(is_valid_symbol(F.col("symbol")), F.lit(False)))
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.count_distinct("asof").alias("dates")))


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Valid (asof, symbol) whose values differ between fetches: fetches carrying it and distinct versions."""
    return (valid_bars(bars).groupBy("asof", "symbol")
            .agg(F.count_distinct("fetched_at").alias("fetches"),
                 F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("versions"))
            .where(F.col("versions") >= 2))


def stored_duplicates(stored: DataFrame) -> DataFrame:
    """(asof, symbol) stored more than once, with the number of rows and of distinct value tuples."""
    return (stored.groupBy("asof", "symbol")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("versions"))
            .where(F.col("row_count") >= 2))


def empty_days(responses: DataFrame) -> DataFrame:
    """Requested dates for which no fetch returned a bar, with the number of fetches and the statuses seen."""
    parsed = parse_responses(responses)
    n_bars = F.greatest(F.coalesce(F.size("doc.results"), F.lit(0)), F.lit(0))
    per_day = parsed.groupBy("asof").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.sum(n_bars).alias("bars"),
        F.sort_array(F.collect_set("doc.status")).alias("statuses"),
    )
    return per_day.where(F.col("bars") == 0).select("asof", "fetches", "statuses")


def bars_to_add(bars: DataFrame, stored: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """Valid bars whose (asof, symbol) is not stored, from the earliest fetch carrying each key.

    Every occurrence in that fetch is kept. The store is read only for the batch's date range, taken from the
    ``responses`` if given, which saves unpacking their bars once more. A bar to add without a readable price or volume fails the load.
    """
    candidates = valid_bars(bars)
    dated = candidates if responses is None else responses
    lo = dated.agg(F.min("asof")).scalar()
    hi = dated.agg(F.max("asof")).scalar()
    stored_keys = stored.where((F.col("asof") >= lo) & (F.col("asof") <= hi)).select("asof", "symbol")
    absent = candidates.join(stored_keys, ["asof", "symbol"], "left_anti")
    first = F.min("fetched_at").over(Window.partitionBy("asof", "symbol"))
    return absent.withColumn("first_fetch", first).where(F.col("fetched_at") == F.col("first_fetch")).select(
        "asof", "symbol", *[_required(c) for c in VALUE_COLUMNS])


def _required(column: str) -> Column:
    """A bar's value; a missing one raises."""
    message = F.concat(F.lit(f"bar without {column}: "), F.col("asof").cast("string"), F.lit(" "), F.col("symbol"))
    return F.when(F.col(column).isNull(), F.raise_error(message).cast(PRICE)).otherwise(F.col(column)).alias(column)


def bar_gap_days(stored: DataFrame) -> DataFrame:
    """Weekdays without a stored bar between a symbol's first and last one, with the symbols that have one that day.

    Each stored day is compared with the symbol's next one only, so the work follows the bars and the gaps.
    """
    days = stored.select("symbol", "asof").distinct()
    following = F.lead("asof").over(Window.partitionBy("symbol").orderBy("asof"))
    gaps = (days.withColumn("next", following).where(F.date_diff("next", "asof") > 1)
            .select("symbol", F.explode(F.sequence(F.date_add("asof", 1), F.date_sub("next", 1))).alias("asof"))
            .where(F.weekday("asof") < 5))
    per_day = days.groupBy("asof").agg(F.count(F.lit(1)).alias("symbols_stored"))
    return gaps.join(per_day, "asof", "left").select("symbol", "asof", F.coalesce("symbols_stored", F.lit(0)).alias("symbols_stored"))


def latest_bars(bars: DataFrame) -> DataFrame:
    """Each valid (asof, symbol) with the bar of the latest fetch that carries it, the last one if that fetch repeats it.

    A latest bar without a readable price or volume fails the load.
    """
    order = F.struct("fetched_at", "page", "idx")
    latest = valid_bars(bars).groupBy("asof", "symbol").agg(F.max_by(F.struct(*VALUE_COLUMNS), order).alias("bar"))
    return latest.select("asof", "symbol", "bar.*").select("asof", "symbol", *[_required(c) for c in VALUE_COLUMNS])


def refreshed_bars(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored bars with those of ``latest`` in place of any that have their key; equal rows of other keys are kept once."""
    others = stored.join(latest.select("asof", "symbol"), ["asof", "symbol"], "left_anti")
    return others.select(*BAR_COLUMNS).distinct().unionByName(latest.select(*BAR_COLUMNS))


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The dates on which two versions of a bar table differ in any row or in how often it occurs."""
    both = before.select(*BAR_COLUMNS, F.lit(-1).alias("side")).unionByName(after.select(*BAR_COLUMNS, F.lit(1).alias("side")))
    return both.groupBy(*BAR_COLUMNS).agg(F.sum("side").alias("more")).where("more <> 0").select("asof").distinct()
