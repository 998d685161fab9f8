"""Document fingerprints from closed syncmers, built from SQL functions alone.

White space is left out of a text. Of all its runs of twelve characters, at every position, those are anchors whose smallest inner run of
four (by hash) stands at an edge. Whether a run is an anchor depends on the run alone, never on what stands around
it, so two texts with a passage in common have its anchors in common. A fingerprint keeps the smallest anchor hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Anchors in a fingerprint, each written as eight hexadecimal digits.
ANCHORS = 64
# Characters of an anchor and of the runs within it.
RUN, INNER = 12, 4
# Characters of a text that are taken at a time.
CHUNK = 1024
BUCKET_ROWS = 500
MOST_BUCKETS = 90_000
# Borders between buckets are looked up in steps of so many.
STRIDE = 300


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _least(anchors: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(F.array_compact(anchors))), 1, ANCHORS)


def _anchors(chunk: Column) -> Column:
    """The least anchor hashes of a chunk: one for each run whose smallest inner run, by hash, is its first or last."""
    last = RUN - INNER

    def of(inner: Column) -> Column:
        def chosen(least: Column) -> Column:
            # ``least`` holds the smallest hash of four inner runs from each position on; two of them cover all between the edges.
            def anchor(first: Column, i: Column) -> Column:
                edge = F.least(first, F.get(inner, i + last))
                between = F.least(F.get(least, i + 1), F.get(least, i + last - 4))
                # Inner runs side by side make up the whole run.
                return F.when(edge <= between, F.shiftrightunsigned(F.xxhash64(first, F.get(inner, i + INNER), F.get(inner, i + 2 * INNER)), 32))
            return _least(F.transform(F.slice(inner, 1, F.greatest(F.size(inner) - last, F.lit(0))), anchor))

        pairs = F.transform(inner, lambda x, i: F.least(x, F.get(inner, i + 1)))
        return _with(pairs, lambda two: _with(F.transform(two, lambda x, i: F.least(x, F.get(two, i + 2))), chosen))

    runs = F.regexp_extract_all(chunk, F.lit(f"(?s)(?=(.{{{INNER}}}))"), F.lit(1))
    return _with(F.transform(runs, lambda run: F.xxhash64(run)), of)


def fingerprint(text: Column) -> Column:
    """Ascending hashes of a text's anchors, ``ANCHORS`` at most, white space left out; none for a blank text, null for a null one.

    A text of fewer characters than an anchor has its whole sequence as its anchor. The text is taken in chunks, each with the runs that begin in it,
    because reaching a place in a long string means reading all before it.
    """
    def of(joined: Column) -> Column:
        chunks = F.regexp_extract_all(joined, F.lit(f"(?s)(?=(.{{1,{CHUNK + RUN - 1}}})).{{1,{CHUNK}}}"), F.lit(1))
        short = F.when(joined == "", F.array().cast("array<bigint>")).otherwise(F.array(F.shiftrightunsigned(F.xxhash64(joined), 32)))
        return F.when(F.char_length(joined) < RUN, short).otherwise(_least(F.flatten(F.transform(chunks, _anchors))))

    return _with(F.regexp_replace(text, r"\s+", ""), of)


def with_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column; see ``fingerprint``."""
    return texts.withColumn(name, fingerprint(F.col(text)))


def written(fingerprint: str) -> Column:
    """A fingerprint as text."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(one: str, two: str) -> Column:
    """Estimated share of common anchors among all anchors of two texts: 1 for equal fingerprints, 0 if a text is missing or only one is blank."""
    merged = F.slice(F.array_sort(F.array_union(one, two)), 1, ANCHORS)
    common = F.size(F.array_intersect(F.array_intersect(merged, F.col(one)), F.col(two)))
    return F.when(F.col(one) == F.col(two), 1.0).otherwise(F.coalesce(common / F.greatest(F.size(merged), F.lit(1)), F.lit(0.0)))


def _bucket(borders: Column, place: Column) -> Column:
    """How many of the ascending borders do not exceed a value, looked up in two steps."""
    heads = F.filter(F.sequence(F.lit(1), F.greatest(F.size(borders), F.lit(1)), F.lit(STRIDE)), lambda i: F.get(borders, i - 1) <= place)
    return _with(F.greatest(F.size(heads) - 1, F.lit(0)) * STRIDE,
                 lambda before: before + F.size(F.filter(F.slice(borders, before + 1, STRIDE), lambda border: border <= place)))


def with_next(docs: DataFrame, columns: list[str], id_column: str = "doc_id", **computed: Callable[[Column], Column]) -> DataFrame:
    """Add to each row a struct ``following`` of the named columns of the row with the next id (after the last: the first).

    ``computed`` names columns to add as well, each given as a function of the struct of a row's columns. They are worked out once a row, when the
    rows have been dealt out, and may be among ``columns``.

    Rows are dealt out by ranges of ids that hold about as many rows each, and each range also gets the first row of the range after it, so no
    task sees the whole order. Rows that repeat an id stand in the order of their columns; rows without an id come first.
    """
    number = F.col(id_column).cast("bigint")
    low, rows = docs.agg(F.min(number), F.count(F.lit(1))).first()
    if not rows:
        added = docs.select("*", *[of(F.struct("*")).alias(name) for name, of in computed.items()])
        return added.withColumn("following", F.struct(*columns))
    buckets = max(1, min(rows // BUCKET_ROWS, MOST_BUCKETS))
    placed = docs.select(F.struct("*").alias("row"), F.coalesce(number, F.lit(low or 0)).alias("place"))
    if buckets > 1:
        shares = [i / buckets for i in range(1, buckets)]
        found = docs.agg(F.array_distinct(F.percentile_approx(number, shares, 10 * buckets))).first()[0] or [0]
        borders = F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")
        placed = placed.withColumn("bucket", _bucket(borders, F.col("place")))
    else:
        placed = placed.withColumn("bucket", F.lit(0))
    firsts = placed.groupBy("bucket").agg(F.min("place").alias("first"))
    # One row per range of ids, however many documents there are.
    circle = Window.partitionBy(F.lit(1)).orderBy("bucket")
    whole = circle.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    guests = firsts.select("first", F.coalesce(F.lag("bucket").over(circle), F.last("bucket").over(whole)).alias("host"))
    visiting = placed.join(F.broadcast(guests), F.col("place") == F.col("first")).select("row", "place", F.col("host").alias("bucket"), F.lit(True).alias("guest"))
    dealt = placed.withColumn("guest", F.lit(False)).unionByName(visiting).repartition("bucket")
    # Not in a struct: the optimizer would take it apart and work out its fields wherever they are used.
    names = {name: f"new {name}" for name in computed}
    for name, of in computed.items():
        dealt = dealt.withColumn(names[name], of(F.col("row")))
    own = F.struct(*[F.col(f"`{names[c]}`" if c in computed else f"row.`{c}`").alias(c) for c in columns])
    in_range = Window.partitionBy("bucket").orderBy("guest", "place", F.col(f"row.{id_column}").asc_nulls_first(), *[f"row.{c}" for c in columns if c not in computed])
    return (dealt.withColumn("following", F.lead(own).over(in_range))
            .where("not guest").select("row.*", *[F.col(f"`{new}`").alias(name) for name, new in names.items()], "following"))
