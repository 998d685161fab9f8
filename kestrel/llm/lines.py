"""Removal of boilerplate lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.warehouse import broadcast_if_small, stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _hashes(key: Column) -> Column:
    """A 128-bit hash as two numbers."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Drop each line found in ``min_docs`` or more documents from all of them but the one with the largest id.

    Lines are compared by :func:`line_key`; keys shorter than ``min_chars`` code points are never dropped. Returns one row
    per input row: ``row`` (a struct of all input columns, so no name can clash), ``n_lines``, ``n_dropped`` and
    ``kept`` (the other lines, joined by line feeds). A null or empty text is one empty line. Rows that repeat an id
    count as separate documents; where the largest id repeats, all its rows keep the line. A row without an id ranks
    below all others.

    Only hashes of lines are shuffled to count documents, once per line and document. Each document then learns the positions
    of its dropped lines and is put together again from the stretches between them.
    """
    # Lines are unpacked with the outer forms of explode: for the others Spark first tests, by computing it twice, whether a row has any.
    folder = run_folder(docs.sparkSession, "lines")

    def lines(text: str) -> Column:
        return F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n", -1)

    # Ids may be null or repeated, so rows are joined back by id and the text's hash: equal pairs have equal lines.
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("id"),
                        F.xxhash64(text_column).alias("print"))
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("print"),
                        F.transform(lines(text_column), line_key).alias("keys"))
    held = (keyed.select("id", F.explode_outer(F.array_distinct(F.filter("keys", lambda k: F.length(k) >= min_chars))).alias("key")).where("key is not null")
            .select("id", _hashes(F.col("key")).alias("hash")))
    common = stage(held.groupBy("hash").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keeper"))
                   .where(F.col("docs") >= min_docs).select("hash", "keeper"), f"{folder}/common")
    placed = (keyed.select("id", "print", F.posexplode_outer("keys").alias("pos", "key")).where(F.length("key") >= min_chars)
              .select("id", "print", "pos", _hashes(F.col("key")).alias("hash")))
    dropped = (placed.join(broadcast_if_small(common), "hash").where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy("id", "print").agg(F.array_sort(F.collect_set("pos")).alias("drops")))
    found = texts.alias("t").join(dropped.alias("d"), F.col("t.id").eqNullSafe(F.col("d.id"))
                                  & (F.col("t.print") == F.col("d.print")), "left")
    found = found.select("row", "drops", lines(f"row.`{text_column}`").alias("lines"))  # split again: the join moves each text once
    edges = F.concat(F.array(F.lit(-1)), F.coalesce("drops", F.array().cast("array<int>")), F.array(F.size("lines")))
    found = found.select("row", "lines", edges.alias("edges"))
    between = F.transform(F.sequence(F.lit(1), F.size("edges") - 1), lambda i: F.slice(
        "lines", F.get("edges", i - 1) + 2, F.get("edges", i) - F.get("edges", i - 1) - 1))
    return found.select("row", F.size("lines").cast("bigint").alias("n_lines"),
                        (F.size("edges") - 2).cast("bigint").alias("n_dropped"),
                        F.array_join(F.flatten(between), "\n").alias("kept"))
