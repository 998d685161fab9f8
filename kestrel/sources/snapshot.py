"""Operational-table snapshots: read source tables whole and make their types portable.

A source is either a folder of Parquet tables (``<folder>/<table>.parquet``) or a JDBC URL. JDBC reads are
split on a numeric column when one is given, so large tables load in parallel; note that parallel JDBC reads
do not share one database snapshot, unlike a single dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.tables import SCHEMAS


def read_source_table(spark: SparkSession, source: str, table: str, jdbc_options: dict | None = None,
                      partition_column: str | None = None, partitions: int = 16) -> DataFrame:
    """Read one source table whole, from a Parquet folder or over JDBC."""
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source).option("dbtable", table)
        for key, value in (jdbc_options or {}).items():
            reader = reader.option(key, value)
        if partition_column:
            bounds = (spark.read.format("jdbc").option("url", source)
                      .option("query", f"select min({partition_column}) lo, max({partition_column}) hi from {table}"))
            for key, value in (jdbc_options or {}).items():
                bounds = bounds.option(key, value)
            lo, hi = bounds.load().first()
            if lo is not None:
                reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lo)
                          .option("upperBound", hi).option("numPartitions", partitions))
        return reader.load()
    path = f"{source.rstrip('/')}/{table}.parquet"
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(path)


def portable_types(df: DataFrame, text_columns: list[str] = ()) -> DataFrame:
    """Cast the named columns (case-insensitive or enumerated text in the source) and any non-portable type to
    plain text; other columns and all values stay as they are."""
    portable = (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType,
                T.BinaryType)
    cols = []
    for field in df.schema.fields:
        if field.name in text_columns or not isinstance(field.dataType, portable):
            cols.append(F.col(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
