"""The landed tables the jobs read, with their schemas.

Each table is Parquet under ``<folder>/<name>.parquet`` (a file or a folder of files). Schemas are always given
explicitly: nothing is inferred from data. Times are UTC wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Landed log archive, one row per line of a gzip object.
    "log_lines": "file string, line_no bigint, line string",
    # The log archive as stored, one row per gzip object.
    "log_objects": "key string, content binary",
    # Progress marks of earlier ingest runs.
    "log_checkpoints": "ts timestamp_ntz",
    # Extracted HTTP request rows.
    "http_logs": (
        "path string, owner_id string, acc_id string, elapsed string, method string, query string, "
        "key_id string, correspondent string, body string, ts timestamp_ntz, env string"
    ),
    # API key registry snapshot.
    "access_keys": "key_id string, owner_id string, kind string, created_at timestamp_ntz, revoked_at timestamp_ntz",
    # Owner snapshot.
    "owners": "owner_id string, email string, status string, created_at timestamp_ntz, country string",
    # Users of the second operational database, and the correspondents each may see.
    "users": "user_id string, email string, role string, note string, created_at timestamp_ntz",
    "user_correspondents": "user_id string, correspondent string, created_at timestamp_ntz",
    # Account ownership snapshot.
    "account_owners": "account_id bigint, owner_id string",
    # End-of-day account equity snapshot.
    "daily_balances": "account_id bigint, asof date, equity decimal(18,2)",
    # Landed market API responses, one row per page.
    "bar_responses": "asof date, fetched_at timestamp_ntz, page int, payload string",
    # Stored daily bars.
    "daily_bars": (
        "asof date, symbol string, open decimal(38,10), high decimal(38,10), low decimal(38,10), "
        "close decimal(38,10), volume decimal(38,10)"
    ),
}

HTTP_COLUMNS = ["path", "owner_id", "acc_id", "elapsed", "method", "query", "key_id", "correspondent", "body",
                "ts", "env"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table by name with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Named access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of its Parquet files, with its declared schema.

    A table stored as one file is matched through a one-file glob, since a file stream source lists folders.
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
