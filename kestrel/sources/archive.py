"""Reading the gzip request-log archive: objects under ``<root>/YYYY/MM/DD/``, each holding many lines.

Objects are rows of ``key`` (the path below the archive's root) and ``content`` (the stored bytes), whether they come from a table or
from files. Gzip objects cannot be split, so one task unpacks each and numbers its lines on the way.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

LINES_PER_BATCH = 20_000
# Stored bytes that one task reads, at least one object.
BYTES_PER_TASK = 64 * 2**20


def day_folders(root: str, days: list[dt.date]) -> list[str]:
    """The archive folders of the given days."""
    return [f"{root.rstrip('/')}/{d:%Y/%m/%d}" for d in days]


def listed_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Days that have a folder in the archive, ascending. Only folders are listed, no object is opened."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    parts = [f.getPath().toString().rstrip("/").split("/")[-3:] for f in found if f.isDirectory()]
    return sorted(dt.date(*map(int, p)) for p in parts)


def _storage(uri: str) -> tuple[FileSystem, str]:
    """The file system of an absolute path or URI, and the path in it."""
    if "://" not in uri and not uri.startswith("file:"):
        return LocalFileSystem(), uri.rstrip("/")
    system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return system, path.rstrip("/")


def read_objects(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Archive objects as ``key, content``, from all folders under ``root`` or only the given ones.

    Every object counts, whatever its name: Spark's own file sources leave out names that begin with ``_`` or ``.``, so objects are listed here, once
    per read, and dealt out to tasks by size. Executors open them by themselves and need access to the storage.
    """
    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            system, base = _storage(root)
            groups, held = [[]], 0
            for folder in folders if folders is not None else [root]:
                for found in system.get_file_info(FileSelector(_storage(folder)[1], recursive=True)):
                    if not found.is_file:
                        continue
                    if groups[-1] and held + found.size > BYTES_PER_TASK:
                        groups.append([])
                        held = 0
                    groups[-1].append(found.path)
                    held += found.size
            return [InputPartition((base, paths)) for paths in groups]

        def read(self, partition: InputPartition) -> Iterator[tuple[str, bytes]]:
            base, paths = partition.value
            system, _ = _storage(root)
            for path in paths:
                with system.open_input_stream(path, compression=None) as stored:
                    yield path.removeprefix(base).lstrip("/"), stored.read()

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return "kestrel_archive_objects"

        def schema(self) -> str:
            return "key string, content binary"

        def reader(self, schema) -> DataSourceReader:
            return Reader()

    spark.dataSource.register(Source)
    return spark.read.format("kestrel_archive_objects").load()


def object_lines(objects: DataFrame) -> DataFrame:
    """Lines of gzip objects as ``file, line_no, line``; numbers count from 1 in each object.

    Lines end at line feeds, the last one perhaps without. An object may have several gzip members; one without bytes has no
    lines. An object that cannot be unpacked whole fails the job.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(batch.column(0), batch.column(1)):
                held: list[str] = []
                number = 0

                def flush() -> pa.RecordBatch:
                    count = len(held)
                    out = pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()] * count, pa.string()), pa.array(range(number - count + 1, number + 1), pa.int64()),
                         pa.array(held, pa.string())], ["file", "line_no", "line"])
                    held.clear()
                    return out

                with gzip.GzipFile(fileobj=io.BytesIO(content.as_py() or b"")) as lines:
                    for line in lines:
                        number += 1
                        held.append(line.removesuffix(b"\n").decode("utf-8", "replace"))
                        if len(held) == LINES_PER_BATCH:
                            yield flush()
                if held:
                    yield flush()

    return objects.select("key", "content").mapInArrow(unpack, "file string, line_no bigint, line string")


def read_archive(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Archive lines as ``file, line_no, line``, from all folders under ``root`` or only the given ones."""
    return object_lines(read_objects(spark, root, folders))
