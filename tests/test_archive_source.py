"""Reading gzip log objects from a YYYY/MM/DD folder tree, and ingesting them.

The log lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip
from pathlib import Path

from helpers import bag, spark_rows
from kestrel.plans.ingest import ingest_archive
from kestrel.sources.archive import day_folders, read_archive
from kestrel.sources.warehouse import Warehouse

GOOD = '2024-01-0{d} 10:00:0{i}.5\thttp\t{{"path":"/_brokerapi/v1/x","owner_id":"o{i}","elapsed":12.5}}'
OBJECTS = {
    "logs/broker/2024/01/01/a.log.gz": [GOOD.format(d=1, i=1), "", " \t", GOOD.format(d=1, i=2)],
    "logs/broker/2024/01/01/a-retry.log.gz": [GOOD.format(d=1, i=1), GOOD.format(d=1, i=3)],
    "logs/broker/2024/01/02/b.log.gz": [GOOD.format(d=2, i=4), "2024-01-02 10:00:00\thttp", GOOD.format(d=2, i=5)],
    "logs/broker/2024/01/03/c.log.gz": [GOOD.format(d=3, i=6), '\t\t{"path":"/gobroker/api/v1/orders"}'],
    "logs/broker/2024/01/04/d.log.gz": [GOOD.format(d=4, i=7)],
}


def write_archive(root: Path) -> None:
    for key, lines in OBJECTS.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        with gzip.open(path, "wt") as f:
            f.write("\n".join(lines) + "\n")


def test_read_archive_numbers_lines_per_object(spark, tmp_path):
    root = tmp_path / "archive"
    write_archive(root)
    got = read_archive(spark, str(root / "logs" / "broker"))
    want = [(key.removeprefix("logs/broker/"), i + 1, line)
            for key, lines in OBJECTS.items() for i, line in enumerate(lines)]
    assert bag(spark_rows(got)) == bag(want)


def test_ingest_from_archive_objects(spark, tmp_path):
    root = tmp_path / "archive"
    write_archive(root)
    base = str(root / "logs" / "broker")
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
    lines = read_archive(spark, base, day_folders(base, days))
    checkpoints = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    store = Warehouse(spark, str(tmp_path / "warehouse"))
    rows = ingest_archive(lines, checkpoints, store)
    owners = sorted(r.owner_id for r in rows.collect())
    # day 4 is the newest and held back; day 2 holds a two-field line, so its object is rejected whole
    assert owners == ["o1", "o1", "o2", "o3", "o6"]
    rejected = [(r.file, r.reason) for r in store.read("rejected_files").collect()]
    assert rejected == [("2024/01/02/b.log.gz", "fields")]
    mark = [r.ts for r in store.read("log_checkpoints").collect()]
    assert mark == [dt.datetime(2024, 1, 3, 10, 0, 6, 500000)]
    again = ingest_archive(lines, store.read("log_checkpoints", "ts timestamp_ntz"), store)
    assert again.count() == 0
    assert store.read("requests").count() == 5
