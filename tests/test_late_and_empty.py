"""Late and empty stream batches, ingest runs with nothing to load, and reports with stray dates, on made-up rows."""

from __future__ import annotations

import datetime as dt
import gzip
import re

import pytest
from pyspark.sql import functions as F

from helpers import bag, spark_rows
from kestrel.functions import logline as ll
from kestrel.operators import activity as act
from kestrel.operators import market as mk
from kestrel.operators import reports as rep
from kestrel.plans import activity, ingest, landing, reports, streams
from kestrel.sources.tables import SCHEMAS
from kestrel.sources.warehouse import Warehouse

REQUEST = {"owner_id": None, "key_id": None, "path": "/gobroker/api/v2/orders", "body": None}


def write_requests(spark, folder: str, *files: list[dict]) -> None:
    """One file per batch, older files first."""
    for rows in files:
        names = [c.split(" ")[0] for c in SCHEMAS["http_logs"].split(", ")]
        data = [tuple((REQUEST | r).get(n) for n in names) for r in rows]
        spark.createDataFrame(data, SCHEMAS["http_logs"]).coalesce(1).write.mode("append").parquet(f"{folder}/http_logs.parquet")


def at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} 15:00:00")


def test_late_batch_keeps_owners_active_afterwards(spark, tmp_path):
    folder = str(tmp_path / "landed")
    write_requests(spark, folder, [{"ts": at(f"2024-02-{d:02d}"), "owner_id": f"o{d}"} for d in range(5, 25, 3)],
                   [{"ts": at("2024-02-01"), "owner_id": "late"}])
    got = streams.stream_rolling_active_owners(spark, folder, "2024-03-15", str(tmp_path / "wh"), files_per_trigger=1)
    assert bag(spark_rows(got)) == bag(spark_rows(reports.rolling_active_owners(spark, folder, "2024-03-15")))


@pytest.mark.parametrize("stream, batch", [
    (streams.stream_key_mapping, activity.key_pairs),
    (streams.stream_direct_activity, activity.direct_activity),
])
def test_batch_without_rows(spark, tmp_path, stream, batch):
    folder = str(tmp_path / "landed")
    write_requests(spark, folder, [{"ts": at("2024-02-01")}], [{"ts": at("2024-02-02"), "owner_id": "o", "key_id": "PK1"}])
    got = stream(spark, folder, str(tmp_path / "wh"), files_per_trigger=1)
    assert bag(spark_rows(got)) == bag(spark_rows(batch(spark, folder))) and got.count() == 1


def test_first_rolling_batch_without_api_activity(spark, tmp_path):
    folder = str(tmp_path / "landed")
    write_requests(spark, folder, [{"ts": at("2024-02-01"), "owner_id": "o", "path": "/other"}], [{"ts": at("2024-02-02"), "owner_id": "o"}])
    got = streams.stream_rolling_active_owners(spark, folder, "2024-02-04", str(tmp_path / "wh"), files_per_trigger=1)
    assert sorted(spark_rows(got))[:1] == [(dt.date(2024, 2, 2), 1)]


def test_streams_without_any_row_to_keep(spark, tmp_path):
    folder = str(tmp_path / "landed")
    spark.createDataFrame([("logs/2024/01/01/a.gz", 1, "bad line")], SCHEMAS["log_lines"]).write.parquet(f"{folder}/log_lines.parquet")
    assert streams.stream_ingest_logs(spark, folder, str(tmp_path / "a")).count() == 0
    page = (dt.date(2024, 1, 2), at("2024-01-03"), 0, '{"status":"OK"}')
    spark.createDataFrame([page], SCHEMAS["bar_responses"]).write.parquet(f"{folder}/bar_responses.parquet")
    spark.createDataFrame([], SCHEMAS["daily_bars"]).write.parquet(f"{folder}/daily_bars.parquet")
    assert streams.stream_bar_load(spark, folder, str(tmp_path / "b")).count() == 0


def test_ingest_opens_only_pending_objects(spark, tmp_path):
    line = '2024-01-0{0} 10:00:00\thttp\t{{"path":"/brokerapi/{0}","elapsed":1.50}}\n'
    whole = {d: gzip.compress(line.format(d).encode()) for d in (1, 2, 3, 4)}
    stored = {"2024/01/01/_broken": whole[1][:20], "2024/01/02/a.log.gz": whole[2] + whole[2], "2024/01/02/_x.gz": whole[3], "2024/01/02/.x.gz": whole[4], "2024/01/03/empty": b"", "2024/01/04/newest": b"no gzip"}
    marks = spark.createDataFrame([(at("2024-01-01"),)], "ts timestamp_ntz")
    objects = spark.createDataFrame([*stored.items()], "key string, content binary")
    store = Warehouse(spark, str(tmp_path / "rows"))
    assert [(r.path, r.elapsed) for r in ingest.ingest_objects(objects, marks, store).orderBy("path").collect()] == [
        ("/brokerapi/2", "1.50"), ("/brokerapi/2", "1.50"), ("/brokerapi/3", "1.50"), ("/brokerapi/4", "1.50")]

    root = tmp_path / "archive"
    for key, content in stored.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)
    files = Warehouse(spark, str(tmp_path / "files"))
    assert ingest.ingest_folder(spark, str(root), marks, files).count() == 4
    done = spark.createDataFrame([(at("2024-01-03"),)], "ts timestamp_ntz")
    idle = Warehouse(spark, str(tmp_path / "idle"))
    assert ingest.ingest_folder(spark, str(root), done, idle).count() == 0
    assert ingest.ingest_objects(objects, done, Warehouse(spark, str(tmp_path / "idle2"))).count() == 0
    assert [r.ts for r in idle.read("log_checkpoints", "ts timestamp_ntz").collect()] == [None]

    broken = objects.withColumn("key", F.regexp_replace("key", "2024/01/01", "2024/01/02"))
    failing = Warehouse(spark, str(tmp_path / "failing"))
    with pytest.raises(Exception):
        ingest.ingest_objects(broken, marks, failing)
    assert not failing.has("requests") and not failing.has("log_checkpoints")


def test_numbers_stay_as_written(spark):
    text = r'{"path":"a 1.50 \" 2","elapsed":1.50,"acc_id":1e-05,"query":12345678.9,"method":"\\","key_id":{"a":1},"env":null}'
    row = spark.createDataFrame([(text,)], "b string").select(ll.request_document(F.col("b")).alias("m"))
    got = row.select(*[ll.text_member("m", n).alias(n) for n in ("path", "elapsed", "acc_id", "query", "method", "key_id", "env")]).first()
    assert tuple(got) == ('a 1.50 " 2', "1.50", "1e-05", "12345678.9", "\\", '{"a":1}', None)


BARS = "asof date, fetched_at timestamp_ntz, symbol string, open int, high int, low int, close int, volume int"


def test_bar_that_gains_its_volume_is_a_revision(spark):
    day = dt.date(2024, 1, 2)
    bars = spark.createDataFrame([(day, at("2024-01-03"), "A", 1, 1, 1, 1, None), (day, at("2024-01-04"), "A", 1, 1, 1, 1, 5)], BARS)
    assert [(r.fetches, r.versions) for r in mk.bar_revisions(bars).collect()] == [(2, 2)]
    with pytest.raises(Exception, match="bar without volume"):
        mk.bars_to_add(bars, spark.createDataFrame([], SCHEMAS["daily_bars"])).collect()


def rows_of_activity(spark, *rows: tuple[str, str, str]):
    return spark.createDataFrame([(dt.date.fromisoformat(d), o, k, 1) for d, o, k in rows], activity.ACTIVITY_SCHEMA)


def test_future_activity_does_not_end_the_last_month(spark):
    rows = rows_of_activity(spark, ("2024-02-05", "a", "data"), ("2024-03-05", "a", "data"), ("2024-02-09", "b", "data"), ("2031-01-01", "a", "data"))
    got = [tuple(r)[1:] for r in rep.owner_churn(rows, "2024-04-01").collect()]
    assert got == [(2, 1, 0), (1, None, 0)]


def test_dashboard_use_leaves_an_owner_idle(spark):
    rows = rows_of_activity(spark, ("2024-01-01", "x", "data"), ("2024-02-06", "a", "internal"), ("2024-02-07", "b", "live_v2"))
    weeks = [dt.date(2024, 1, 15), dt.date(2024, 2, 12)]
    funded = spark.createDataFrame([(w, o) for w in weeks for o in "ab"], "dt date, owner_id string")
    assert spark_rows(rep.funded_idle_owners(rows, funded)) == [(weeks[1], "a")]


def test_estimate_is_refreshed_after_a_stray_future_day(spark, tmp_path):
    folder, store = str(tmp_path / "landed"), str(tmp_path / "wh")
    write_requests(spark, folder, [{"ts": at("2024-02-01"), "owner_id": "a"}, {"ts": at("2031-01-01"), "owner_id": "a"}])
    reports.refresh_rolling_estimate(spark, folder, "2024-02-02", store)
    write_requests(spark, folder, [{"ts": at("2024-02-02"), "owner_id": "b"}])
    got = dict(spark_rows(reports.refresh_rolling_estimate(spark, folder, "2024-02-03", store)))
    assert got == {dt.date(2024, 2, 1): 1, dt.date(2024, 2, 2): 2}


def test_estimate_follows_rows_that_arrive_late(spark, tmp_path):
    folder, store = str(tmp_path / "landed"), str(tmp_path / "wh")
    write_requests(spark, folder, [{"ts": at(f"2024-02-0{d}"), "owner_id": "a"} for d in (1, 2, 3, 4, 5)])
    reports.refresh_rolling_estimate(spark, folder, "2024-02-06", store)
    write_requests(spark, folder, [{"ts": at("2024-02-02"), "owner_id": "late"}, {"ts": at("2024-02-05"), "owner_id": "b"}])
    got = spark_rows(reports.refresh_rolling_estimate(spark, folder, "2024-02-06", store))
    assert bag(got) == bag(spark_rows(reports.refresh_rolling_estimate(spark, folder, "2024-02-06"))) and max(got)[1] == 3


def made_up_lines(spark, *requests: tuple[str, str, str]):
    """Archive lines given as archive day, time and owner."""
    line = '%s 15:00:00\thttp\t{"path":"/gobroker/api/v2/orders","owner_id":"%s"}'
    rows = [(f"x/{day.replace('-', '/')}/a.gz", i, line % (ts, owner)) for i, (day, ts, owner) in enumerate(requests)]
    return spark.createDataFrame(rows, SCHEMAS["log_lines"])


def test_landing_rewrites_only_touched_days_and_reads_only_their_folders(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    landing.start_history(made_up_lines(spark, *[(f"2024-01-0{d}", f"2024-01-0{d}", "a") for d in (1, 2, 3, 4)]), store)
    files = set(activity.stored_activity(spark, store.path("activity")).inputFiles())
    late = made_up_lines(spark, ("2024-01-05", "2024-01-02", "b"), ("2024-01-05", "2024-01-05", "a"))
    for _ in range(2):  # the second landing changes nothing
        got = landing.land_requests(late, store)
        assert sorted((str(r.dt), r.owner_id, r["count"]) for r in got.collect()) == [("2024-01-02", "a", 1), ("2024-01-02", "b", 1), ("2024-01-05", "a", 1)]
        assert landing.stored_requests(spark, store).count() == 6
    now = set(activity.stored_activity(spark, store.path("activity")).inputFiles())
    assert {f.split("day=")[1][:10] for f in now ^ files} == {"2024-01-02", "2024-01-05"}

    requests = landing.stored_requests(spark, store)
    for fresh in (act.from_local_day(requests, F.lit("2024-01-04").cast("date")),
                  act.after_last_day(requests, activity.stored_activity(spark, store.path("activity")))):
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[.*?\bday#\d+ >= ", plan)


def test_a_load_that_has_just_run_is_fresh(spark, tmp_path):
    folder, store = str(tmp_path / "landed"), str(tmp_path / "wh")
    line = '2024-01-0{0} 10:00:00\thttp\t{{"path":"/brokerapi"}}'
    spark.createDataFrame([(f"x/2024/01/0{d}/a", 1, line.format(d)) for d in (1, 2, 3)], SCHEMAS["log_lines"]).write.parquet(f"{folder}/log_lines.parquet")
    for name in ("log_checkpoints", "bar_responses", "daily_bars"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    ingest.ingest_logs(spark, folder, store)
    lag = {r.source: r.lag_days for r in ingest.load_freshness(spark, folder, store).collect()}
    assert lag == {"log_archive": 1, "daily_bars": None}
