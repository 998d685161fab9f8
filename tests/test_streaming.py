"""Streaming jobs end with exactly the batch results, over several micro-batches and after a restart.

The landed tables are rewritten as several files in a scratch folder, newest requests first, so each
micro-batch holds one file and later batches bring late rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import bag, spark_rows
from kestrel.operators import categorise as cat
from kestrel.plans import activity, ingest, market, reports, streams
from kestrel.plans.common import inputs
from kestrel.sources.warehouse import Warehouse
from kestrel.streaming import jobs


@pytest.fixture(scope="module")
def split_dir(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("split"))
    t = inputs(spark, sf001)
    logs = t.http_logs.withColumn("part", F.when(F.col("ts") >= "2024-03-01", 0)
                                  .when(F.col("ts") >= "2024-02-01", 1).otherwise(2))
    for part in (0, 1, 2):
        logs.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            f"{folder}/http_logs.parquet")
    lines = t.log_lines.withColumn("part", F.substring("file", 13, 10) < "2024/02/15")
    for part in (False, True):
        lines.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            f"{folder}/log_lines.parquet")
    responses = t.bar_responses.withColumn("part", F.col("fetched_at") < "2024-02-15")
    for part in (True, False):
        responses.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(
            f"{folder}/bar_responses.parquet")
    t.daily_bars.write.parquet(f"{folder}/daily_bars.parquet")
    return folder


def test_stream_categorise_requests(spark, sf001, split_dir, scratch):
    got = streams.stream_categorise_requests(spark, split_dir, scratch, files_per_trigger=1)
    want = cat.categorise(inputs(spark, sf001).http_logs, "incremental", identified_only=True)
    assert bag(spark_rows(got)) == bag(spark_rows(want))
    again = streams.stream_categorise_requests(spark, split_dir, scratch, files_per_trigger=1)
    assert again.count() == want.count()


def test_stream_key_mapping(spark, sf001, split_dir, scratch):
    got = streams.stream_key_mapping(spark, split_dir, scratch, files_per_trigger=1)
    assert bag(spark_rows(got)) == bag(spark_rows(activity.key_pairs(spark, sf001)))


def test_stream_direct_activity(spark, sf001, split_dir, scratch):
    got = streams.stream_direct_activity(spark, split_dir, scratch, files_per_trigger=1)
    assert bag(spark_rows(got)) == bag(spark_rows(activity.direct_activity(spark, sf001)))


def test_stream_rolling_active_owners(spark, sf001, split_dir, scratch):
    got = streams.stream_rolling_active_owners(spark, split_dir, warehouse_dir=scratch, files_per_trigger=1)
    want = reports.rolling_active_owners(spark, sf001)
    assert bag(spark_rows(got)) == bag(spark_rows(want))
    again = streams.stream_rolling_active_owners(spark, split_dir, warehouse_dir=scratch, files_per_trigger=1)
    assert bag(spark_rows(again)) == bag(spark_rows(want))


def test_stream_ingest_logs(spark, sf001, split_dir, scratch):
    got = streams.stream_ingest_logs(spark, split_dir, scratch, files_per_trigger=1)
    want = ingest.extract_http_fields(spark, sf001).where(F.col("path").contains("brokerapi"))
    assert bag(spark_rows(got)) == bag(spark_rows(want))


def test_stream_bar_load(spark, sf001, split_dir, scratch):
    got = streams.stream_bar_load(spark, split_dir, scratch, files_per_trigger=1)
    assert bag(spark_rows(got)) == bag(spark_rows(market.load_daily_bars(spark, sf001)))


def test_merging_stream_state_survives_a_stop_between_its_renames(spark, sf001, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    want = bag(spark_rows(streams.stream_key_mapping(spark, sf001, store.root)))
    (tmp_path / "key_mapping").rename(tmp_path / "key_mapping.replaced-0")
    jobs.compact_state(spark, store)
    pairs = spark.read.parquet(store.path("key_mapping"))
    assert {r.batch_id for r in pairs.select("batch_id").distinct().collect()} == {jobs.MERGED}
    assert bag(spark_rows(pairs.drop("batch_id"))) == want
    assert bag(spark_rows(streams.stream_key_mapping(spark, sf001, store.root))) == want
