"""Reruns leave the written tables unchanged; identity clusters match a union-find over the same pairs."""

from __future__ import annotations
from helpers import bag, spark_rows
from kestrel.plans import activity, audit, market, snapshots
from kestrel.sources.warehouse import Warehouse


def test_categorise_and_count_rerun_is_stable(spark, sf001, scratch):
    first = bag(spark_rows(activity.categorise_and_count(spark, sf001, scratch)))
    store = Warehouse(spark, scratch)
    labelled = bag(spark_rows(store.read("labelled")))
    again = bag(spark_rows(activity.categorise_and_count(spark, sf001, scratch)))
    assert again == first
    assert bag(spark_rows(store.read("labelled"))) == labelled
    assert bag(spark_rows(store.read("daily_counts").drop("day"))) == first


def test_backfill_replaces_only_its_days(spark, sf001, scratch):
    activity.categorise_and_count(spark, sf001, scratch)
    store = Warehouse(spark, scratch)
    before = bag(spark_rows(store.read("labelled")))
    rows = bag(spark_rows(activity.backfill_categorised_days(spark, sf001, "2024-02-01", "2024-02-07", scratch)))
    rows_again = bag(spark_rows(activity.backfill_categorised_days(spark, sf001, "2024-02-01", "2024-02-07", scratch)))
    assert rows == rows_again
    assert bag(spark_rows(store.read("labelled"))) == before


def test_snapshot_copies_whole_tables(spark, sf001, scratch):
    counts = dict(spark_rows(snapshots.snapshot_account_tables(spark, sf001, scratch)))
    for table, n in counts.items():
        source = spark.read.parquet(f"{sf001}/{table}.parquet")
        copy = spark.read.parquet(f"{scratch}/accounts_snapshot/{table}")
        assert copy.columns == source.columns
        assert bag(spark_rows(copy)) == bag(spark_rows(source))
        assert n == source.count()
    again = dict(spark_rows(snapshots.snapshot_account_tables(spark, sf001, scratch)))
    assert again == counts


def test_identity_clusters_match_union_find(spark, sf001):
    got = {r.owner_id: (r.cluster_owner, r.owners, r.keys)
           for r in audit.owner_identity_clusters(spark, sf001).collect()}
    pairs = [(k, o) for k, o in spark_rows(activity.key_pairs(spark, sf001)) if o not in (None, "")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key, owner in pairs:
        a, b = find(("k", key)), find(("o", owner))
        if a != b:
            parent[a] = b
    members = {}
    for key, owner in pairs:
        members.setdefault(find(("o", owner)), set()).update({("k", key), ("o", owner)})
    want = {}
    for nodes in members.values():
        owners = sorted(n[1] for n in nodes if n[0] == "o")
        keys = [n for n in nodes if n[0] == "k"]
        for owner in owners:
            want[owner] = (min(owners, key=lambda s: s.encode()), len(owners), len(keys))
    assert got == want


def test_backfill_empties_days_without_requests(spark, sf001, scratch):
    activity.categorise_and_count(spark, sf001, scratch)
    store = Warehouse(spark, scratch)
    assert store.read("labelled").where("day = date'2024-02-03'").count() > 0
    # an input without requests on the day: that day must end up empty, the others untouched
    empty_dir = f"{scratch}/empty_input"
    spark.read.parquet(f"{sf001}/http_logs.parquet").where("false").write.parquet(f"{empty_dir}/http_logs.parquet")
    before = store.read("labelled").where("day <> date'2024-02-03'").count()
    rows = activity.backfill_categorised_days(spark, empty_dir, "2024-02-03", "2024-02-03", scratch)
    assert rows.count() == 0
    assert store.read("labelled").where("day = date'2024-02-03'").count() == 0
    assert store.read("daily_counts").where("day = date'2024-02-03'").count() == 0
    assert store.read("labelled").count() == before


def test_user_snapshot_equals_its_sources(spark, sf001, scratch):
    counts = dict(spark_rows(snapshots.snapshot_user_tables(spark, sf001, scratch)))
    for table in ("users", "user_correspondents"):
        source = spark.read.parquet(f"{sf001}/{table}.parquet")
        copy = spark.read.parquet(f"{scratch}/users_snapshot/{table}")
        assert copy.columns == source.columns
        assert bag(spark_rows(copy)) == bag(spark_rows(source))
        assert counts[table] == source.count() > 0


def test_refreshed_bars_stay_when_run_again_and_follow_new_fetches(spark, sf001, scratch):
    store = Warehouse(spark, scratch)
    first = bag(spark_rows(market.refresh_stored_bars(spark, sf001, scratch)))
    files = set(spark.read.parquet(f"{scratch}/current_bars").inputFiles())
    assert bag(spark_rows(market.refresh_stored_bars(spark, sf001, scratch))) == first
    assert set(spark.read.parquet(f"{scratch}/current_bars").inputFiles()) == files
    # A made-up later fetch revises one bar and adds one; only its day is written.
    bar = '{"T":"%s","v":1,"o":2.5,"c":2.5,"h":2.5,"l":2.5}'
    payload = '{"results":[' + ",".join(bar % symbol for symbol in ("AAA", "AAA", "bad1")) + "]}"
    fetch = spark.createDataFrame([("2024-02-01", "2031-01-01 00:00:00", 0, payload)], "asof string, fetched_at string, page int, payload string")
    fetch = fetch.selectExpr("cast(asof as date) asof", "cast(fetched_at as timestamp_ntz) fetched_at", "page", "payload")
    after = bag(spark_rows(market.refresh_bars(fetch, None, store)))
    added, gone = after - first, first - after
    assert [r[1] for r in added] == ["AAA"] and len(gone) <= 1
    now = set(spark.read.parquet(f"{scratch}/current_bars").inputFiles())
    assert all("day=2024-02-01" in f for f in now ^ files)
