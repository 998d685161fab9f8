"""Hand-written cases for the rules, key recovery, rollups, reports and boundaries.

All rows here are made up for the test; ids such as A, B, K1 stand for owners and API keys.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import bag, spark_rows
from kestrel.functions.keys import recovered_key
from kestrel.functions.rules import classify
from kestrel.functions.symbols import is_valid_symbol
from kestrel.operators import activity as act
from kestrel.operators import categorise as cat
from kestrel.operators import logs as lg
from kestrel.operators import market as mk
from kestrel.operators import reports as rep

PATHS = [
    ("/gobroker/api/v1/orders", "live_v1", "live_v1", "live_v1"),
    ("/gobroker/api/v2/account", "live_v2", "live_v2", "live_v2"),
    ("/papertrader/api/v1/orders", "paper_v1", "paper_v1", "paper_v1"),
    ("/papertrader/api/v2/positions", "paper_v2", "paper_v2", "paper_v2"),
    ("/papertrader/api/_internal/home", "other", "other", "paper_dash"),
    ("/apigateway/_tradingview/quotes", "tradingview", "tradingview", "tradingview"),
    ("/papertrader/api/_tradingview/x", "other", "other", "tradingview"),
    ("/gobroker/api/_tradingview/x", "other", "other", "tradingview"),
    ("/gobroker/api/_ifttt/hook", "other", "other", "ifttt"),
    ("/gobroker/api/_zaam/x", "other", "other", "zaam"),
    ("/gobroker/api/_internal/owners", "internal", "internal", "internal"),
    ("/gomarkets/bars", "data", "data", "data"),
    ("/stream", "other", "other", "data"),
    ("/gobroker/api/_polygon/auth", "polygon", "polygon", "polygon"),
    ("/gobroker/api/_polygon/stream", "polygon", "polygon", "data"),
    ("/_brokerapi/v1/accounts", "other", "brokerapi", "brokerapi"),
    ("/_brokerdash/internal/x", "other", "other", "brokerinternal"),
    ("/_internalbrokerapi/x", "other", "other", "brokerinternal"),
    ("/oauth/token", "other", "other", "oauth"),
    ("/edge/gobroker/api/v1/orders", "other", "other", "live_v1"),
    ("/gobroker/api/Xinternal/owners", "other", "other", "internal"),
    ("/gobroker/api/_internal", "other", "other", "other"),
    (None, "other", "other", "other"),
    ("/GOBROKER/API/V1/orders", "other", "other", "other"),
    (" /gobroker/api/v1/orders", "other", "other", "live_v1"),
]


def test_three_rule_sets(spark):
    df = spark.createDataFrame([(p,) for p, *_ in PATHS], "path string")
    got = df.select("path", *[classify("path", r).alias(r) for r in ("full", "incremental", "pattern")])
    assert bag(spark_rows(got)) == bag(PATHS)


BODIES = [
    (r'"{\"api_key_id\":\"K9\"}"', "K9"),
    (r'"{\"api_key_id\":\"K9\",\"x\":\"y\"}"', r'K9\",\"x\":\"y'),
    (r'"{\"api_key_id\":\"\"}"', r'"{\"api_key_id\":\"\"}"'),
    ('{"api_key_id":"K9"}', '{"api_key_id":"K9"}'),
    ("pre" + r'"{\"api_key_id\":\"K9\"}"' + "post", "preK9post"),
    (None, None),
]


def test_key_recovery(spark):
    rows = [("/gobroker/api/_polygon/auth", "KX", body) for body, _ in BODIES]
    rows.append(("/gobroker/api/v1/orders", "KX", BODIES[0][0]))
    df = spark.createDataFrame(rows, "path string, key_id string, body string")
    got = [r[0] for r in df.select(recovered_key(F.col("path"), F.col("key_id"), F.col("body"))).collect()]
    assert got == [want for _, want in BODIES] + ["KX"]


def ts(day, hour):
    return dt.datetime(2024, 1, day, hour)


@pytest.fixture()
def categorised(spark):
    rows = [
        (ts(2, 15), "A", "K1", "data"),
        (ts(2, 16), None, "K1", "data"),
        (ts(2, 17), "B", "K2", "data"),
        (ts(3, 3), "B", None, "live_v2"),
        (ts(3, 15), None, "K3", "polygon"),
        (ts(3, 16), "", "K4", "other"),
    ]
    return spark.createDataFrame(rows, "ts timestamp_ntz, owner_id string, key_id string, access_kind string")


def test_mapping_summary_and_activity(spark, categorised):
    mapping = act.key_mapping(categorised)
    assert bag(spark_rows(mapping)) == bag([("K1", "A"), ("K1", None), ("K2", "B"), ("K3", None), ("K4", "")])
    summary = act.owner_access_summary(categorised, mapping)
    d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert bag(spark_rows(summary)) == bag([
        ("A", d2, "data", 3), (None, d2, "data", 1), ("B", d2, "data", 1), ("B", d3, "live_v2", 1),
        (None, d3, "polygon", 1)])
    activity = act.build_activity(categorised, mapping)
    assert bag(spark_rows(activity)) == bag([
        (d2, "A", "data", 1), (d2, "A", "data", 2), (d2, "B", "data", 1), (d2, "B", "live_v2", 1),
        (d3, "", "other", 1)])
    rolling = rep.rolling_active_owners(activity, "2024-03-01")
    assert spark_rows(rolling.orderBy("dt")) == [(d2 + dt.timedelta(days=i), 2) for i in range(30)]


def test_weekly_activity_and_balance(spark, categorised):
    activity = act.build_activity(categorised, act.key_mapping(categorised))
    balances = spark.createDataFrame(
        [(1, dt.date(2024, 1, 3), Decimal(10)), (1, dt.date(2024, 1, 9), Decimal(10)),
         (2, dt.date(2024, 1, 3), Decimal(0))],
        "account_id bigint, asof date, equity decimal(18,2)")
    owners = spark.createDataFrame([(1, "B"), (1, "C"), (2, "A")], "account_id bigint, owner_id string")
    aligned = rep.align_weekly_owners(rep.weekly_active_owners(activity, "2024-01-10"),
                                      rep.weekly_funded_owners(balances, owners))
    report = rep.weekly_activity_and_balance(aligned)
    assert spark_rows(report) == [(dt.date(2024, 1, 1), 3, 2, 4), (dt.date(2024, 1, 8), 0, 2, 2)]


def test_daily_groups_and_zero_rows(spark):
    activity = spark.createDataFrame(
        [(dt.date(2024, 1, 5), "A", "data", 1), (dt.date(2024, 1, 6), "A", "live_v1", 1),
         (dt.date(2024, 1, 6), "B", "live_v2", 3), (dt.date(2024, 1, 6), "", "other", 1)],
        "dt date, owner_id string, access_kind string, count bigint")
    got = spark_rows(rep.daily_active_by_kind(activity))
    assert got == [(dt.date(2024, 1, 5), 0, 0, 0, 0, 0, 0), (dt.date(2024, 1, 6), 2, 0, 0, 0, 0, 1)]
    approx = spark_rows(rep.approx_daily_active_by_kind(activity))
    assert approx == [(dt.date(2024, 1, 5), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
                      (dt.date(2024, 1, 6), 2.0, 0.0, 0.0, 0.0, 0.0, 1.0)]


def test_new_york_days_follow_daylight_saving(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 4, 30), "A", "data"),
                                (dt.datetime(2024, 7, 2, 4, 30), "A", "data")],
                               "ts timestamp_ntz, owner_id string, access_kind string")
    days = sorted(r.dt for r in act.direct_activity(df).collect())
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 7, 2)]


def test_after_last_day_boundary(spark):
    activity = spark.createDataFrame([(dt.date(2024, 1, 2), "A", "data", 1)],
                                     "dt date, owner_id string, access_kind string, count bigint")
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 3, 0, 0),), (dt.datetime(2024, 1, 3, 3, 0),)],
                                 "ts timestamp_ntz")
    assert [r.ts for r in act.after_last_day(rows, activity).collect()] == [dt.datetime(2024, 1, 3, 3, 0)]


def test_since_bounds(spark):
    rows = spark.createDataFrame([(dt.datetime(2019, 1, 1),), (dt.datetime(2018, 12, 31, 23, 59),)],
                                 "ts timestamp_ntz")
    assert cat.since(rows, "2019-01-01 00:00:00", inclusive=True).count() == 1
    assert cat.since(rows, "2019-01-01 00:00:00", inclusive=False).count() == 0


LINES = [
    ("x/2024/01/01/a", 1, "2024-01-01 10:00:00\thttp\t{}"),
    ("x/2024/01/01/a", 2, "\t\t"),
    ("x/2024/01/01/a", 3, "2024-01-01 10:00:00\thttp"),
    ("x/2024/01/01/a", 4, "2024-01-01 10:00:00\thttp\t{}\textra"),
    ("x/2024/01/01/a", 5, "2024-02-30 10:00:00\thttp\t{}"),
    ("x/2024/01/01/a", 6, "2024-01-01 10:00:00.1234567\thttp\t{}"),
    ("x/2024/01/01/a", 7, '2024-01-01 10:00:00\thttp\t{"a":1} trailing'),
    ("x/2024/01/01/a", 8, '2024-01-01 10:00:00\thttp\t{"a":1}]'),
    ("x/2024/01/01/a", 9, '2024-01-01 10:00:00\thttp\t{"a":NaN}'),
    ("x/2024/01/01/a", 10, '2024-01-01 10:00:00\thttp\t {"a":1,"a":2} '),
    ("x/2024/01/01/a", 11, "   "),
    ("x/2024/01/01/a", 12, "2024-01-01 10:00:00\thttp\t[1,2]"),
    ("x/2024/01/01/a", 13, '2024-01-01 10:00:00\thttp\t"text"'),
    ("x/2024/01/01/a", 14, "2024-01-01 10:00:00\n\thttp\t{}"),
    ("x/2024/01/01/a", 15, "2024-01-01 10:00:00\thttp\t[1]]"),
    ("x/2024/01/01/a", 16, "2024-01-01 10:00:00\thttp\t[[1],[2]]"),
    ("x/2024/01/01/a", 17, '2024-01-01 10:00:00\thttp\t{"a":1} ]'),
    ("x/2024/01/01/a", 18, '2024-01-01 10:00:00\thttp\t"]"'),
    ("x/2024/01/01/a", 19, '2024-01-01 10:00:00\thttp\t{"a":[1]}  '),
]


def test_line_validity(spark):
    lines = spark.createDataFrame(LINES, "file string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in lg.parse(lines).collect()}
    assert got == {1: None, 2: None, 3: "fields", 4: "fields", 5: "timestamp", 6: "timestamp", 7: "json",
                   8: "json", 9: "json", 10: None, 11: None, 12: None, 13: None, 14: "timestamp",
                   15: "json", 16: None, 17: "json", 18: None, 19: None}


def test_request_fields_body_forms(spark):
    docs = ['{"path":"/p","body":null}', '{"path":"/p","body":""}', '{"path":"/p"}',
            '{"path":"/p","path":"/q","elapsed":180000.0,"query":{"a":[1,true]},"body":{"x":1}}']
    accepted = spark.createDataFrame([("f", i, None, None, d) for i, d in enumerate(docs)],
                                     "file string, line_no bigint, day date, ts timestamp_ntz, b string")
    rows = {r.line_no: r for r in lg.request_fields(accepted).collect()}
    assert [rows[i].body for i in range(4)] == ["null", None, None, '{"x":1}']
    assert (rows[3].path, rows[3].elapsed, rows[3].query) == ("/q", "180000.0", '{"a":[1,true]}')


def test_symbols_and_bar_selection(spark):
    symbols = ["AAPL", "BRK.A", ".", "aapl", "A1", "A-B", "", "AAPLw"]
    df = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    assert [r[0] for r in df.select(is_valid_symbol(F.col("symbol"))).collect()] == [
        True, True, True, False, False, False, False, False]
    day = dt.date(2024, 1, 2)
    first, later = dt.datetime(2024, 1, 3, 5), dt.datetime(2024, 1, 4, 5)
    bars = spark.createDataFrame(
        [(day, first, 0, 0, "OLD", 1), (day, first, 0, 1, "NEW", 2), (day, first, 1, 0, "NEW", 2),
         (day, later, 0, 0, "NEW", 3), (day, later, 0, 1, "LATE", 4), (day, later, 0, 2, "bad", 5)],
        "asof date, fetched_at timestamp_ntz, page int, idx int, symbol string, v int"
    ).select("asof", "fetched_at", "symbol", *[F.col("v").cast("decimal(38,10)").alias(c) for c in mk.VALUE_COLUMNS])
    stored = spark.createDataFrame([(day, "OLD")], "asof date, symbol string")
    got = sorted((r.symbol, int(r.open)) for r in mk.bars_to_add(bars, stored).collect())
    assert got == [("LATE", 4), ("NEW", 2), ("NEW", 2)]


def test_empty_pages_give_no_bars(spark):
    responses = spark.createDataFrame(
        [(dt.date(2024, 1, 6), dt.datetime(2024, 1, 7), 0, "{}"),
         (dt.date(2024, 1, 6), dt.datetime(2024, 1, 8), 0, '{"status":"OK","results":[]}')],
        "asof date, fetched_at timestamp_ntz, page int, payload string")
    assert mk.explode_bars(responses).count() == 0
    assert spark_rows(mk.empty_days(responses)) == [(dt.date(2024, 1, 6), 2, ["OK"])]


def test_broker_prefilter_keeps_escaped_paths(spark):
    # made-up lines: the second spells the path with a unicode escape
    lines = spark.createDataFrame([
        ("x/2024/01/01/a", 1, '2024-01-01 10:00:00\thttp\t{"path":"/_brokerapi/v1"}'),
        ("x/2024/01/01/a", 2, '2024-01-01 10:00:00\thttp\t{"path":"/_broker\\u0061pi/v1"}'),
        ("x/2024/01/01/a", 3, '2024-01-01 10:00:00\thttp\t{"path":"/gobroker/api/v1"}'),
    ], "file string, line_no bigint, line string")
    kept = lg.may_mention(lines, "brokerapi")
    assert sorted(r.line_no for r in kept.collect()) == [1, 2]
    rows = lg.broker_only(lg.request_fields(lg.accepted_lines(kept, lines.limit(0).select("file"))))
    assert sorted(r.path for r in rows.collect()) == ["/_brokerapi/v1", "/_brokerapi/v1"]
