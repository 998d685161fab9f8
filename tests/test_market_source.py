"""Fetching responses through the Python data source, and loading them.

The responses below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.operators import market as mk
from kestrel.sources.market import market_responses, recent_dates

PAYLOADS = {
    "2024-01-02": '{"status":"OK","results":[{"T":"AAA","o":1.5,"h":2,"l":1,"c":1.75,"v":100,"t":1},'
                  '{"T":"bad1","o":1,"h":1,"l":1,"c":1,"v":1,"t":1}]}',
    "2024-01-03": '{"status":"OK","results":[{"T":"BRK.A","o":10,"h":11,"l":9,"c":10.5,"v":7,"t":1}]}',
    "2024-01-06": '{"status":"OK","queryCount":0}',
}


def fake_fetch():
    payloads = dict(PAYLOADS)
    return lambda day: payloads[day]


def test_recent_dates_are_five_calendar_days():
    assert recent_dates(dt.date(2024, 1, 8)) == [dt.date(2024, 1, d) for d in (8, 7, 6, 5, 4)]


def test_fetch_and_explode(spark):
    dates = [dt.date.fromisoformat(d) for d in PAYLOADS]
    responses = market_responses(spark, fake_fetch(), dates)
    assert responses.count() == 3
    bars = sorted((r.asof, r.symbol, float(r.close)) for r in mk.valid_bars(mk.explode_bars(responses)).collect())
    assert bars == [(dt.date(2024, 1, 2), "AAA", 1.75), (dt.date(2024, 1, 3), "BRK.A", 10.5)]


def test_failed_fetch_fails_the_read(spark):
    with pytest.raises(Exception):
        market_responses(spark, fake_fetch(), [dt.date(2024, 1, 9)]).collect()


def test_fetch_once_and_load(spark, scratch):
    from kestrel.plans.market import load_fetched_bars
    from kestrel.sources.warehouse import Warehouse
    store = Warehouse(spark, scratch)
    stored = spark.createDataFrame([(dt.date(2024, 1, 2), "AAA", 1, 1, 1, 1, 1)],
                                   "asof date, symbol string, open int, high int, low int, close int, volume int")
    stored = stored.select("asof", "symbol", *[stored[c].cast("decimal(38,10)").alias(c) for c in mk.VALUE_COLUMNS])
    dates = [dt.date.fromisoformat(d) for d in PAYLOADS]
    added = load_fetched_bars(spark, fake_fetch(), stored, store, dates)
    assert [(r.asof, r.symbol) for r in added.collect()] == [(dt.date(2024, 1, 3), "BRK.A")]
    assert store.read("bar_responses").count() == 3
    assert store.read("data_version").count() == 1
