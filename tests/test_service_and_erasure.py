"""Service per partner firm, erasure and the nightly warehouse run, on small made-up rows and on the landed tables."""

from __future__ import annotations

import datetime as dt
import json

from helpers import bag, spark_rows
from kestrel.operators import erasure as er
from kestrel.operators import orders
from kestrel.plans import erasure, ingest, reports
from kestrel.sources.tables import SCHEMAS
from kestrel.sources.warehouse import Warehouse


def _line(time: str, **members) -> str:
    return f"{time}\thttp\t{json.dumps({'path': '/brokerapi/v1/accounts', **members})}"


def test_partner_service_report(spark, tmp_path):
    """Made-up archive lines: repeated, spoiled, without time or firm, with numbers as text and in exponent form."""
    day = "2024-03-05 10:00:00"
    lines = [_line(day, correspondent="AA", acc_id=f"a{i % 7}", status=200, elapsed=i) for i in range(1, 41)]
    lines += [lines[0]] * 5 + ["spoiled", f"{day}\thttp\t{{", " \t"]
    lines += [_line(day, correspondent="AA", status=s, elapsed=e) for s, e in [(429, "1e3"), ("404", None), (503, "slow"), (400, "x")]]
    lines += [_line("", status=599), _line(day, correspondent="", acc_id="", elapsed=2.5), _line(day, correspondent="AA", path="/other")]
    rows = [(f"logs/2024/03/0{5 + i % 2}/f{i % 3}", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMAS["log_lines"]).write.parquet(f"{tmp_path}/log_lines.parquet")
    on = dt.date(2024, 3, 5)
    # 41 measured times: the 39th is the smallest that 95 % do not exceed.
    want = [(on, "AA", 44, 7, 1, 2, 1, 39.0), (None, None, 1, 0, 0, 0, 1, None), (on, "", 1, 0, 0, 0, 0, 2.5)]
    assert bag(spark_rows(ingest.partner_service_report(spark, str(tmp_path)))) == bag(want)


def test_orders_that_count(spark):
    """Made-up bodies: one order, several, and items that are no orders."""
    good = {"symbol": "AB", "side": "buy", "qty": "2", "limit_price": 10.5}
    bodies = [good, {"orders": [good, {**good, "side": "sell", "qty": 3, "limit_price": None}, {**good, "qty": 0}, {**good, "symbol": 5}, 7]},
              {**good, "side": "hold"}, {**good, "qty": "many"}, {"orders": []}, [], "text"]
    rows = [("/papertrader/v1/orders", json.dumps(b), "post", dt.datetime(2024, 3, 5, 2)) for b in bodies] + [("/v1/orders", "{", "POST", None)]
    requests = spark.createDataFrame([*rows, rows[0]], "path string, body string, method string, ts timestamp_ntz")
    assert [(r.side, int(r.qty)) for r in orders.placed_orders(requests).orderBy("side", "qty").collect()] == [("buy", 2), ("buy", 2), ("sell", 3)]
    bars = spark.createDataFrame([(dt.date(2024, 3, 4), "AB", 11, 12)], "asof date, symbol string, low int, high int")
    assert [tuple(map(int, r[3:])) for r in orders.order_flow(orders.placed_orders(requests), bars).collect()] == [(3, 4, 3, 2, 0)]


def test_erasing_again_removes_nothing(spark, sf001, tmp_path):
    kept = erasure.erase_closed_owners(spark, sf001, f"{tmp_path}/store")
    store = Warehouse(spark, f"{tmp_path}/store")
    removed = store.read("erasures").first().removed
    assert removed > 0 and removed + kept.count() == spark.read.parquet(f"{sf001}/http_logs.parquet").count()
    tables = [spark.read.schema(SCHEMAS[name]).parquet(f"{sf001}/{name}.parquet") for name in ("owners", "access_keys", "account_owners")]
    names = er.identifiers(*tables)
    assert er.naming_nobody(kept, names).count() == kept.count()
    for table in ("categorised", "key_mapping", "activity"):
        assert store.read(table).selectExpr("lower(owner_id) AS name").join(names, "name").count() == 0


def test_nightly_warehouse_run(spark, sf001, tmp_path):
    found = {r.table_name: r for r in reports.nightly_warehouse_run(spark, sf001, str(tmp_path)).collect()}
    store = Warehouse(spark, str(tmp_path))
    assert set(found) == set(reports.NIGHTLY_TABLES)
    assert all(store.read(name).count() == row.row_count > 0 for name, row in found.items())
    assert found["key_mapping"].last_day is None
    assert bag(spark_rows(store.read("activity"))) == bag(spark_rows(reports.activity_rows(spark, sf001)))
