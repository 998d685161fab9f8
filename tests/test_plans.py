"""Physical plans: no Python in the transforms, no nested-loop or cartesian joins, filters reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from kestrel.operators import categorise as cat
from kestrel.operators import market as mk
from kestrel.plans import activity, audit, ingest, market, reports
from kestrel.plans.common import inputs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [
    activity.categorise_logs, activity.owner_access_summary, activity.unattributed_key_requests,
    reports.daily_active_by_kind, reports.rolling_active_owners, reports.weekly_activity_and_balance,
    reports.approx_rolling_active_owners, ingest.extract_http_fields, ingest.log_file_report,
    ingest.pending_log_days, market.bar_revisions, audit.key_registry_audit, audit.revoked_key_requests,
    audit.shared_key_days, activity.key_usage_summary, reports.owner_churn, reports.funded_idle_owners,
    reports.monthly_active_owners, ingest.load_freshness,
])
def test_no_python_and_no_nested_loops(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not [word for word in FORBIDDEN if word in text]


def test_time_cutoff_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(cat.categorise_full(inputs(spark, sf001).http_logs))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2019-01-01T00:00)]" in text
    assert "ReadSchema: struct<path:string,owner_id:string,key_id:string,body:string,ts:timestamp_ntz>" in text


def test_new_bars_use_an_anti_join(spark, sf001):
    t = inputs(spark, sf001)
    text = plan_text(mk.bars_to_add(mk.explode_bars(t.bar_responses), t.daily_bars))
    assert "LeftAnti" in text
    assert not [word for word in FORBIDDEN if word in text]
