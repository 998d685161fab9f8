"""Access-kind rules: which part of the API a request path belongs to.

Three rule sets exist. Each is an ordered list of (text, label); the first rule that matches wins and a path
matching none (or a NULL path) is ``other``.

* The prefix sets match when the path starts with the text, case-sensitively; ``_`` is an ordinary character.
* The pattern set matches when the text occurs anywhere in the path, where ``_`` stands for any one character
  (SQL ``LIKE '%text%'``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "other"

# Anchored prefix rules of the full rebuild, in order: (path prefix, access kind).
PREFIX_RULES_FULL: list[tuple[str, str]] = [
    ("/gobroker/api/v1", "live_v1"),
    ("/gobroker/api/v2", "live_v2"),
    ("/papertrader/api/v1", "paper_v1"),
    ("/papertrader/api/v2", "paper_v2"),
    ("/apigateway/_tradingview", "tradingview"),
    ("/gobroker/api/_internal/", "internal"),
    ("/gomarkets", "data"),
    ("/gobroker/api/_polygon", "polygon"),
]

# The incremental load's prefix rules: the full set plus the broker API label at the end.
PREFIX_RULES_INCREMENTAL: list[tuple[str, str]] = PREFIX_RULES_FULL + [
    ("/_brokerapi/", "brokerapi"),
]

# Ordered substring patterns of the detailed categoriser: (LIKE pattern without the % wrappers, access kind).
PATTERN_RULES: list[tuple[str, str]] = [
    ("/gobroker/api/v1", "live_v1"),
    ("/gobroker/api/v2", "live_v2"),
    ("/papertrader/api/v1", "paper_v1"),
    ("/papertrader/api/v2", "paper_v2"),
    ("/papertrader/api/_internal", "paper_dash"),
    ("/apigateway/_tradingview", "tradingview"),
    ("/papertrader/api/_tradingview/", "tradingview"),
    ("/gobroker/api/_tradingview/", "tradingview"),
    ("/gobroker/api/_ifttt", "ifttt"),
    ("/gobroker/api/_zaam/", "zaam"),
    ("/gobroker/api/_internal/", "internal"),
    ("/gomarkets", "data"),
    ("stream", "data"),
    ("/gobroker/api/_polygon", "polygon"),
    ("/_brokerapi/", "brokerapi"),
    ("_brokerdash/internal", "brokerinternal"),
    ("_internalbrokerapi", "brokerinternal"),
    ("oauth", "oauth"),
]

RULE_SETS = {"full": PREFIX_RULES_FULL, "incremental": PREFIX_RULES_INCREMENTAL}

# Paths on this prefix carry the caller's key inside the request body rather than in key_id.
MARKET_DATA_PROXY_PREFIX = "/gobroker/api/_polygon"

# Kinds whose requests are attributed to owners through their API keys.
KEY_ATTRIBUTED_KINDS = ["polygon", "data"]

# Kinds that make an owner "API-active" in the rolling report.
TRADING_AND_DATA_KINDS = ["live_v1", "live_v2", "paper_v1", "paper_v2", "data"]

# The daily report's six owner groups: (column name, access kinds). The column spelling is the report's own.
REPORT_GROUPS: list[tuple[str, list[str]]] = [
    ("live_api_users", ["live_v1", "live_v2"]),
    ("paper_api_users", ["paper_v1", "paper_v2"]),
    ("dashboard_users", ["internal"]),
    ("polygon_users", ["polygon"]),
    ("tradinview_users", ["tradingview"]),
    ("other_users", ["other"]),
]


def _quote(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _first_match(conditions: list[tuple[str, str]]) -> Column:
    """``CASE WHEN c1 THEN l1 ... ELSE 'other' END`` as one expression.

    Built as SQL text in a single call: chaining ``F.when`` over many rules costs far more driver time
    than the executors spend evaluating it on small inputs.
    """
    branches = " ".join(f"WHEN {cond} THEN {_quote(label)}" for cond, label in conditions)
    return F.expr(f"CASE {branches} ELSE {_quote(OTHER)} END")


def classify_by_prefix(path: str, rules: list[tuple[str, str]] = PREFIX_RULES_FULL) -> Column:
    """Label of the first rule whose text starts column ``path``; ``other`` when none does or it is NULL."""
    return _first_match([(f"startswith(`{path}`, {_quote(prefix)})", label) for prefix, label in rules])


def classify_by_pattern(path: str, rules: list[tuple[str, str]] = PATTERN_RULES) -> Column:
    """Label of the first LIKE pattern found anywhere in column ``path``; ``other`` when none is or it is NULL.

    Patterns without ``_`` are plain substring tests, which Spark evaluates faster than ``like``.
    """
    conditions = []
    for text, label in rules:
        if "_" in text or "%" in text:
            conditions.append((f"`{path}` LIKE {_quote('%' + text + '%')}", label))
        else:
            conditions.append((f"contains(`{path}`, {_quote(text)})", label))
    return _first_match(conditions)


def classify(path: str, rule_set: str) -> Column:
    """Label column ``path`` with a named rule set: ``full``, ``incremental`` or ``pattern``."""
    if rule_set == "pattern":
        return classify_by_pattern(path)
    return classify_by_prefix(path, RULE_SETS[rule_set])


def report_group(kind: str) -> Column:
    """The report group of an access kind (column name), NULL for kinds in no group."""
    branches = " ".join(f"WHEN `{kind}` IN ({', '.join(_quote(k) for k in kinds)}) THEN {_quote(name)}"
                        for name, kinds in REPORT_GROUPS)
    return F.expr(f"CASE {branches} END")
