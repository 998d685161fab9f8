"""Recovering the caller's API key from market-data proxy requests.

Requests to the market-data proxy do not carry ``key_id``; the key sits in the body, which is a JSON *string*
holding JSON, so the stored body text looks like ``"{\\"api_key_id\\":\\"PK123\\"}"`` (outer quotes and
backslashes included). The key is whatever lies between the literal ``"{\\"api_key_id\\":\\"`` and the last
``\\"}"``: the match is greedy, so further members leak into the key, an empty key matches nothing, and a body
without the pattern is returned whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.rules import MARKET_DATA_PROXY_PREFIX

# Java regex for the double-encoded key document; `(?s)` lets the key span line breaks.
ENCODED_KEY_PATTERN = r'(?s)"\{\\"api_key_id\\":\\"(.+)\\"\}"'


def key_from_body(body: Column) -> Column:
    """The body with the encoded key document replaced by the key itself; NULL for a NULL body."""
    return F.regexp_replace(body, F.lit(ENCODED_KEY_PATTERN), F.lit("$1"))


def recovered_key(path: Column, key_id: Column, body: Column) -> Column:
    """``key_id`` for ordinary requests; the key recovered from the body on market-data proxy paths."""
    return F.when(path.startswith(F.lit(MARKET_DATA_PROXY_PREFIX)), key_from_body(body)).otherwise(key_id)


def is_filled(text: Column) -> Column:
    """True when the text is neither NULL nor empty."""
    return F.coalesce(text, F.lit("")) != F.lit("")
