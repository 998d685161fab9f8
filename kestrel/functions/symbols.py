"""Market symbol checks."""

from __future__ import annotations

from pyspark.sql import Column

# A tradable symbol: one or more ASCII upper-case letters or dots, nothing else (`\z`: no trailing line break).
VALID_SYMBOL = r"^[A-Z.]+\z"


def is_valid_symbol(symbol: Column) -> Column:
    """True for a valid symbol; false for malformed and empty ones (NULL stays NULL)."""
    return symbol.rlike(VALID_SYMBOL)
