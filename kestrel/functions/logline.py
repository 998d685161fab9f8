"""Expressions for archive lines: ``ts<TAB>kind<TAB>json`` as written by the log shipper.

Everything here is a JVM-side Column expression, so line parsing stays inside whole-stage code generation.

Validity of a line:

* exactly three tab-separated fields (quotes have no special meaning);
* the first field is empty or ``YYYY-MM-DD HH:MM:SS[.f{1,6}]`` naming a real calendar time;
* the third field is empty or exactly one JSON text (repeated member names allowed, the last one counting).

Spark's JSON parsers stop after the first complete value and ignore what follows it. To reject trailing
content, the field is parsed twice inside two wrappers: as the only element of ``[ ... ]`` and as the value of
``{"k": ... }``. Trailing text after the value either breaks one of the two wrappers or adds array elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as blank: space, tab, carriage return, line feed, vertical tab, form feed.
NON_BLANK = r"[^ \t\r\n\x0B\f]"

# Timestamp text accepted in the first field; `\z` so that a trailing line break does not slip through.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Members of the request document that become text columns of the request table, in table order.
TEXT_MEMBERS = ["path", "owner_id", "acc_id", "elapsed", "method", "query", "key_id", "correspondent"]


def is_blank(line: Column) -> Column:
    """True for a line made only of blank characters (or empty)."""
    return ~line.rlike(NON_BLANK)


def fields(line: Column) -> Column:
    """All tab-separated fields, trailing empty ones included."""
    return F.split(line, "\t", -1)


def written_number(text: Column) -> Column:
    """The value of a text that is a number in plain or exponent form, as a double; NULL for any other text."""
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"), text.try_cast("double"))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def timestamp_field(text: Column) -> Column:
    """The timestamp a field names, or NULL when it is not a valid one."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def json_array_wrapped(text: Column) -> Column:
    """Variant of ``[text]``; NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def json_object_wrapped_ok(text: Column) -> Column:
    """True when ``{"k": text}`` is valid JSON."""
    return F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()


def is_single_json(text: Column, wrapped: Column) -> Column:
    """True when ``text`` is exactly one JSON text; ``wrapped`` is ``json_array_wrapped(text)``.

    The second parse is needed only when ``text`` holds a ``]``: without one, the array wrapper's own closing
    bracket must have ended the parse, so nothing follows the value.
    """
    size = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>"))
    return (wrapped.isNotNull() & (F.coalesce(size, F.lit(0)) == 1)
            & (~text.contains("]") | json_object_wrapped_ok(text)))


# A JSON string, or a number outside strings; `\G` makes matches follow each other, so no match begins inside a string.
STRINGS_THEN_NUMBER = r'\G((?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)(-?\d[\d.eE+-]*)'
# Numbers that the JSON parser might print otherwise than they are written: with a point or exponent, very long, or minus zero.
REWRITTEN_NUMBER = r"(^|[:,\[])\s*(-?\d+[.eE]|-?\d{18}|-0)"
# Two characters of Unicode's private use area that mark a number while it passes through the parser as a string.
MARK = "\ue000\ue001"


def request_document(text: Column, more: list[str] | None = None) -> Column:
    """The request members of a JSON document as a struct: the text members (strings unquoted, other values as JSON text; NULL when missing or
    JSON null) and ``body`` as a variant (JSON null stays a value). A repeated member counts by its last value. ``more`` names further text members.

    The JSON parser would print some numbers in its own form. Texts that may hold such a number are parsed with all numbers marked and
    quoted; ``as_written`` takes the marks off again.
    """
    marked = F.when(text.rlike(REWRITTEN_NUMBER), F.regexp_replace(text, STRINGS_THEN_NUMBER, f'$1"{MARK}$2"')).otherwise(text)
    return F.from_json(marked, ", ".join([*(f"`{name}` string" for name in [*TEXT_MEMBERS, "env", *(more or [])]), "`body` variant"]))


def as_written(value: Column) -> Column:
    """A member's text with its numbers as they stood in the document, at any depth."""
    plain = F.regexp_replace(F.regexp_replace(value, f'"{MARK}([^"]*)"', "$1"), f"^{MARK}", "")
    return F.when(value.contains(MARK), plain).otherwise(value)


def text_member(document: str, name: str) -> Column:
    """A text member of a parsed request document."""
    return as_written(F.col(f"{document}.{name}"))
