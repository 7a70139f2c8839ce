"""Strictly typed JSON parsing built on ``from_json``.

Parsing a JSON object as a map of strings loses the distinction between ``0.3`` and ``"0.3"``, and
``from_json`` ignores trailing content. :func:`parse_object` therefore adds a marker prefix
to every string literal, including keys, and rejects any content after the object.
The ``as_*`` functions convert a marked value to a typed one, returning null on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.numeric import ColumnOrName, column, finite_or_null

_STRING_MARKER = "~"
_STRING_LITERAL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def parse_object(text: ColumnOrName) -> Column:
    """Parse exactly one complete JSON object into ``(key, value)`` entries, returning null for any other input."""
    # The input cannot contain its own hash, so this sentinel is the second element only if the input is a single value.
    sentinel = F.sha1(text)
    marked = F.regexp_replace(text, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1"')
    values = F.from_json(
        F.concat(F.lit("["), marked, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _JSON_OPTIONS,
    )
    return _bind(
        values,
        lambda parsed: F.when(
            F.get(parsed, 1) == sentinel, as_object(F.get(parsed, 0))
        ),
    )


def get_member(entries: ColumnOrName, key: str) -> Column:
    """Return the marked value of the last entry matching ``key``."""
    matches = F.filter(entries, lambda entry: entry["key"] == _STRING_MARKER + key)
    return F.try_element_at(matches, F.lit(-1))["value"]


def as_object(value: ColumnOrName) -> Column:
    parsed = F.map_entries(F.from_json(value, "map<string,string>", _JSON_OPTIONS))
    return F.when(column(value).startswith("{"), parsed)


def as_list(value: ColumnOrName) -> Column:
    return F.when(
        column(value).startswith("["),
        F.from_json(value, "array<string>", _JSON_OPTIONS),
    )


def as_text(value: ColumnOrName) -> Column:
    return F.when(
        column(value).startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def as_number(value: ColumnOrName) -> Column:
    return finite_or_null(column(value).try_cast("double"))


def as_integer(value: ColumnOrName) -> Column:
    return column(value).try_cast("int")


def _bind(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return F.transform(F.array(value), func)[0]
