"""Engagement properties stored as single-quoted dict text.

``{'gender': 'f', 'age': 34, 'country': 'NL'}`` is what the tracking code
writes.  The grammar check below decides validity (Spark's permissive JSON
reader cannot tell ``'{}'`` from cut-off text), and ``from_json`` with
single quotes allowed does the typed parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROPERTIES_SCHEMA = "gender string, age int, country string"

_STR = r"'[^'\\]*'"
_ENTRY = (r"(?:'age'\s*:\s*(?:-?[0-9]+|None)"
          r"|'(?:gender|country)'\s*:\s*(?:" + _STR + r"|None))")
# Whole-text pattern of a valid properties dict (possibly empty).
PROPERTIES_PATTERN = r"^\{\s*(?:" + _ENTRY + r"(?:\s*,\s*" + _ENTRY + r")*)?\s*\}$"


def properties_valid(text: Column) -> Column:
    """True for null or a well-formed dict, false for anything else."""
    return text.isNull() | text.rlike(PROPERTIES_PATTERN)


def parse_properties(text: Column) -> Column:
    """Struct<gender, age, country>; Python ``None`` values read as null."""
    as_json = F.regexp_replace(text, r":\s*None(\s*[,}])", ": null$1")
    return F.from_json(as_json, PROPERTIES_SCHEMA, {"allowSingleQuotes": "true"})


def properties_to_json(parsed: Column) -> Column:
    """Standard JSON with keys gender, age, country; nulls kept as null."""
    return F.to_json(parsed, {"ignoreNullFields": "false"})
