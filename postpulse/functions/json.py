"""Parsing of texts that must be one whole JSON value.

Spark's parser stops at the end of the first value, so ``{"id": 1} junk`` passes for
an object. Here the text is parsed inside a list, with a mark behind it that only
comes out right if nothing in the text ended the list early: one parse finds the
value and proves that it is alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parsed(text: Column | str, kind: str) -> Column:
    """A list with the value as its only element; null or empty if the text isn't one JSON value of that kind."""
    c = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(c)
    wrapped = F.concat(F.lit('{"v":['), c, F.lit('],"e":'), mark.cast("string"), F.lit("}"))
    parsed = F.filter(F.array(F.from_json(wrapped, f"v array<{kind}>, e long")), lambda p: (p["e"] == mark) & (F.size(p["v"]) == 1))
    return F.get(parsed, F.lit(0))["v"]


def whole_json(text: Column | str, kind: str) -> Column:
    """The text's value as the type ``kind`` (in DDL); null unless the text is exactly one
    JSON value of that type."""
    return F.get(_parsed(text, kind), F.lit(0))


def is_json(text: Column | str) -> Column:
    """Whether the text is exactly one JSON value, of any type; false for null."""
    return _parsed(text, "string").isNotNull()
