"""Ordering of status ids.

Ids are decimal strings of varying width. Comparing them as plain text puts
``'9'`` after ``'10'``; comparing length first and then text orders them as the
numbers they spell, without overflowing on long ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_order(col: Column | str) -> Column:
    """A sortable struct (length, text); null ids give a null struct (lowest)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.struct(F.length(c).alias("len"), c.alias("id")))


def id_greater(a: Column, b: Column) -> Column:
    """True when id ``a`` is after id ``b`` (null when either is null)."""
    return (F.length(a) > F.length(b)) | ((F.length(a) == F.length(b)) & (a > b))
