"""Time parsing and UTC calendar arithmetic.

Calendar days and hours are computed from epoch values, so they are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with an explicit zone ('Z' or +hh:mm / -hh:mm), fraction optional.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def parse_created_at(text: Column | str) -> Column:
    """Timestamp of an ISO-8601 date-time with zone; null for anything else."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_WITH_ZONE), F.try_to_timestamp(c))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
