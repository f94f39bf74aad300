"""Join helpers: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.config import BROADCAST_CHAR_LIMIT, BROADCAST_ROW_LIMIT


def join_side_table(
    big: DataFrame, small: DataFrame, on, how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT, char_limit: int = BROADCAST_CHAR_LIMIT,
) -> DataFrame:
    """Join ``big`` with a side table, broadcasting the side table only when it
    is proved to have at most ``row_limit`` rows and ``char_limit`` characters in all
    its values together; otherwise a shuffle join.

    The side table alone is read for that, which is cheap for the reference
    tables this is meant for (lexicons, watch lists, cursors).
    """
    width = F.length(F.struct("*").cast("string"))
    rows, chars = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    if rows <= row_limit and chars <= char_limit:
        small = F.broadcast(small)
    return big.join(small, on, how)
