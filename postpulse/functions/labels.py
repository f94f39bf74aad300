"""Sentiment labels from compound scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds on the compound score published with the VADER method.
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05


def sentiment_label(score: Column | str) -> Column:
    """'positive' at >= 0.05, 'negative' at <= -0.05, else 'neutral'; null stays null."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= POSITIVE_AT, "positive")
        .when(s <= NEGATIVE_AT, "negative")
        .otherwise("neutral")
    )
