"""Column functions: pure expressions that stay inside whole-stage codegen."""

from postpulse.functions.ids import id_order, id_greater
from postpulse.functions.labels import sentiment_label
from postpulse.functions.text import (
    is_blank,
    normalize_text,
    outer_trim_token,
    strip_markup,
    text_normal_form,
    whitespace_tokens,
)
from postpulse.functions.time import parse_created_at, utc_date, utc_hour

__all__ = [
    "id_order", "id_greater", "sentiment_label", "is_blank", "outer_trim_token",
    "strip_markup", "text_normal_form", "whitespace_tokens", "parse_created_at",
    "utc_date", "utc_hour",
]
