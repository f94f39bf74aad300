"""Text cleaning and tokenisation as Spark SQL expressions (no Python workers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag: '<', then one or more characters other than '>', then '>'.
TAG = r"<[^>]+>"
# Tags that separate blocks of text: p, br, div, li and blockquote, opening,
# closing or self-closing, any case, attributes allowed.
BLOCK_TAG = r"(?i)</?(?:p|br|div|li|blockquote)(?=[\s/>])[^>]*>"
# The character entities that normalize_text decodes, and numeric references.
ENTITY = r"&(amp|lt|gt|quot|apos|nbsp|#[0-9]+|#[xX][0-9a-fA-F]+);"
NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " "}
# Runs of Unicode white space, no-break space included.
WHITESPACE_RUN = r"(?U)\s+"
# Leading or trailing characters that are neither letters nor digits.
OUTER_NON_ALNUM = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_markup(content: Column | str) -> Column:
    """Delete every markup tag; null becomes ''. Entities stay encoded."""
    return F.regexp_replace(F.coalesce(_c(content), F.lit("")), TAG, "")


def _code_point_text(cp: Column) -> Column:
    """The one-character string of a Unicode code point (via UTF-32 bytes)."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def decode_entities(text: Column | str) -> Column:
    """Decode the listed entities and numeric references in one pass.

    The text is split around entity matches and re-joined with each match
    replaced, so an entity produced by decoding is never decoded again. A number
    that is no character becomes U+FFFD.
    """
    t = _c(text)
    pieces = F.split(t, ENTITY, -1)
    names = F.regexp_extract_all(t, F.lit(ENTITY), 1)

    def decode_one(n: Column) -> Column:
        named = F.lit(None).cast("string")
        for k, v in NAMED_ENTITIES.items():
            named = F.when(n == k, F.lit(v)).otherwise(named)
        digits = F.regexp_replace(n, "^#[xX]?0*", "")
        hex_cp = F.conv(F.substring(digits, 1, 7), 16, 10).cast("long")
        dec_cp = F.substring(digits, 1, 8).try_cast("long")
        code = F.coalesce(F.when(F.lower(F.substring(n, 1, 2)) == "#x", hex_cp).otherwise(dec_cp), F.lit(0))
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        numeric = F.when(valid, code).otherwise(0xFFFD)
        return F.when(F.substring(n, 1, 1) == "#", _code_point_text(numeric)).otherwise(named)

    decoded = F.transform(names, decode_one)
    # zip_with evaluates both arrays once; the last piece pairs with a null.
    joined = F.zip_with(pieces, decoded, lambda p, d: F.concat(p, F.coalesce(d, F.lit(""))))
    return F.array_join(joined, "")


def collapse_whitespace(text: Column | str) -> Column:
    """Each run of Unicode white space becomes one space; ends trimmed."""
    return F.trim(F.regexp_replace(_c(text), WHITESPACE_RUN, " "))


def normalize_text(content: Column | str) -> Column:
    """Readable text: block tags become spaces, other tags go, entities are
    decoded once, white space is collapsed. Null gives ''."""
    t = F.coalesce(_c(content), F.lit(""))
    t = F.regexp_replace(t, BLOCK_TAG, " ")
    t = F.regexp_replace(t, TAG, "")
    return collapse_whitespace(decode_entities(t))


def whitespace_tokens(text: Column | str) -> Column:
    """Tokens split on runs of Unicode white space, without empty tokens."""
    return F.filter(F.split(F.coalesce(_c(text), F.lit("")), WHITESPACE_RUN, -1), lambda x: x != "")


def outer_trim_token(token: Column | str) -> Column:
    """A token without leading and trailing non-letter, non-digit characters."""
    return F.regexp_replace(_c(token), OUTER_NON_ALNUM, "")


def text_normal_form(text: Column | str) -> Column:
    """Lower-cased text with white space runs collapsed and ends trimmed."""
    return collapse_whitespace(F.lower(_c(text)))


def is_blank(text: Column | str) -> Column:
    """True for null, empty or white-space-only text (any Unicode white space)."""
    c = _c(text)
    return c.isNull() | (F.regexp_replace(c, WHITESPACE_RUN, "") == "")
