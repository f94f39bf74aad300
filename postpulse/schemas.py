"""Every schema of the pipeline, declared once."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A message as a keyed log delivers it.
MESSAGE = _struct(
    ("topic", S), ("partition", I), ("offset", L), ("timestamp", TS),
    ("key", T.BinaryType()), ("value", T.BinaryType()),
)

ACCOUNT = _struct(("id", S), ("acct", S), ("display_name", S))

# The JSON envelope inside a message value. ``raw`` is the whole status object;
# declaring it as a string keeps its compact JSON text.
ENVELOPE = _struct(
    ("id", S), ("created_at", S), ("content", S), ("account", ACCOUNT),
    ("visibility", S), ("language", S), ("raw", S),
)

# The raw (bronze) layer, partitioned by event_date.
BRONZE = _struct(
    ("topic", S), ("partition", I), ("offset", L), ("timestamp", TS), ("key", S),
    ("value", ENVELOPE), ("event_timestamp", TS), ("event_date", DT),
)

# The fields of a status object that refinement reads. Counters are 32-bit; a
# missing, mistyped or out-of-range value becomes null for that field only.
RAW_STATUS = _struct(
    ("reblogs_count", I), ("favourites_count", I), ("replies_count", I), ("quotes_count", I),
    ("application", _struct(("name", S))),
    ("account", _struct(
        ("id", S), ("acct", S), ("followers_count", I), ("following_count", I), ("statuses_count", I), ("bot", B),
    )),
    ("tags", T.ArrayType(_struct(("name", S), ("url", S)))),
    ("in_reply_to_id", S), ("in_reply_to_account_id", S),
    ("mentions", T.ArrayType(_struct(("id", S), ("acct", S)))),
)

# The clean English (silver) layer, partitioned by event_date.
SILVER = _struct(
    ("post_id", S), ("created_at", TS), ("clean_content", S), ("language", S),
    ("visibility", S), ("author_id", S), ("author_acct", S), ("author_name", S),
    ("reblogs_count", I), ("favourites_count", I), ("replies_count", I), ("quotes_count", I),
    ("application_name", S), ("author_followers_count", I), ("author_following_count", I),
    ("author_statuses_count", I), ("is_bot", B), ("tags", T.ArrayType(S)), ("event_date", DT),
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Silver plus a sentiment score.
ENRICHED = T.StructType(SILVER.fields + [T.StructField("sentiment_score", D, True)])
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

AUTHOR_COLUMNS = [
    "author_id", "author_acct", "author_name", "author_followers_count",
    "author_following_count", "author_statuses_count", "is_bot",
]

FACT_POST_COLUMNS = [
    "post_id", "author_id", "event_date", "created_at", "application_name",
    "sentiment_score", "reblogs_count", "favourites_count", "replies_count",
    "quotes_count", "visibility", "language",
]

STATUS_PAGE = _struct(
    ("page_id", L), ("instance", S), ("fetched_at", TS), ("since_id", S),
    ("http_status", I), ("body", S),
)

STATUS_ROW = _struct(
    ("page_id", L), ("instance", S), ("fetched_at", TS), ("position", I),
    ("status_id", S), ("created_at", S), ("status", S),
)

LEXICON = _struct(("token", S), ("kind", S), ("valence", D))
