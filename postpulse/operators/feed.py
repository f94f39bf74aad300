"""Timeline pages and cursors: from landed server responses to keyed messages.

A page body is a JSON array of statuses, newest first. Cursors are per-server
status ids; ids compare as the decimal numbers they spell (``functions.ids``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ids import id_greater, id_order
from postpulse.functions.json import whole_json
from postpulse.operators.bronze import parse_envelope, utf8_text
from postpulse.operators.joins import join_side_table

STATUS_COLUMNS = ["page_id", "instance", "fetched_at", "position", "status_id", "created_at", "status"]
NUMERIC_JSON = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _id_type(v: Column) -> Column:
    return F.schema_of_variant(F.variant_get(v, "$.id", "variant"))


def _id_text(v: Column) -> Column:
    """The id as text when it is a JSON string or number, else null."""
    return F.when((_id_type(v) == "STRING") | _id_type(v).rlike(NUMERIC_JSON), F.variant_get(v, "$.id", "string"))


def read_status_pages(pages: DataFrame) -> DataFrame:
    """One row per status of every body that is a JSON array; other bodies
    (error objects, truncated JSON or an array with text after it, empty arrays) give no rows and never fail.

    ``status_id`` is the element's id only when it is a JSON string.
    """
    elements = pages.select(
        "page_id", "instance", "fetched_at",
        F.posexplode(whole_json("body", "array<string>")).alias("position", "status"),
    )
    v = F.try_parse_json("status")
    return elements.withColumn("_v", v).select(
        "page_id", "instance", "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.when(_id_type(F.col("_v")) == "STRING", F.variant_get("_v", "$.id", "string")).alias("status_id"),
        F.get_json_object("status", "$.created_at").alias("created_at"),
        "status",
    )


def _latest_copy(statuses: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the copy with the latest fetched_at, then greatest
    page_id, then lowest position (aggregated map-side before the shuffle)."""
    order = F.struct("fetched_at", "page_id", (-F.col("position")).alias("neg_pos"))
    return (
        statuses.groupBy(*keys)
        .agg(F.max_by(F.struct(*statuses.columns), order).alias("_s"))
        .select("_s.*")
    )


def new_statuses_since_cursor(statuses: DataFrame, cursors: DataFrame) -> DataFrame:
    """Statuses newer than their server's stored cursor, each id once per server.

    A server without a cursor (or with a null one) has all its statuses new,
    null ids included; rows with a null id each stay.
    """
    cur = cursors.select("instance", F.col("since_id").alias("_cursor"))
    joined = join_side_table(statuses, cur, "instance", "left")
    is_new = F.when(
        F.col("_cursor").isNull(), F.lit(True)
    ).otherwise(F.coalesce(id_greater(F.col("status_id"), F.col("_cursor")), F.lit(False)))
    fresh = joined.filter(is_new).select(*STATUS_COLUMNS)
    with_id = _latest_copy(fresh.filter(F.col("status_id").isNotNull()), ["instance", "status_id"])
    return with_id.unionByName(fresh.filter(F.col("status_id").isNull()))


def advance_cursors(statuses: DataFrame, cursors: DataFrame) -> DataFrame:
    """New cursor per server: the greatest of the stored cursor and every status
    id seen (string ids only); it never moves back. Includes servers found in
    either input, with the previous cursor and the statuses seen."""
    seen = statuses.groupBy("instance").agg(
        F.max(id_order("status_id")).alias("_best"),
        F.count(F.lit(1)).alias("statuses_seen"),
    )
    prev = cursors.select("instance", F.col("since_id").alias("previous_since_id"))
    both = prev.join(seen, "instance", "full_outer")
    best = F.greatest(id_order("previous_since_id"), F.col("_best"))
    return both.select(
        "instance", "previous_since_id",
        best["id"].alias("since_id"),
        F.coalesce(F.col("statuses_seen"), F.lit(0)).cast("long").alias("statuses_seen"),
    )


def latest_page(statuses: DataFrame, limit: int = 40) -> DataFrame:
    """Per server, the ``limit`` greatest distinct status ids, ranked from 1,
    with page and creation time from the latest copy."""
    from pyspark.sql import Window

    distinct = _latest_copy(statuses.filter(F.col("status_id").isNotNull()), ["instance", "status_id"])
    w = Window.partitionBy("instance").orderBy(F.length("status_id").desc(), F.col("status_id").desc())
    return (
        distinct.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= limit)
        .select("instance", F.col("rank").cast("int").alias("rank"), "status_id", "page_id", "created_at")
    )


def status_envelopes(statuses: DataFrame) -> DataFrame:
    """Keyed messages for statuses: key is the id as text when it is a JSON
    string or number (else ''); value is the JSON envelope with id, created_at,
    content, account (id, acct, display_name), visibility, language and the
    whole status as a nested ``raw`` object. Null fields are written."""
    v = F.col("_v")

    def field(path: str) -> Column:
        return F.variant_get(v, path, "variant")

    envelope = F.struct(
        field("$.id").alias("id"),
        field("$.created_at").alias("created_at"),
        field("$.content").alias("content"),
        F.struct(
            field("$.account.id").alias("id"),
            field("$.account.acct").alias("acct"),
            field("$.account.display_name").alias("display_name"),
        ).alias("account"),
        field("$.visibility").alias("visibility"),
        field("$.language").alias("language"),
        v.alias("raw"),
    )
    return statuses.withColumn("_v", F.try_parse_json("status")).select(
        "instance", "page_id", "position",
        F.coalesce(_id_text(v), F.lit("")).alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
    )


def lost_statuses(statuses: DataFrame, messages: DataFrame) -> DataFrame:
    """Statuses whose id is in no message, each id once from its latest copy.

    Ids compare as text, whatever the server. A message counts as received only if
    its value is a JSON object, not by its key. Statuses without an id are left out.
    """
    received = messages.select(parse_envelope(utf8_text("value"))["id"].alias("status_id")).filter("status_id IS NOT NULL")
    known = statuses.withColumn("status_id", _id_text(F.try_parse_json("status"))).filter("status_id IS NOT NULL")
    return _latest_copy(known.join(received, "status_id", "left_anti"), ["status_id"])
