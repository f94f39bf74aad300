"""Which fields and types raw statuses carry, found from the statuses themselves."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIELDS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("json_type", T.StringType())]))
_TYPES = {tuple: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def _number(text: str) -> int:
    return 0  # only its type counts, however long it is


# Objects become tuples of their pairs, so that a key that repeats keeps all its values.
_DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=_number, parse_float=_number, parse_constant=_number)


def field_types(text: str | None) -> set[tuple[str, str]] | None:
    """Path and type of every value inside a JSON object, at any depth: ``tags`` is an
    array, ``tags[]`` its elements, ``tags[].name`` their names. None for any other text."""
    try:
        outer = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(outer, tuple):
        return None
    found, open_values = set(), [(None, outer)]
    while open_values:
        path, value = open_values.pop()
        inner = value if isinstance(value, tuple) else [("[]", v) for v in value]
        for key, v in inner:
            name = f"{path}[]" if isinstance(value, list) else key if path is None else f"{path}.{key}"
            found.add((name.encode("utf-8", "replace").decode(), _TYPES[type(v)]))
            if v and isinstance(v, (tuple, list)):
                open_values.append((name, v))
    return found


@F.arrow_udf(_FIELDS)
def _field_types(texts: pa.Array) -> pa.Array:
    rows = [None if f is None else [{"path": p, "json_type": t} for p, t in f] for f in map(field_types, texts.to_pylist())]
    return pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())])))


def status_fields(bronze: DataFrame) -> DataFrame:
    """Per path and type found in raw statuses: the deliveries that hold it, their share
    of all whose status is a JSON object, and when the first and last of them came.

    A field counts once per delivery, and a null path counts the deliveries themselves."""
    seen = bronze.select("timestamp", _field_types("value.raw").alias("fields")).filter(F.col("fields").isNotNull())
    own = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("json_type")))
    counts = (
        seen.select("timestamp", F.inline(F.concat(own, "fields")))
        .groupBy("path", "json_type")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )
    total = counts.filter(F.col("path").isNull()).select("deliveries").scalar()
    return counts.filter(F.col("path").isNotNull()).select(
        "path", "json_type", "deliveries", (F.col("deliveries") / total).alias("share"), "first_seen", "last_seen"
    )
