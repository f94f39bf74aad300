"""Read-only objects that every task of a job needs, built once per worker."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_built: dict[str, Any] = {}


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores after it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


class Shared:
    """Broadcast ``data`` of a bounded size and, in each Python worker, the
    object that ``build(data)`` makes of it.

    A worker runs many tasks; it builds the object for the first of them and
    keeps the last few objects only.
    """

    def __init__(self, spark: SparkSession, data: Any, build: Callable[[Any], Any]):
        self._key = uuid.uuid4().hex
        self._data = spark.sparkContext.broadcast(data)
        self._build = build

    def get(self) -> Any:
        if self._key not in _built:
            while len(_built) >= 3:
                _built.pop(next(iter(_built)))
            _built[self._key] = self._build(self._data.value)
        return _built[self._key]
