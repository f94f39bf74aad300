"""Batch and streaming readers for folders of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postpulse.config import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` from folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds table data (a visible file or partition folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def read_table_stream(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Table ``name`` as a file stream under a declared schema.

    The table is one file or a folder of part files; a stream needs a folder or a
    pattern, so the path is written as a pattern that fits its own name only.
    Files added to a folder later are picked up in order.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A date-partitioned layer read from its folder.

    Reading the folder (not a glob of files) honours a stream sink's commit log,
    so uncommitted files are never seen, and recovers ``event_date`` from the
    partition directories.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
