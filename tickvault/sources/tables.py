"""Readers for the tables a store exchanges with the outside world.

An *export folder* holds one Parquet file or directory per table, named after
the table (``bar_data.parquet``, ``tick_feed.parquet``, ...).  Every table is
read with its declared schema, never inferred, so codes such as ``'000001'``
stay text and times keep their declared kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from an export folder with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of feed files as a stream, with the feed's
    declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
