"""Streaming readers for the input logs, always with the declared schema, from the earliest file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmaker import schemas


def read_log_stream(spark: SparkSession, path: str, name: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-log stream of table ``name`` (its declared schema) under folder ``path``.

    ``path`` may be a pattern, and ``glob`` picks files by name where a folder holds several logs. The file source starts from the earliest file and its checkpoint
    records which files were read, so a restart neither loses nor repeats records.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
