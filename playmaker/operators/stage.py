"""Materialising an intermediate result as a table in the shared work folder.

Writing a result once and reading it back cuts the lineage (a lost executor recomputes nothing
before it), lets several consumers share one expensive join, and gives adaptive execution exact
sizes for what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmaker.session import scratch_dir


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """A side of a join that grows with the input: joined by a shuffle, however small its files look.

    Spark broadcasts a table by the size of its compressed files. In memory it can be many times
    that, and all of it would have to fit into the driver.
    """
    return df.hint("merge")
