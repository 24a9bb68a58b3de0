"""One folder per micro-batch, written once: what a batch delivered again finds and leaves as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_dir(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:012d}"


def is_written(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether an attempt at the batch has written its folder under ``path`` completely."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{batch_dir(path, batch_id)}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's folder under ``path``, unless an earlier attempt completed it."""
    if not is_written(df.sparkSession, path, batch_id):
        df.write.mode("overwrite").parquet(batch_dir(path, batch_id))


def counted(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row for each record of a batch, with the number of its ``deliveries``.

    The last key is the position, which tells most records apart. Sorted by it first, and only once they have
    moved, long logs take a fraction of the time that ``dropDuplicates`` needs.
    """
    by = list(reversed(keys))
    rest = [name for name in df.columns if name not in keys]
    once = df.repartition(*by).groupBy(*by).agg(F.count(F.lit(1)).alias("deliveries"), F.first(F.struct(*by[:1], *rest)).alias("_record"))
    return once.select(*[f"_record.{name}" if name in rest else name for name in df.columns], "deliveries")


def seen(records: DataFrame, path: str, batch_id: int, keys: tuple[str, ...]) -> DataFrame | None:
    """What earlier batches under ``path`` hold in the records' own range of positions, the last key."""
    low, high = records.agg(F.min(keys[-1]), F.max(keys[-1])).first() if batch_id else (None, None)
    if low is None:
        return None
    return records.sparkSession.read.parquet(path).where((F.col("batch") < batch_id) & F.col(keys[-1]).between(low, high))


def unseen(df: DataFrame, path: str, batch_id: int, keys: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The distinct records of a batch that no earlier batch under ``path`` holds. The last key is the position."""
    once, earlier = counted(df, keys).select(*df.columns), seen(df, path, batch_id, keys)
    return once if earlier is None else once.join(earlier.select(*keys), list(keys), "left_anti").select(*df.columns)


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batches under ``path``, with their number as ``batch``."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}/batch=*")
