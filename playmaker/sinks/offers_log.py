"""The outgoing offers log: numbered records in a few partitions, each player's in order in one of them.

A consumer that keeps the last record of each key ends with every player's latest offer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker.operators.numbering import numbered

LOG = ("`partition` INT, offset BIGINT, key STRING, bet_id STRING, event_id STRING, event_type STRING, stake DOUBLE, "
       "reward STRING, event_seq BIGINT, bet_seq BIGINT")


def read_offers_log(spark: SparkSession, path: str) -> DataFrame:
    """The published records; none where nothing has been published yet."""
    try:
        return spark.read.schema(LOG).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LOG)


def publish_offers(offers: DataFrame, path: str, partitions: int = 3) -> None:
    """Append the offers that the log doesn't hold yet, each partition's offsets going on without gaps.

    All tasks write to all partitions: records are numbered in parallel first, instead of by one writer each.
    Offers without a player are published with a null key.
    """
    log = read_offers_log(offers.sparkSession, path)
    new = offers.join(log.select("event_seq", "bet_seq"), ["event_seq", "bet_seq"], "left_anti")
    rows = numbered(new.withColumn("partition", F.pmod(F.xxhash64("player_id"), F.lit(partitions)).cast("int")),
                    ["partition", "event_seq", "bet_seq"])
    # One row for each partition of the log.
    first = rows.groupBy("partition").agg(F.min("place").alias("first"))
    ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    starts = first.join(ends, "partition", "left").select("partition", (F.coalesce("end", F.lit(0)) - F.col("first")).alias("shift"))
    (rows.join(F.broadcast(starts), "partition").withColumn("offset", F.col("place") + F.col("shift"))
     .select("partition", "offset", F.col("player_id").alias("key"), "bet_id", "event_id", "event_type", "stake", "reward",
             "event_seq", "bet_seq").write.mode("append").partitionBy("partition").parquet(path))
