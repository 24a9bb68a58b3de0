"""Several logs as one stream in processing order, also where one of them lags behind.

Spark reads each log by itself, so a match event may be read before the bets and rule edits that precede
it. ``OrderedMerge`` therefore lands what each micro-batch brings and releases records only up to the
position that every log has reached. What comes later is held back for the lagging log, but no longer than
``hold_seconds``. Each release holds only records later than those of the releases before it, save for
those that came after that wait; they apply from then on. Records delivered again are released once,
and every skipped delivery is logged with its reason.

Every step writes one folder per micro-batch, once, and a batch that is run again finds what its first run
decided. So a stop at any point neither loses nor repeats a record.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmaker.operators.numbering import numbered
from playmaker.session import scratch_space
from playmaker.streaming.batches import batch_dir, counted, is_written, read_batches, seen, write_batch

# Releases are numbered in order; a release's records start at its number times two to this power.
RELEASE_BITS = 36


class OrderedMerge:
    """Holds records back until every log in ``sources`` has passed them.

    Records have ``source``, ``position`` (comparable across the logs), ``rank`` (order at one position),
    ``reason`` (null for a record to use, else why it is skipped), the columns ``identity``, which
    deliveries of one record share, never null, and whatever else they carry. With ``number``, released
    records get ``seq``, a new position that no two records share.
    """

    def __init__(self, spark: SparkSession, path: str, sources: tuple[str, ...], identity: tuple[str, ...] = ("seq",),
                 hold_seconds: float = 5.0, number: bool = False):
        self.spark, self.path, self.sources, self.identity = spark, path.rstrip("/"), sources, identity
        self.hold_seconds, self.number = hold_seconds, number

    @property
    def released(self) -> str:
        return f"{self.path}/released"

    def land(self, records: DataFrame, batch_id: int) -> None:
        """Write the batch's records, marked where they are new, and a count of every delivery that is skipped.

        The records are read and decoded only once.
        """
        keys, path = ("source", *self.identity), f"{self.path}/landed"
        if not is_written(self.spark, path, batch_id):
            usable, earlier = F.col("reason").isNull(), seen(records, path, batch_id, keys)
            once = counted(records, ("reason", *keys))
            if earlier is not None:
                once = once.join(earlier.where("new").select(*keys, F.lit(True).alias("known")), list(keys), "left")
                usable = usable & F.col("known").isNull()
            write_batch(once.select(*records.columns, "deliveries", usable.alias("new")), path, batch_id)
        landed = self.spark.read.parquet(batch_dir(path, batch_id))
        write_batch(landed.where("not new or deliveries > 1")
                    .select(*keys, F.coalesce("reason", F.lit("redelivered")).alias("reason"),
                            (F.col("deliveries") - F.col("new").cast("bigint")).alias("skipped")), f"{self.path}/skipped", batch_id)

    def landed(self, batch_id: int) -> DataFrame:
        """The new records that came with a batch."""
        return self.spark.read.parquet(batch_dir(f"{self.path}/landed", batch_id)).where("new").drop("reason", "deliveries", "new")

    def advance(self, batch_id: int) -> int | None:
        """The position up to which records are released with this batch, as its first run decided it."""
        if not is_written(self.spark, f"{self.path}/frontier", batch_id):
            now = {r["source"]: r["newest"] for r in self.landed(batch_id).groupBy("source").agg(F.max("position").alias("newest")).collect()}
            earlier = read_batches(self.spark, f"{self.path}/frontier").where(F.col("batch") < batch_id) if batch_id else None
            last = earlier.orderBy(F.desc("batch")).first() if batch_id else None
            newest = dict(last["newest"]) if last else {}
            newest |= {s: max(p, newest.get(s, p)) for s, p in now.items()}
            passed = [last["passed"]] if last else []
            if set(newest) == set(self.sources):
                passed.append(min(newest.values()))
            if last:
                overdue = earlier.where(F.col("landed_at") <= time.time() - self.hold_seconds).agg(F.max("highest")).first()[0]
                passed.append(overdue)
            passed = max((p for p in passed if p is not None), default=None)
            reached = F.map_from_arrays(*(F.array(*map(F.lit, part)).cast(f"array<{kind}>")
                                          for part, kind in ((newest.keys(), "string"), (newest.values(), "bigint"))))
            row = self.spark.range(0, 1, 1, 1).select(
                F.lit(time.time()).alias("landed_at"), F.lit(max(now.values(), default=None)).cast("bigint").alias("highest"),
                reached.alias("newest"), F.lit(passed).cast("bigint").alias("passed"))
            write_batch(row, f"{self.path}/frontier", batch_id)
        return self.spark.read.parquet(batch_dir(f"{self.path}/frontier", batch_id)).first()["passed"]

    def write_release(self, records: DataFrame, release: int) -> None:
        order = ["position", "rank", *self.identity]
        if self.number and not is_written(self.spark, self.released, release):
            records = numbered(records, order).withColumn("seq", F.col("place") + (release << RELEASE_BITS)).drop("place")
        write_batch(records.sortWithinPartitions(*order), self.released, release)

    def held(self, batch_id: int) -> DataFrame | None:
        """What was still held back after a batch, unless it has been released since."""
        if batch_id < 0 or is_written(self.spark, self.released, 2 * batch_id + 1):
            return None
        return self.spark.read.parquet(batch_dir(f"{self.path}/held", batch_id))

    def handle(self, records: DataFrame, batch_id: int) -> None:
        """Land a micro-batch and release what every log has passed."""
        self.land(records, batch_id)
        passed = self.advance(batch_id)
        waiting = self.landed(batch_id)
        if is_written(self.spark, f"{self.path}/held", batch_id):
            return
        before = self.held(batch_id - 1)
        waiting = waiting if before is None else before.unionByName(waiting)
        ready = F.lit(False) if passed is None else F.col("position") <= F.lit(passed)
        self.write_release(waiting.where(ready), 2 * batch_id)
        write_batch(waiting.where(~ready), f"{self.path}/held", batch_id)

    def release_rest(self) -> None:
        """Release what is still held back: the wait for lagging logs is over."""
        folder = f"{self.path}/held"
        last = read_batches(self.spark, f"{self.path}/frontier").agg(F.max("batch")).first()[0]
        rest = self.held(last) if is_written(self.spark, folder, last) else None
        if rest is not None:
            self.write_release(rest, 2 * last + 1)

    def run(self, records: DataFrame, checkpoint: str, after_release: Callable[[], None] | None = None) -> None:
        """Merge all that is there now, and wait for lagging logs before the last release."""
        def handle(df: DataFrame, batch_id: int) -> None:
            with scratch_space():
                self.handle(df, batch_id)
            if after_release:
                after_release()

        (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
         .trigger(availableNow=True).start().awaitTermination())
        if is_written(self.spark, f"{self.path}/frontier", 0):
            newest = read_batches(self.spark, f"{self.path}/frontier").agg(F.max("landed_at")).first()[0]
            time.sleep(max(0.0, newest + self.hold_seconds - time.time()))
            self.release_rest()

    def skipped(self) -> DataFrame:
        """Every skipped delivery so far: source, identity, reason, skipped."""
        rows = read_batches(self.spark, f"{self.path}/skipped")
        return rows.groupBy("source", *self.identity, "reason").agg(F.sum("skipped").alias("skipped"))

    def redelivered(self) -> DataFrame:
        """Copies per log and micro-batch, of records that are skipped anyway too: source, batch_id, redelivered."""
        record = Window.partitionBy("source", *self.identity, "reason")
        rows = read_batches(self.spark, f"{self.path}/skipped").withColumn("first", F.min("batch").over(record))
        # The first delivery of a record that can't be used is skipped, but it is no copy.
        original = (F.col("reason") != F.lit("redelivered")) & (F.col("batch") == F.col("first"))
        copies = F.sum(F.col("skipped") - original.cast("bigint"))
        return (rows.groupBy("source", F.col("batch").cast("bigint").alias("batch_id")).agg(copies.alias("redelivered"))
                .where("redelivered > 0"))
