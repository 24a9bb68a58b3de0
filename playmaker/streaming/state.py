"""The bets open on each match, as state that a streaming job keeps from one micro-batch to the next.

Each micro-batch writes one folder, once: most batches write only the bets that they changed, and every
``WHOLE_EVERY``-th writes all that are open, so what has to be read doesn't grow with the number of
batches. A batch that runs again starts from the same folders and finds the same bets. Nothing expires
by time, and a closed bet is gone from the state with the next whole one.

A batch's bet records and the bets held before it are brought into the order of ``seq`` per bet, which
tells between which positions each record kept its bet open. Match events then meet the open bets in a
join, so that neither a match's bets nor its candidates have to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmaker.functions.records import is_open
from playmaker.operators.bets import IDENTITY, OPEN_BET_FIELDS
from playmaker.operators.temporal import latest_per_key
from playmaker.streaming.batches import read_batches, write_batch

WHOLE_EVERY = 20
COLUMNS = ["event_id", *OPEN_BET_FIELDS]


class OpenBets:
    """Open bets under ``path``. ``initial`` has the bets open before the first batch."""

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame | None = None):
        self.spark, self.path, self.initial = spark, path, initial

    def before(self, batch_id: int) -> DataFrame | None:
        """The bets open when a batch starts, each with its latest record."""
        if batch_id == 0:
            return self.initial and self.initial.withColumn("status", F.lit("OPEN")).select(*COLUMNS)
        whole = (batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
        changes = read_batches(self.spark, self.path).where(F.col("batch").between(whole, batch_id - 1))
        if whole == batch_id - 1:
            return changes.select(*COLUMNS)
        fields = [name for name in COLUMNS if name not in IDENTITY]
        return latest_per_key(changes, IDENTITY, "batch", fields).where(is_open()).select(*COLUMNS)

    def now(self) -> DataFrame:
        """The bets open after all batches so far."""
        last = read_batches(self.spark, self.path).select("batch").distinct().agg(F.max("batch")).first()[0]
        return self.before(0 if last is None else last + 1)

    def spans(self, bets: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records and the bets held before it, with the positions between which each is the latest.

        ``open_from`` is null for a held bet: it is open from the start of the batch, also for a match event that
        comes late. A record older than the one held never overrides it.
        """
        rows, before = bets.select(*COLUMNS, F.lit(False).alias("held")), self.before(batch_id)
        # By a hash first, which sorts much faster than ids that begin alike.
        bet = Window.partitionBy(F.xxhash64(*IDENTITY), *IDENTITY)
        if before is not None:
            rows = (rows.unionByName(before.withColumn("held", F.lit(True)))
                    .withColumn("known", F.max(F.when(F.col("held"), F.col("seq"))).over(bet))
                    .where(F.col("held") | F.col("known").isNull() | (F.col("seq") > F.col("known"))).drop("known"))
        return (rows.withColumn("open_from", F.when(~F.col("held"), F.col("seq")))
                .withColumn("open_to", F.lead("seq").over(bet.orderBy("seq"))))

    def keep(self, spans: DataFrame, batch_id: int) -> None:
        """Write the state after a batch."""
        wanted = is_open() if batch_id % WHOLE_EVERY == 0 else ~F.col("held")
        write_batch(spans.where(F.col("open_to").isNull() & wanted).select(*COLUMNS), self.path, batch_id)
