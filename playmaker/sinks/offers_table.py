"""The offers table: one row per player, upserted by last write wins, committed as versions.

The table lives in a folder as numbered Parquet versions plus a commit log (a small Parquet table
of ``version, path`` rows). A writer writes a complete new version and only then appends its
commit row, so a reader that takes the highest committed version never sees a partial write.
Each row also keeps the position of the offer it holds (``offer_event_seq``, ``offer_bet_seq``),
so a replayed or late batch can never replace a newer offer with an older one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker import schemas
from playmaker.functions.records import utc_wall_clock

OFFER_COLUMNS = [f.name for f in schemas.OFFER.fields]
TABLE_COLUMNS = OFFER_COLUMNS + ["updated_at"]
POSITION_COLUMNS = ["offer_event_seq", "offer_bet_seq"]


class SchemaMismatch(ValueError):
    """The target table does not hold every offer field with the offer's type."""


def schema_guard(target_schema, record_schema=schemas.OFFER) -> list[tuple]:
    """One (field, offer_type, target_type, ok) per offer field; names compare exactly."""
    target = {f.name: f.dataType.simpleString() for f in target_schema.fields}
    rows = []
    for f in record_schema.fields:
        offer_type = f.dataType.simpleString()
        target_type = target.get(f.name)
        rows.append((f.name, offer_type, target_type, target_type == offer_type))
    return rows


def check_schema(target_schema) -> None:
    bad = [r for r in schema_guard(target_schema) if not r[3]]
    if bad:
        raise SchemaMismatch(f"offers table cannot take offer fields: {bad}")


def dead_letters(offers: DataFrame) -> DataFrame:
    """Offers the table cannot key (null player_id), with the error, set aside from the write."""
    return offers.where(F.col("player_id").isNull()).withColumn("error", F.lit("null_key"))


def writable(offers: DataFrame) -> DataFrame:
    return offers.where(F.col("player_id").isNotNull())


class OffersTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.path}/commits"

    def latest_commit(self) -> tuple[int, str] | None:
        """The highest committed version and the folder that holds it."""
        try:
            row = (self.spark.read.parquet(self._commits)
                   .agg(F.max("version"), F.max_by("path", "version")).first())
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):   # no commit yet
                return None
            raise
        return None if row[0] is None else (row[0], row[1])

    def latest_version(self) -> int | None:
        commit = self.latest_commit()
        return commit and commit[0]

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read_full(self) -> DataFrame:
        """The latest committed version, with the offer positions."""
        commit = self.latest_commit()
        if commit is None:
            raise FileNotFoundError(f"no committed version of the offers table at {self.path}")
        return self.spark.read.parquet(commit[1])

    def read(self) -> DataFrame:
        """The table as its users see it: one row per player."""
        return self.read_full().select(*TABLE_COLUMNS)

    def commit(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next version, then record the commit.

        Every attempt has a folder of its own, so what a stopped write left behind is never read
        and never in the way.
        """
        current = self.latest_version()
        version = 1 if current is None else current + 1
        path = f"{self.path}/versions/v{version:010d}-{uuid.uuid4().hex[:12]}"
        rows.select(*TABLE_COLUMNS, *POSITION_COLUMNS).write.mode("errorifexists").parquet(path)
        commit = self.spark.range(1).select(F.lit(version).cast("bigint").alias("version"),
                                            F.lit(path).alias("path"))
        commit.coalesce(1).write.mode("append").parquet(self._commits)
        return version

    def create_from(self, stored: DataFrame) -> int:
        """Start the table from existing rows (positions unknown, so any new offer is newer)."""
        check_schema(stored.schema)
        return self.commit(stored.select(
            *TABLE_COLUMNS, *[F.lit(None).cast("bigint").alias(c) for c in POSITION_COLUMNS]))

    def upsert(self, offers: DataFrame, first_written=None) -> int:
        """Upsert offers (player_id, offer fields, event_seq, bet_seq, and event_ts for new rows).

        Offers are reduced to the latest per player first. An existing row is replaced only by a
        newer offer, and keeps its ``updated_at``; a new row is stamped by ``first_written``
        (default: the record time of the player's earliest offer, as UTC wall clock).
        """
        before = self.read_full()
        check_schema(before.schema)
        new = writable(offers)
        cols = ["bet_id", "event_id", "event_type", "stake", "reward", "event_seq", "bet_seq"]
        # One pass per player: the newest offer and, for a row written for the first time,
        # the record time of the earliest offer.
        aggs = [F.max_by(F.struct(*cols), F.struct("event_seq", "bet_seq")).alias("_o")]
        if first_written is None:
            aggs.append(F.min_by("event_ts", "event_seq").alias("_first_ts"))
        per_player = new.groupBy("player_id").agg(*aggs)
        stamp = (utc_wall_clock("_first_ts") if first_written is None else first_written)
        incoming = per_player.select(
            "player_id", *[F.col(f"_o.{c}").alias(f"n_{c}") for c in OFFER_COLUMNS if c != "player_id"],
            F.col("_o.event_seq").alias("n_event_seq"), F.col("_o.bet_seq").alias("n_bet_seq"),
            stamp.alias("n_stamp"))
        newer = F.col("n_event_seq").isNotNull() & (
            F.col("offer_event_seq").isNull()
            | (F.struct("n_event_seq", "n_bet_seq") > F.struct("offer_event_seq", "offer_bet_seq")))

        def take(name: str, new_name: str):
            return F.when(newer, F.col(new_name)).otherwise(F.col(name)).alias(name)

        rows = (before.withColumn("_stored", F.lit(True)).join(incoming, "player_id", "full_outer")
                .select("player_id",
                        *[take(c, f"n_{c}") for c in OFFER_COLUMNS if c != "player_id"],
                        F.when(F.col("_stored"), F.col("updated_at"))
                        .otherwise(F.col("n_stamp")).alias("updated_at"),
                        take("offer_event_seq", "n_event_seq"),
                        take("offer_bet_seq", "n_bet_seq")))
        return self.commit(rows)
