"""Small made-up input folders for scenario tests: bets, match events and rule changes.

Every record is invented for the tests. ``World`` collects records in processing order (each gets
the next ``seq``) and writes the seven input tables as Parquet files with their declared schemas.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq

from playmaker import schemas

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


class World:
    def __init__(self):
        self.seq = 1000
        self.bets, self.events, self.changes = [], [], []
        self.rules = []          # snapshot rows: (event_type, min_stake, reward, active)
        self.stored = []         # stored offers rows

    def _next(self, step: int = 10) -> int:
        self.seq += step
        return self.seq

    def ts(self, seq: int) -> dt.datetime:
        return T0 + dt.timedelta(seconds=(seq - 1000))

    # Snapshot rule (before every change).
    def rule(self, event_type="GOAL", min_stake=5, reward="free_bet_5", active=True):
        self.rules.append((event_type, Decimal(str(min_stake)).quantize(Decimal("0.01")), reward, active))
        return self

    def bet(self, n, stake, status="OPEN", match="match-1", bet_id=None, player="auto", copies=1):
        seq = self._next()
        row = (seq, self.ts(seq), bet_id or f"bet-{n}", f"player-{n}" if player == "auto" else player,
               match, "match_winner", float(stake), status)
        self.bets.extend([row] * copies)
        return seq

    def settle(self, n, status="SETTLED", match="match-1", bet_id=None, stake=0.0):
        return self.bet(n, stake, status=status, match=match, bet_id=bet_id)

    def goal(self, match="match-1", event_type="GOAL", copies=1):
        seq = self._next()
        row = (seq, self.ts(seq), match, 23, event_type, 1, 0, 0)
        self.events.extend([row] * copies)
        return seq

    def change(self, op, event_type="GOAL", min_stake=5, reward="free_bet_5", active=True,
               table="promo_rules", tombstone=False):
        seq = self._next()
        if tombstone:
            self.changes.append((seq, self.ts(seq), (event_type,), None))
            return seq
        image = None if op == "d" else (event_type, Decimal(str(min_stake)).quantize(Decimal("0.01")),
                                        reward, active, None)
        source = ("crm", "public", table, seq, int(self.ts(seq).timestamp() * 1000) - 5)
        key = (event_type if table == "promo_rules" else None,)
        self.changes.append((seq, self.ts(seq), key, (None, image, source, op, int(self.ts(seq).timestamp() * 1000))))
        return seq

    def delete_rule(self, event_type="GOAL"):
        self.change("d", event_type)
        return self.change("d", event_type, tombstone=True)

    def tables(self) -> dict:
        return {"bets": self.bets, "match_events": self.events, "rule_changes": self.changes,
                "promo_rules": self.rules, "stored_offers": self.stored,
                "feed_lines": [], "topic_records": []}

    def write(self, spark, folder: str) -> str:
        """One file per table, ``<folder>/<name>.parquet``, as the data folders hold them."""
        os.makedirs(folder, exist_ok=True)
        for name, rows in self.tables().items():
            _write_file(spark, rows, name, os.path.join(folder, f"{name}.parquet"))
        return folder

    def write_split(self, spark, folder: str, cuts: list[int]) -> str:
        """Each log in its own folder, cut into files at the same ``seq`` positions, so reading
        one file of each log per micro-batch keeps every batch in ``seq`` order."""
        bounds = [None, *cuts, None]
        for name in ("bets", "match_events", "rule_changes"):
            rows = self.tables()[name]
            os.makedirs(os.path.join(folder, name), exist_ok=True)
            for i in range(len(bounds) - 1):
                lo, hi = bounds[i], bounds[i + 1]
                part = [r for r in rows if (lo is None or r[0] >= lo) and (hi is None or r[0] < hi)]
                path = os.path.join(folder, name, f"{name}-{i:03d}.parquet")
                _write_file(spark, part, name, path)
                os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        return folder


def _write_file(spark, rows, name: str, path: str) -> None:
    table = spark.createDataFrame(rows, schemas.TABLES[name]).toArrow()
    pq.write_table(table, path)
