"""The derived inputs every job starts from, built once per data folder and session.

``Inputs`` reads the tables of one folder with their declared schemas and exposes the cleaned
logs, the bet history, the rule versions, the judged events and the candidates. Each is a lazy
DataFrame; the expensive joins are materialised as tables in the shared work folder the first
time they are needed, so several outputs of one job share them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmaker.operators import bets as bet_ops
from playmaker.operators import offers as offer_ops
from playmaker.operators import rules as rule_ops
from playmaker.operators.stage import materialize
from playmaker.sources import cdc, logs
from playmaker.sources.tables import Tables


class Inputs:
    def __init__(self, spark: SparkSession, root: str, rules_table: str = cdc.RULES_TABLE,
                 shared: bool = False):
        """``shared``: several outputs will read the candidates, so write them once first."""
        self.spark, self.root, self.rules_table, self.shared = spark, root, rules_table, shared
        self.tables = Tables(spark, root)

    # Raw tables, read with their declared schemas.
    @property
    def bets(self) -> DataFrame:
        return self.tables.bets

    @property
    def match_events(self) -> DataFrame:
        return self.tables.match_events

    @property
    def rule_changes(self) -> DataFrame:
        return self.tables.rule_changes

    @property
    def promo_rules(self) -> DataFrame:
        return self.tables.promo_rules

    @property
    def stored_offers(self) -> DataFrame:
        return self.tables.stored_offers

    # Cleaned logs.
    @property
    def valid_bets(self) -> DataFrame:
        return logs.valid_bets(self.bets)

    @property
    def valid_events(self) -> DataFrame:
        return logs.valid_match_events(self.match_events)

    @property
    def history(self) -> DataFrame:
        return bet_ops.bet_history(self.bets)

    # Rules.
    @property
    def changelog(self) -> DataFrame:
        return cdc.rule_changelog(self.promo_rules, self.rule_changes, self.rules_table)

    @cached_property
    def versions(self) -> DataFrame:
        return rule_ops.rule_versions(self.changelog)

    @cached_property
    def versions_bound(self) -> int:
        """An upper bound on the number of rule versions: one per captured row or snapshot row."""
        return self.rule_changes.count() + self.promo_rules.count()

    # The two as-of joins. The fan-out join is sized from the raw logs, so judged events are
    # computed once inside it; candidates are written once when several outputs share them.
    @cached_property
    def judged(self) -> DataFrame:
        return offer_ops.judged_events(self.valid_events, self.versions, self.versions_bound)

    @cached_property
    def candidates(self) -> DataFrame:
        cands = offer_ops.candidate_decisions(self.judged, self.history, self.bets, self.match_events)
        return materialize(cands, "candidates") if self.shared else cands

    @property
    def offers(self) -> DataFrame:
        return offer_ops.offers(self.candidates)
