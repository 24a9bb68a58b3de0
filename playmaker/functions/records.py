"""Column expressions shared by the operators: validity, bet status, NaN-aware arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one status that keeps a bet open; every other value (including "open" or "OPEN ") closes it.
OPEN_STATUS = "OPEN"

# Fields a bet record needs before the engine can key it or decide on it, in reporting order.
BET_REQUIRED = ("bet_id", "event_id", "status", "stake")


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def is_open(status="status") -> Column:
    """True only for the exact text OPEN."""
    return F.coalesce(c(status) == F.lit(OPEN_STATUS), F.lit(False))


def bet_is_valid() -> Column:
    """A bet record the engine can key and judge: bet_id, event_id, status and stake present."""
    return (c("bet_id").isNotNull() & c("event_id").isNotNull()
            & c("status").isNotNull() & c("stake").isNotNull())


def first_null_reason(columns) -> Column:
    """'null_<column>' for the first null column in order, else null."""
    expr = None
    for name in reversed(list(columns)):
        hit = F.when(c(name).isNull(), F.lit(f"null_{name}"))
        expr = hit if expr is None else hit.otherwise(expr)
    return expr


def not_nan(x) -> Column:
    return ~F.isnan(c(x))


def nan_free_sum(x) -> Column:
    """Sum of the values that are not NaN (null when there are none)."""
    return F.sum(F.when(not_nan(x), c(x)))


def nan_free_max(x) -> Column:
    return F.max(F.when(not_nan(x), c(x)))


def below_min_stake(stake="stake", min_stake="min_stake") -> Column:
    """stake < min_stake, where a NaN on either side never counts as below."""
    return F.coalesce(not_nan(stake) & not_nan(min_stake) & (c(stake) < c(min_stake)),
                      F.lit(False))


def decision(rule_found="rule_found", active="active", stake="stake",
             min_stake="min_stake") -> Column:
    """The rule check with its fixed precedence: no rule, then inactive, then stake too low."""
    return (F.when(~F.coalesce(c(rule_found), F.lit(False)), F.lit("no_rule"))
            .when(c(active) == F.lit(False), F.lit("inactive"))
            .when(below_min_stake(stake, min_stake), F.lit("below_min_stake"))
            .otherwise(F.lit("offered")))


def seconds_between(later, earlier) -> Column:
    """(later - earlier) in seconds as a double, independent of the session time zone."""
    return (F.unix_micros(c(later)) - F.unix_micros(c(earlier))).cast("double") / F.lit(1e6)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_wall_clock(ts: str) -> Column:
    """A timestamp as its UTC wall-clock TIMESTAMP_NTZ, whatever the session time zone."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({ts}), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
