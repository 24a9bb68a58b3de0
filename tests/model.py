"""A record-by-record model of the offer engine, used as the brute-force check of the Spark jobs.

It replays all records in processing order (``seq``; bet and rule records before a match event
at equal ``seq``), holding the open bets of each match and the rules in force, exactly as a
single consumer would, and lists every candidate with its decision.
"""

from __future__ import annotations

import math


def replay(bets, events, changes, snapshot):
    """``bets``/``events``/``changes`` are raw rows in the declared column order; ``snapshot`` the
    rules table rows. Returns {(event_seq, bet_seq): (decision, reward)}."""
    records = []
    seen = set()
    for r in bets:
        if r[0] in seen or None in (r[2], r[4], r[6], r[7]):
            continue
        seen.add(r[0])
        records.append((r[0], 0, "bet", r))
    seen = set()
    for r in changes:
        if r[0] in seen:
            continue
        key, value = r[2], r[3]
        if value is None:
            if key is None or key[0] is None:
                continue
        elif value[2] is None or value[2][2] != "promo_rules":
            continue
        seen.add(r[0])
        records.append((r[0], 0, "rule", r))
    seen = set()
    for r in events:
        if r[0] in seen or r[2] is None:
            continue
        seen.add(r[0])
        records.append((r[0], 1, "event", r))
    records.sort(key=lambda x: (x[0], x[1]))

    rules = {t: (float(m), rw, a) for t, m, rw, a in snapshot}
    open_bets: dict[str, dict[str, tuple]] = {}
    out = {}
    for seq, _, kind, r in records:
        if kind == "bet":
            held = open_bets.setdefault(r[4], {})
            held.pop(r[2], None)
            if r[7] == "OPEN":
                held[r[2]] = (seq, r[3], r[6])
        elif kind == "rule":
            event_type = r[2][0]
            value = r[3]
            if value is None or value[3] == "d":
                rules.pop(event_type, None)
            else:
                after = value[1]
                rules[event_type] = (float(after[1]), after[2], after[3])
        else:
            rule = rules.get(r[4]) if r[4] is not None else None
            for bet_id, (bet_seq, player, stake) in open_bets.get(r[2], {}).items():
                if rule is None:
                    d, reward = "no_rule", None
                elif rule[2] is False:
                    d, reward = "inactive", None
                elif not math.isnan(stake) and not math.isnan(rule[0]) and stake < rule[0]:
                    d, reward = "below_min_stake", None
                else:
                    d, reward = "offered", rule[1]
                out[(seq, bet_seq)] = (d, reward)
    return out
