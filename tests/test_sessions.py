"""Session logic against brute-force Python on random events, with tiny time buckets so
that sessions and page pairs cross many bucket boundaries."""
from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from strata.operators.sessions import page_transitions, sessionize_by_gap

SCHEMA = "event_id string, user_id string, session_id string, page_url string, event_timestamp timestamp"


def _events(seed: int = 3, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        # One heavy user holds about a third of the events, like a crawler.
        user = "U0" if rnd.random() < 0.35 else f"U{rnd.randint(1, 5)}"
        ts = base + dt.timedelta(seconds=rnd.choice([0, 1, 30, 600, 1800, 1801, 4000]) * rnd.randint(0, 40))
        rows.append((f"E{i:04d}", user, f"S{user}-{rnd.randint(0, 3)}", f"/p/{rnd.randint(0, 6)}", ts))
    return rows


def test_sessionize_matches_brute_force(spark):
    rows = _events()
    got = sorted((r["user_id"], r["session_start"], r["session_end"], r["events"], r["source_sessions"])
                 for r in sessionize_by_gap(spark.createDataFrame(rows, SCHEMA), 1800, bucket_seconds=700).collect())
    by_user = defaultdict(list)
    for _, u, s, _, ts in rows:
        by_user[u].append((ts, s))
    want = []
    for u, evs in by_user.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() > 1800:
                want.append((u, cur[0][0], cur[-1][0], len(cur), len({s for _, s in cur})))
                cur = [e]
            else:
                cur.append(e)
        want.append((u, cur[0][0], cur[-1][0], len(cur), len({s for _, s in cur})))
    assert got == sorted(want)


def test_page_transitions_match_brute_force(spark):
    rows = _events(seed=5)
    got = {(r["from_page"], r["to_page"]): (r["transitions"], r["sessions"])
           for r in page_transitions(spark.createDataFrame(rows, SCHEMA), bucket_seconds=90).collect()}
    by_session = defaultdict(list)
    for e, _, s, p, ts in rows:
        by_session[s].append((ts, e, p))
    counts, sessions = Counter(), defaultdict(set)
    for s, evs in by_session.items():
        evs.sort()
        for a, b in zip(evs, evs[1:]):
            counts[(a[2], b[2])] += 1
            sessions[(a[2], b[2])].add(s)
    assert got == {k: (v, len(sessions[k])) for k, v in counts.items()}
