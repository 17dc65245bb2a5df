"""Cleaning a skewed batch equals a brute-force pure-Python cleaning of the same rows.

The rows are made up for the test: one account holds a third of all rows, one
anonymous session is very large, and one row is re-sent hundreds of times.
"""

from __future__ import annotations

import datetime as dt
import random

from clickscrub.operators.cleaning import clean_events
from clickscrub.schemas import ALLOWED_EVENT_TYPES, ALLOWED_TRAFFIC_SOURCES, EVENT_COLUMNS, EVENT_SCHEMA

ID_DATE = dt.date(2025, 9, 16)
T0 = dt.datetime(2025, 9, 15, 0, 0, 0)


def make_rows(seed: int = 9) -> list[tuple]:
    rnd = random.Random(seed)
    sources = [*ALLOWED_TRAFFIC_SOURCES, "email", "Bing", None]
    types = [*ALLOWED_EVENT_TYPES, "CART", "home ", None]

    def click(i, user, session, minute=None):
        created = None if rnd.random() < 0.02 else T0 + dt.timedelta(minutes=minute if minute is not None else rnd.randrange(1440))
        return (i, user, rnd.randrange(1, 30), session, created, "10.0.0.1", "c", "s", "00001", "Chrome",
                rnd.choice(sources), "/p", rnd.choice(types))

    rows = [click(i, "1", f"mon-{i % 60:02d}") for i in range(1200)]  # the very active account
    rows += [click(10_000 + i, None, "hot-anonymous") for i in range(700)]  # one huge anonymous session
    rows += [click(20_000 + i, f"u{rnd.randrange(300)}", f"k{rnd.randrange(900)}") for i in range(1200)]
    rows += [click(30_000 + i, None, f"a{rnd.randrange(500)}") for i in range(900)]
    rows += [click(40_000 + i, None, None) for i in range(20)]  # anonymous rows without a session
    copy = click(50_000, None, "a001", minute=5)
    rows += [copy] * 400  # one row re-sent many times
    rows += [click(1, "u7", "k1"), click(2, "u8", "k2")]  # ids reused under other users
    return rows


def brute_force(rows: list[tuple]) -> list[tuple]:
    user, session = 1, 3
    sessions_of: dict[str, set] = {}
    for r in rows:
        if r[user] is not None:
            sessions_of.setdefault(r[user], set())
            if r[session] is not None:
                sessions_of[r[user]].add(r[session])
    mean = sum(len(s) for s in sessions_of.values()) / len(sessions_of) if sessions_of else None
    k = 1 if mean is None or round(mean) < 1 else round(mean)  # Python rounds halves to even
    anonymous = sorted({r[session] for r in rows if r[user] is None and r[session] is not None},
                       key=lambda s: s.encode("utf-8"))
    ids = {s: f"fake_id_{i // k + 1}_{ID_DATE}" for i, s in enumerate(anonymous)}
    imputed = [
        (r[0], ids.get(r[session]) if r[user] is None and r[session] is not None else r[user], *r[2:])
        for r in rows
    ]

    def order(r):
        created = r[4]
        rest = [r[i] for i in range(len(EVENT_COLUMNS)) if i not in (0, 1, 4)]
        return (created is None, created or T0, *[(v is not None, v if v is not None else 0) for v in rest])

    kept = {}
    for r in imputed:
        key = (r[0], r[1])
        if key not in kept or order(r) < order(kept[key]):
            kept[key] = r
    return sorted(
        (r for r in kept.values() if r[10] in ALLOWED_TRAFFIC_SOURCES and r[12] in ALLOWED_EVENT_TYPES),
        key=repr,
    )


def test_skewed_batch_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(7)
    got = sorted((tuple(r) for r in clean_events(df, ID_DATE).collect()), key=repr)
    expected = brute_force(rows)
    assert got == expected
    assert len(expected) > 1000
    assert any(r[1] is not None and r[1].startswith("fake_id_") for r in expected)
    assert sum(1 for r in rows if r[0] == 50_000) == 400 and sum(1 for r in got if r[0] == 50_000) <= 1
