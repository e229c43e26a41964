"""Drift of features against comparing both distributions value by value, on lines made up here."""

import datetime as dt
import random
from collections import Counter

import pytest

from cartlift.plans.drift import feature_drift
from helpers import lines


def made_up_rows():
    draw = random.Random(4)
    rows = []
    for receipt in range(200):
        week = draw.choice([0, 1, 1, 3])
        day = dt.date(2026, 2, 2) + dt.timedelta(days=7 * week + draw.randrange(7))
        for name, most in (("main", 3), ("cart_size", 1), ("late", week)):
            rows += [(receipt, f"{day} {draw.randrange(10, 22)}:00", name, draw.randrange(-3, 90))] * draw.randint(0, most)
    return rows + [(900, None, "main", 3), (None, "2026-02-03 12:00", "main", 2), (901, "2026-02-10 12:00", None, 2)]


def by_hand(rows):
    receipts = {}
    for rid, ts, name, price in rows:
        if rid is not None and ts and name:
            receipts.setdefault(rid, []).append((ts, name, price))
    features, weeks = {}, {}
    for rid, own in receipts.items():
        first = dt.datetime.strptime(min(ts for ts, _, _ in own), "%Y-%m-%d %H:%M")
        weeks[rid] = first.date() - dt.timedelta(days=first.weekday())
        context = dict(
            cart_size=len(own), distinct_products=len({n for _, n, _ in own}), total_value=sum(p for _, _, p in own),
            day_of_week=first.isoweekday(), hour=first.hour, is_weekend=int(first.isoweekday() > 5),
        )
        features[rid] = {("context", k): v for k, v in context.items()} | {("item", k): v for k, v in Counter(n for _, n, _ in own).items()}
    out = {}
    for week in sorted(set(weeks.values()))[1:]:
        groups = [[features[r] for r in weeks if weeks[r] == week], [features[r] for r in weeks if weeks[r] < week]]
        for key in {k for g in groups for f in g for k in f}:
            a, b = ([f.get(key, 0) for f in g] for g in groups)
            share = lambda values, v: sum(x <= v for x in values) / len(values)
            distance = max(abs(share(a, v) - share(b, v)) for v in {*a, *b})
            out[week, *key] = (len(a), len(b), sum(a) / len(a), sum(b) / len(b), distance)
    return out


def test_distances_equal_a_value_by_value_comparison(spark):
    rows = made_up_rows()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in feature_drift(lines(spark, rows)).collect()}
    want = by_hand(rows)
    assert set(got) == set(want) and len({w for w, *_ in want}) == 2
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-12), key


def test_equal_weeks_have_no_distance(spark):
    week = [(r, 2 + r % 5, name, 0.1 * r) for r in range(7) for name in ("main", "side")[: 1 + r % 2]]
    # The second week has every receipt of the first one three times.
    rows = [(r + 10 * k, f"2026-02-{day + 7 * (k > 0):02d} 12:00", n, p) for k in range(4) for r, day, n, p in week]
    found = feature_drift(lines(spark, rows)).collect()
    assert len(found) == 8 and all(r["distance"] == 0 for r in found)


def test_later_weeks_change_nothing(spark):
    rows = made_up_rows()
    last = dt.date(2026, 2, 9)
    early = [r for r in rows if not r[1] or r[1] < "2026-02-16"]
    whole, part = ({r for r in feature_drift(lines(spark, x)).collect() if r["week"] <= last} for x in (rows, early))
    assert whole == part and whole


def test_one_week_has_nothing_to_compare(spark):
    assert feature_drift(lines(spark, [(1, "2026-02-03 12:00", "main", 2)])).count() == 0
    assert feature_drift(lines(spark, [])).count() == 0
