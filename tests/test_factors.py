"""Factor scores against a singular value decomposition of the whole matrix, on receipts made up here."""

import random

import numpy as np
import pytest

from cartlift.plans.factors import factor_scores
from helpers import lines

CANDIDATES = [("dip a", 1), ("dip b", 2), ("dip c", 3), ("never sold", 4)]


def receipts(seed, first, n):
    draw = random.Random(seed)
    kinds = [("main", "dip a", "side"), ("burger", "dip b", "cola"), ("salad", "dip c", "water"), ("main", "cola", "cake")]
    every = sorted({x for k in kinds for x in k})
    return {first + i: {x for x in draw.choice(kinds) if draw.random() < 0.8} | {x for x in every if draw.random() < 0.1} for i in range(n)}


def rows(held):
    return [(i, "2026-02-02 12:00", x, 1) for i, own in held.items() for x in sorted(own) * 2]


@pytest.mark.parametrize("rank,n", [(3, 300), (5, 300), (14, 300), (14, 4)])
def test_scores_equal_the_projection(spark, rank, n):
    train, test = receipts(1, 0, n), receipts(2, 1000, 40)
    test |= {2000: {"unknown"}, 2001: {"dip a"}, 2002: {"dip a", "unknown"}, 2003: {"main", "never sold"}}
    names = sorted(set().union(*train.values()))
    x = lambda own: np.array([name in own for name in names], float)
    _, s, v = np.linalg.svd(np.array([x(own) for own in train.values()]), full_matrices=False)
    v = v[: min(rank, (s > 1e-9).sum())]
    score = lambda own, name: float((x(own) @ v.T @ v)[names.index(name)])
    known = [c for c, _ in CANDIDATES if c in names]
    offers, trials = {}, {}
    for i, own in test.items():
        if x(own).any():
            offers |= {(i, c): score(own, c) for c in known if c not in own}
        for hidden in own & set(known):
            rest = own - {hidden}
            if x(rest).any():
                trials |= {(i, hidden, c, int(c == hidden)): score(rest, c) for c in known if c not in rest}
    odd = [(None, None, "main", 1), (5000, None, None, 1)]
    got = factor_scores(lines(spark, rows(train) + odd), lines(spark, rows(test) + odd), CANDIDATES, rank)
    assert {(r["receipt_id"], r["candidate"]): r["score"] for r in got[0].collect()} == pytest.approx(offers, abs=1e-9)
    assert {(r["receipt_id"], r["hidden"], r["candidate"], r["label"]): r["score"] for r in got[1].collect()} == pytest.approx(trials, abs=1e-9)


def test_nothing_learnt_offers_nothing(spark):
    for held in ({}, {1: {"main"}}):
        offers, trials = factor_scores(lines(spark, rows(held)), lines(spark, rows({2: {"main", "dip a"}})), CANDIDATES)
        assert offers.count() == trials.count() == 0
