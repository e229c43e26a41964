"""Weekly models against models fitted anew on the earlier receipts, on lines made up here."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from cartlift.operators import ranking as R
from cartlift.operators.baskets import basket_profiles, item_mean_prices
from cartlift.operators.models.naive_bayes import naive_bayes_fit, naive_bayes_scores
from cartlift.plans.retraining import retrain_weekly
from helpers import lines

CANDIDATES = [("dip b", 1), ("dip a", 2), ("dip new", 3)]


def made_up_rows():
    draw = random.Random(9)
    rows = []
    for receipt in range(400):
        day = dt.date(2026, 2, 2) + dt.timedelta(days=draw.choice([0, 3, 6, 7, 9, 21, 27, 28]))
        names = [x for x, p in (("main", 0.9), ("side", 0.5), ("dip a", 0.4), ("dip b", 0.3)) if draw.random() < p]
        names += ["dip new"] * (day >= dt.date(2026, 2, 23) and draw.random() < 0.4) + ["dip a"] * (draw.random() < 0.1)
        rows += [(receipt, f"{day} 12:00", x, draw.randrange(1, 5) if draw.random() < 0.9 else None) for x in names]
    return rows + [(1000, None, "main", 3), (None, "2026-02-03 12:00", "dip a", 2)]


def by_week(spark, rows):
    models, prices, metrics = retrain_weekly(lines(spark, rows), CANDIDATES)
    key = lambda r: (r["week"], *(r[c] for c in ("candidate", "kind", "feature", "method", "k") if c in r))
    return [{key(r.asDict()): r for r in df.collect()} for df in (models, prices, metrics)]


def test_weeks_equal_models_fitted_anew(spark):
    rows = made_up_rows()
    models, prices, metrics = by_week(spark, rows)
    assert sorted({w for w, *_ in metrics}) == [dt.date(2026, 2, 9), dt.date(2026, 2, 23), dt.date(2026, 3, 2)]
    for week in (dt.date(2026, 2, 9), dt.date(2026, 2, 23)):
        timed = [r for r in rows if r[0] is not None and r[1]]
        earlier = lines(spark, [r for r in timed if r[1] < str(week)])
        own = lines(spark, [r for r in timed if str(week) <= r[1] < str(week + dt.timedelta(days=7))])
        model = naive_bayes_fit(basket_profiles(earlier), CANDIDATES)
        want = {(week, r["candidate"], r["kind"], r["feature"]): (r["p1"], r["p0"], r["prior"]) for r in model.collect()}
        got = {k: (r["p1"], r["p0"], r["prior"]) for k, r in models.items() if k[0] == week}
        assert set(got) == set(want) and all(map(math.isclose, got[k], want[k]) for k in want)
        mean = {r[0]: r[1] for r in item_mean_prices(earlier).collect()}
        for name, _ in CANDIDATES:
            assert math.isclose(prices[week, name]["price"], mean.get(name) or 1.0)
        price = F.create_map(*[x for name, _ in CANDIDATES for x in (F.lit(name), F.lit(mean.get(name) or 1.0))])
        scored = naive_bayes_scores(model, basket_profiles(own), CANDIDATES).withColumn("score", F.col("probability") * price[F.col("candidate")])
        held = own.where(F.col("product_name").isin([n for n, _ in CANDIDATES])).select("receipt_id", F.col("product_name").alias("candidate")).distinct()
        ranks = {"naive_bayes": R.hit_rates(R.leave_one_out_ranks(scored)), "popularity": R.baseline_hit_rates(held, R.popularity_list(earlier, CANDIDATES))}
        for method, rates in ranks.items():
            for r in rates.collect():
                found = metrics[week, method, r["k"]]
                assert (found["hits"], found["trials"]) == (r["hits"], r["trials"]) and math.isclose(found["hit_rate"], r["hit_rate"])
        assert metrics[week, "popularity", 1]["train_receipts"] == earlier.select("receipt_id").distinct().count()


def test_later_weeks_change_nothing(spark):
    rows = made_up_rows()
    cut = str(dt.date(2026, 2, 28))
    whole, part = by_week(spark, rows), by_week(spark, [r for r in rows if not r[1] or r[1] < cut])
    last = dt.date(2026, 2, 9)
    for a, b in zip(whole, part):
        assert {k: r for k, r in a.items() if k[0] <= last} == {k: r for k, r in b.items() if k[0] <= last}


def test_one_week_has_nothing_to_learn_from(spark):
    assert retrain_weekly(lines(spark, [(1, "2026-02-03 12:00", "dip a", 2)]), CANDIDATES) is None
    assert retrain_weekly(lines(spark, []), CANDIDATES) is None
