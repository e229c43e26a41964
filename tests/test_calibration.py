"""Isotonic calibration against its min-max formula, on predictions made up here."""

import random

import pytest

from cartlift.operators.models.calibration import calibrated, calibration_curves
from cartlift.plans.calibration import calibrated_upsell_ranking, ranking_quality
from cartlift.plans.upsell import nb_upsell_ranking
from cartlift.session import job_dir

SCHEMA = "candidate string, x double, label int"


def steps(rows):
    """The highest mean from any start up to a value, each the lowest over all ends after it."""
    xs = sorted({x for x, _ in rows})
    mean = lambda a, b: (lambda own: sum(own) / len(own))([y for x, y in rows if a <= x <= b])
    return [(x, max(min(mean(a, b) for b in xs if b >= x) for a in xs if a <= x)) for x in xs]


def at(curve, x):
    if not curve:
        return x
    below, above = [p for p in curve if p[0] <= x], [p for p in curve if p[0] >= x]
    if not below or not above:
        return (below[-1:] or above[:1])[0][1]
    (a, u), (b, v) = below[-1], above[0]
    return u if a == b else u + (x - a) / (b - a) * (v - u)


def test_curves_equal_the_min_max_formula(spark):
    draw = random.Random(3)
    rows = {}
    for name, rises in (("dip a", True), ("dip b", False), ("dip c", True)):
        xs = [round(draw.random() ** 3, 2) for _ in range(150)]
        rows[name] = [(x, int(draw.random() < (x if rises else 1 - x))) for x in xs]
    rows["one"] = [(0.5, 1)]
    curves = calibration_curves(spark.createDataFrame([(n, *r) for n, own in rows.items() for r in own], SCHEMA))
    asked = [i / 200 for i in range(201)]
    test = spark.createDataFrame([(n, x, 0) for n in [*rows, "none"] for x in asked] * 2, SCHEMA)
    got = calibrated(test, curves).collect()
    assert len(got) == 2 * 5 * 201
    want = {n: steps(own) for n, own in rows.items()}
    for r in got:
        assert r["calibrated"] == pytest.approx(at(want.get(r["candidate"]), r["x"]), abs=1e-12)
    shares = [r["calibrated"] for r in curves.where("candidate = 'dip a'").orderBy("low").collect()]
    assert shares == sorted(set(shares)) and len(shares) > 3


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert calibration_curves(none).count() == 0
    scored = spark.createDataFrame([], "receipt_id long, candidate string, candidate_pos int, label int, price double, probability double, calibrated double")
    assert {tuple(r) for r in ranking_quality(scored).collect()} == {(m, None, 0, 0.0, 0.0, 0.0) for m in ("raw", "calibrated")}


def test_calibration_lowers_the_error(spark, small_tables):
    rows = {r["method"]: r for r in calibrated_upsell_ranking(spark, small_tables).collect()}
    assert set(rows) == {"raw", "calibrated"} and rows["raw"]["trials"] == rows["calibrated"]["trials"] > 0
    assert rows["calibrated"]["brier"] < rows["raw"]["brier"]
    offers = spark.read.parquet(f"{job_dir(spark, 'calibrated_upsell', small_tables)}/top3")
    whole = {r["trials"] for r in nb_upsell_ranking(spark, small_tables).where("method = 'naive_bayes'").collect()}
    assert whole == {rows["raw"]["trials"]} and offers.groupBy("receipt_id").count().where("count > 3").count() == 0
