import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartlift.operators import ranking as R
from cartlift.operators.baskets import basket_profiles, item_mean_prices
from cartlift.operators.datasets import candidate_datasets
from cartlift.operators.models import logistic as L
from cartlift.operators.models.naive_bayes import naive_bayes_fit, naive_bayes_scores
from helpers import lines

# Ten made-up baskets with a given split (September 2025).
PRICES = {"main": 30, "side": 10, "Can 0.33L": 8, "novelty": 12, "dip a": 4, "dip b": 6, "dip c": 5}
BASKETS = {
    1: ("train", "2025-09-05 12:10", ["main", "dip a", "side"]),
    2: ("train", "2025-09-06 00:30", ["main", "dip a", "dip a"]),
    3: ("train", "2025-09-07 19:00", ["main", "dip b", "Can 0.33L"]),
    4: ("train", "2025-09-08 13:00", ["side", "Can 0.33L"]),
    5: ("train", "2025-09-08 14:00", ["dip a"]),
    6: ("train", "2025-09-09 18:00", ["main", "side", "dip c"]),
    7: ("test", "2025-09-13 20:00", ["main", "dip a", "dip b"]),
    8: ("test", "2025-09-10 11:00", ["side", "dip c", "novelty"]),
    9: ("test", "2025-09-11 15:00", ["dip b"]),
    10: ("test", "2025-09-12 16:00", ["main"]),
}
CANDIDATES = [("dip a", 1), ("dip b", 2), ("dip c", 3)]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [(b, ts, item, PRICES[item]) for b, (_, ts, items) in BASKETS.items() for item in items]
    tx = lines(spark, rows)
    side = F.create_map(*[x for b, (s, _, _) in BASKETS.items() for x in (F.lit(b), F.lit(s))])
    profiles = basket_profiles(tx).withColumn("split", side[F.col("receipt_id")])
    ds = candidate_datasets(profiles, CANDIDATES).withColumn("split", side[F.col("receipt_id")])
    return tx, ds, profiles


def test_naive_bayes_fixture(spark, ten):
    tx, _, profiles = ten
    model = naive_bayes_fit(profiles.where("split = 'train'"), CANDIDATES)
    scores = naive_bayes_scores(model, profiles.where("split = 'test'"), CANDIDATES)
    main = model.where("candidate = 'dip a' and feature = 'main'").first()
    assert math.isclose(main["p1"], 0.75) and math.isclose(main["p0"], 0.6) and math.isclose(main["prior"], 0.4)
    got = {(r["receipt_id"], r["candidate"]): r["probability"] for r in scores.collect()}
    want = {
        (7, "dip a"): 0.595695, (7, "dip b"): 0.072997, (7, "dip c"): 0.029842,
        (8, "dip a"): 0.246658, (8, "dip b"): 0.012954, (8, "dip c"): 0.148928,
        (9, "dip a"): 0.329366, (9, "dip c"): 0.075808,
        (10, "dip a"): 0.662676, (10, "dip b"): 0.040305, (10, "dip c"): 0.089610,
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 5e-7, k

    prices = item_mean_prices(tx).withColumnRenamed("product_name", "candidate").withColumnRenamed("mean_price", "price")
    scored = (
        scores.join(prices, "candidate")
        .withColumn("score", F.col("probability") * F.col("price"))
    )
    top = R.top_k(scored.where("label = 0"), 3).collect()
    assert len(top) == 8
    assert [r["candidate"] for r in sorted((r for r in top if r["receipt_id"] == 10), key=lambda r: r["rank"])] == ["dip a", "dip c", "dip b"]
    loo = {(r["receipt_id"], r["held_out"]): r["rank"] for r in R.leave_one_out_ranks(scored).collect()}
    assert loo == {(7, "dip a"): 1, (7, "dip b"): 1, (8, "dip c"): 2}
    hits = {r["k"]: r["hit_rate"] for r in R.hit_rates(R.leave_one_out_ranks(scored), (1, 3)).collect()}
    assert math.isclose(hits[1], 2 / 3) and hits[3] == 1.0

    split = F.create_map(*[x for b, (s, _, _) in BASKETS.items() for x in (F.lit(b), F.lit(s))])
    train_lines = tx.where(split[F.col("receipt_id")] == "train")
    pop = {r["candidate"]: (r["lines"], r["rank"]) for r in R.popularity_list(train_lines, CANDIDATES).collect()}
    assert pop == {"dip a": (4, 1), "dip b": (1, 2), "dip c": (1, 3)}
    rev = {r["candidate"]: float(r["revenue"]) for r in R.revenue_list(train_lines, CANDIDATES).collect()}
    assert rev == {"dip a": 16.0, "dip b": 6.0, "dip c": 5.0}
    pairs = spark.createDataFrame([(7, "dip a"), (7, "dip b"), (8, "dip c"), (9, "dip b")], "receipt_id long, candidate string")
    base = {r["k"]: (r["hits"], r["trials"]) for r in R.baseline_hit_rates(pairs, R.popularity_list(train_lines, CANDIDATES), (1, 3)).collect()}
    assert base == {1: (1, 4), 3: (4, 4)}


def test_no_trials_gives_zero(spark):
    empty = spark.createDataFrame([], "receipt_id long, held_out string, rank int, score double")
    rows = R.hit_rates(empty, (1, 3, 5)).collect()
    assert [(r["k"], r["hits"], r["trials"], r["hit_rate"]) for r in rows] == [(1, 0, 0, 0.0), (3, 0, 0, 0.0), (5, 0, 0, 0.0)]


def test_top_k_ties_use_position(spark):
    scored = spark.createDataFrame(
        [(1, "a", 3, 0.5), (1, "b", 1, 0.5 * (1 + 1e-13)), (1, "c", 2, 0.7), (1, "d", 4, 0.1)],
        "receipt_id long, candidate string, candidate_pos int, score double",
    ).withColumn("probability", F.col("score"))
    got = [r["candidate"] for r in sorted(R.top_k(scored, 3).collect(), key=lambda r: r["rank"])]
    assert got == ["c", "b", "a"]


def _sparse(x, y, key=("m",)):
    x = np.asarray(x, float)
    ri, ci = np.nonzero(np.ones_like(x))
    return (key, ri.astype(np.int64), ci.astype(np.int64), x[ri, ci], np.asarray(y, float), np.arange(len(y)))


def _unit(dim):
    return L.ModelSpec(items=[f"f{i}" for i in range(dim)], context=[], mean=np.zeros(dim), std=np.ones(dim))


def _blocks(spark, x, y, key=("m",)):
    return spark.sparkContext.parallelize([_sparse(x, y, key)], 1)


def test_gradient_descent_first_steps(spark):
    w, b, costs = L.gradient_descent(_blocks(spark, [[-1.0], [1.0]], [0, 1]), _unit(1), rate=0.1, steps=2, l2=0.1)
    assert abs(costs[0] - 0.668522) < 1e-6 and abs(costs[1] - 0.645352) < 1e-6
    assert abs(w[0] - 0.0985) < 1e-6 and abs(b) < 1e-12
    w1, _, _ = L.gradient_descent(_blocks(spark, [[-1.0], [1.0]], [0, 1]), _unit(1), rate=0.1, steps=1, l2=0.1)
    assert abs(w1[0] - 0.05) < 1e-12


def test_gradient_descent_does_not_depend_on_the_layout(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    y = (x[:, 0] + rng.normal(size=300) > 0).astype(float)
    one = L.gradient_descent(_blocks(spark, x, y), _unit(4), steps=25)
    parts = spark.sparkContext.parallelize([_sparse(x[i::3], y[i::3]) for i in range(3)], 3)
    many = L.gradient_descent(parts, _unit(4), steps=25)
    assert np.allclose(one[0], many[0], atol=1e-12) and np.allclose(one[2], many[2], atol=1e-12)


def test_newton_matches_dense_solve(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + 0.3 + rng.logistic(size=400) > 0).astype(float)
    spec = L.ModelSpec(items=["a", "b"], context=["c"], mean=np.array([0.3, -0.2, 1.0]), std=np.array([1.0, 2.0, 0.5]))
    theta = L.newton_l2(_blocks(spark, x, y), {("m",): spec}, l2=1.0)[("m",)]
    x = (x - spec.mean) / spec.std
    xt = np.hstack([x, np.ones((400, 1))])
    p = 1 / (1 + np.exp(-(xt @ theta)))
    grad = xt.T @ (p - y) + np.r_[theta[:-1], 0.0]
    assert np.max(np.abs(grad)) < 1e-8


def test_one_label_model_has_no_weights(spark):
    out = L.newton_l2(_blocks(spark, [[1.0], [2.0]], [1, 1]), {("m",): _unit(1)})
    assert out[("m",)] is None


@pytest.mark.parametrize("solver", ["gradient descent", "newton"])
def test_solver_steps_have_few_tasks_however_many_rows(spark, monkeypatch, solver):
    monkeypatch.setattr(L, "STEP_ROWS", 10)
    rng = np.random.default_rng(2)
    sc = spark.sparkContext
    parts = sc.parallelize([_sparse(rng.normal(size=(10, 2)), [0, 1] * 5) for _ in range(40)], 40)
    sc.setJobGroup(solver, solver)
    if solver == "newton":
        L.newton_l2(parts, {("m",): _unit(2)})
    else:
        L.gradient_descent(parts, _unit(2), steps=2)
    sc.setJobGroup("other", "other")
    tracker = sc.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup(solver)))
    assert max(tracker.getStageInfo(s).numTasks for s in last.stageIds) <= sc.defaultParallelism


class _Names(list):
    def __reduce__(self):
        raise TypeError("product names have no place in a solver's step")


@pytest.mark.parametrize("solver", ["gradient descent", "newton"])
def test_solvers_send_no_product_names(spark, solver):
    spec = L.ModelSpec(items=_Names(["a", "b"]), context=[], mean=np.zeros(2), std=np.ones(2))
    rows = _blocks(spark, [[1.0, 0.0], [2.0, 1.0], [0.5, 3.0]], [0, 1, 0])
    if solver == "newton":
        assert len(L.newton_l2(rows, {("m",): spec})[("m",)]) == 3
    else:
        assert len(L.gradient_descent(rows, spec, steps=2)[0]) == 2


def test_newton_with_names_sold_once(spark):
    # Row i has a name of its own, two common products, and now and then a second rare name.
    rng = np.random.default_rng(5)
    n = 1500
    common = rng.integers(1, 4, size=(n, 2)).astype(float)
    row = np.r_[np.arange(n), np.arange(n), np.arange(n), np.arange(0, n, 50)]
    col = np.r_[np.zeros(n, int), np.ones(n, int), 2 + np.arange(n), 2 + (np.arange(0, n, 50) + 7) % n]
    value = np.r_[common[:, 0], common[:, 1], np.ones(n + len(range(0, n, 50)))]
    y = (common[:, 0] - common[:, 1] + rng.logistic(size=n) > 0).astype(float)
    x = np.zeros((n, n + 2))
    x[row, col] = value
    spec = L.ModelSpec([f"f{i}" for i in range(n + 2)], [], x.mean(axis=0), x.std(axis=0))
    block = (("m",), row, col, value, y, np.arange(n))
    theta = L.newton_l2(spark.sparkContext.parallelize([block], 1), {("m",): spec})[("m",)]
    scaled = (x - spec.mean) / spec.std
    r = 1 / (1 + np.exp(-(scaled @ theta[:-1] + theta[-1]))) - y
    assert np.max(np.abs(scaled.T @ r + theta[:-1])) < 1e-7 and abs(r.sum()) < 1e-7

    chunk = L._chunk(("m",), [block])
    pairs, _ = L._hessian(chunk, L._dense(chunk), np.ones(n))
    assert len(pairs) < 6 * n  # not n * n


def _rows(spark, xs, labels, split):
    data = [("c", i + 1, split, int(l), {"p": 1}, 1, 1, float(x), 1, 12, 0) for i, (x, l) in enumerate(zip(xs, labels))]
    return spark.createDataFrame(
        data,
        "candidate string, receipt_id long, split string, label int, item_counts map<string,bigint>, cart_size bigint, "
        "distinct_products bigint, total_value double, day_of_week int, hour int, is_weekend int",
    ).withColumn("total_value", F.col("total_value").cast("decimal(20,2)")).withColumn("candidate_pos", F.lit(1))


def _entropy(p):
    return -sum(x * math.log2(x) for x in (p, 1 - p) if x > 0)


def _brute_tree(rows, max_depth, min_split, min_leaf, h=_entropy):
    """Plain-Python tree over dict rows of weight ``w``: returns a function row -> leaf share."""

    def value(r, kind, f):
        return r["items"].get(f, 0) if kind == "item" else r[f]

    feats = sorted({("context", f) for f in ("cart_size", "hour")} | {("item", f) for r in rows for f in r["items"]})

    def grow(part, depth):
        n, q = sum(r["w"] for r in part), sum(r["w"] * r["label"] for r in part)
        leaf = ("leaf", q / n)
        if depth >= max_depth or len(part) < min_split or len({r["label"] for r in part}) < 2:
            return leaf
        cands = []
        for kind, f in feats:
            vs = sorted({value(r, kind, f) for r in rows})
            for a, b in zip(vs, vs[1:]):
                t = (a + b) / 2
                left = [r for r in part if value(r, kind, f) <= t]
                if len(left) < min_leaf or len(part) - len(left) < min_leaf:
                    continue
                nl, ql = sum(r["w"] for r in left), sum(r["w"] * r["label"] for r in left)
                g = h(q / n) - nl / n * h(ql / nl) - (n - nl) / n * h((q - ql) / (n - nl))
                cands.append((g, kind, f, t))
        if not cands:
            return leaf
        top = max(c[0] for c in cands)
        _, kind, f, t = min((c for c in cands if c[0] >= top - 1e-12), key=lambda c: c[1:])
        lo = [r for r in part if value(r, kind, f) <= t]
        hi = [r for r in part if value(r, kind, f) > t]
        return ("split", kind, f, t, grow(lo, depth + 1), grow(hi, depth + 1))

    root = grow(rows, 0)

    def score(r):
        node = root
        while node[0] == "split":
            node = node[4] if value(r, node[1], node[2]) <= node[3] else node[5]
        return node[1]

    return score


@pytest.fixture(scope="module")
def small_baskets(spark):
    """Made-up baskets: two products with repeated counts, cart size and hour with ties."""
    rng = np.random.default_rng(7)
    schema = (
        "candidate string, receipt_id long, split string, label int, item_counts map<string,bigint>, cart_size bigint, "
        "distinct_products bigint, total_value double, day_of_week int, hour int, is_weekend int"
    )
    rows = []
    for i in range(160):
        items = {p: int(rng.integers(1, 3)) for p in ("a", "b") if rng.random() < 0.5}
        r = {"items": items, "cart_size": int(rng.integers(1, 6)), "hour": int(rng.integers(10, 14)), "w": 1.0}
        r["label"] = int((r["cart_size"] + items.get("a", 0) + rng.random() * 2) > 4)
        r["id"], r["split"] = i + 1, "train" if i < 120 else "test"
        rows.append(r)
    data = [("c", r["id"], r["split"], r["label"], r["items"], r["cart_size"], 0, 0.0, 0, r["hour"], 0) for r in rows]
    ds = spark.createDataFrame(data, schema).repartition(3)
    return rows, ds.where("split = 'train'"), ds.where("split = 'test'")


def test_gradient_steps_share_passes(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 5)) @ rng.normal(size=(5, 5))
    y = (x[:, 0] + rng.logistic(size=500) > 0).astype(float)
    spec = L.ModelSpec([f"f{i}" for i in range(5)], [], x.mean(axis=0), x.std(axis=0))
    sc = spark.sparkContext
    sc.setJobGroup("shared passes", "")
    w, b, costs = L.gradient_descent(_blocks(spark, x, y), spec, steps=400)
    passes = len(sc.statusTracker().getJobIdsForGroup("shared passes"))
    sc.setJobGroup("other", "other")
    scaled = (x - spec.mean) / spec.std
    want, bias = np.zeros(5), 0.0
    for _ in range(400):
        r = 1 / (1 + np.exp(-(scaled @ want + bias))) - y
        want, bias = want - 0.1 * (scaled.T @ r + 0.1 * want) / 500, bias - 0.1 * r.mean()
    assert np.allclose(w, want, rtol=0, atol=1e-11) and abs(b - bias) < 1e-11
    assert len(costs) == 400 and passes < 100
