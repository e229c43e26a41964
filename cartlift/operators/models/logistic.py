"""Logistic regression over standardised basket features, trained on Spark.

Rows stay on the executors as cached chunks, in which common features are dense columns and
rare ones single entries; a pass over them returns only gradients and curvature to the driver.
Several independent models (one per candidate) train in the same passes: chunks are keyed by
model, or shared by all.  Work per pass does not grow with rows x vocabulary.

Scaling follows the fitted scaler: (x - mean) / std per feature, with std 0 taken as 1.
A product absent from a row counts as 0 (so it scales to -mean/std); a NULL context value
scales to 0.  Both the solvers and scoring in Spark fold the scaler into the weights
instead of densifying:
z = b - sum_j v_j mean_j [items] + sum_present v_j x_j + sum_context v_j (x_j - mean_j),
with v_j = w_j / std_j.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel



# ----------------------------------------------------------------------------- scaler


def item_sums(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., feature, s1, s2, cnt, mn, mx): what the scaler needs to know of every product."""
    return (
        rows.select(*keys, F.explode("item_counts").alias("feature", "n"))
        .groupBy(*keys, "feature")
        .agg(
            F.sum("n").cast("double").alias("s1"),
            F.sum(F.col("n") * F.col("n")).cast("double").alias("s2"),
            F.count(F.lit(1)).alias("cnt"),
            F.min("n").alias("mn"),
            F.max("n").alias("mx"),
        )
    )


def feature_scaler(
    train: DataFrame,
    context: Sequence[str],
    keys: Sequence[str] = ("candidate",),
    vocabulary: DataFrame | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """(keys..., kind, feature, mean, std) over the train rows of each model.

    Items: every product of the vocabulary (default: products in the train item counts),
    absent counting 0.  Context: non-NULL values only.  std is the population standard
    deviation, reported as 1 when the feature is constant.  ``items`` are the rows'
    ``item_sums``, if they are known already.
    """
    keys = list(keys)
    m = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))
    items = item_sums(train, keys) if items is None else items
    if vocabulary is not None:
        items = vocabulary.select(*keys, "feature").distinct().join(items, keys + ["feature"], "left")
    mm = F.col("m").cast("double")
    mean = F.coalesce(F.col("s1"), F.lit(0.0)) / mm
    var = F.greatest(F.coalesce(F.col("s2"), F.lit(0.0)) / mm - mean * mean, F.lit(0.0))
    constant = F.coalesce(F.col("cnt"), F.lit(0)).eqNullSafe(0) | ((F.col("cnt") == F.col("m")) & (F.col("mn") == F.col("mx")))
    item_stats = items.join(F.broadcast(m), keys).select(
        *keys,
        F.lit("item").alias("kind"),
        "feature",
        mean.alias("mean"),
        F.when(constant, F.lit(1.0)).otherwise(F.sqrt(var)).alias("std"),
    )
    aggs = []
    for c in context:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    per_key = train.groupBy(*keys).agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__mean`, `{c}__std`, `{c}__min` = `{c}__max`" for c in context)
    ctx = per_key.select(*keys, F.expr(f"stack({len(context)}, {stack}) as (feature, mean, std, const)")).select(
        *keys,
        F.lit("context").alias("kind"),
        "feature",
        F.coalesce("mean", F.lit(0.0)).alias("mean"),
        F.when(F.coalesce(F.col("const"), F.lit(True)), F.lit(1.0)).otherwise(F.col("std")).alias("std"),
    )
    return item_stats.unionByName(ctx)


# ----------------------------------------------------------------------------- design blocks


@dataclass
class ModelSpec:
    """Feature layout of one model: items first (sorted), then context features."""

    items: list[str]
    context: list[str]
    mean: np.ndarray
    std: np.ndarray

    @property
    def names(self) -> list[tuple[str, str]]:
        return [("item", f) for f in self.items] + [("context", c) for c in self.context]

    @property
    def dim(self) -> int:
        return len(self.items) + len(self.context)


def collect_specs(scaler: DataFrame, context: Sequence[str], keys: Sequence[str] = ("candidate",)) -> dict:
    """Per-model feature layout.  One entry per feature reaches the driver - the same size
    as the weights the driver holds anyway."""
    keys = list(keys)
    rows = scaler.select(*keys, "kind", "feature", "mean", "std").collect()
    by_key: dict = {}
    for r in rows:
        k = tuple(r[c] for c in keys)
        by_key.setdefault(k, {"item": {}, "context": {}})[r["kind"]][r["feature"]] = (float(r["mean"]), float(r["std"]))
    specs = {}
    for k, d in by_key.items():
        items = sorted(d["item"])
        ctx = [c for c in context]
        stats = [d["item"][f] for f in items] + [d["context"].get(c, (0.0, 1.0)) for c in ctx]
        specs[k] = ModelSpec(items, ctx, np.array([s[0] for s in stats]), np.array([s[1] for s in stats]))
    return specs


def _arrow_blocks(batches, specs: dict, keys: list[str], context: list[str]):
    """Arrow batches of rows -> one pickled sparse block per (batch, model).

    A block holds raw (unscaled) entries: present products and every context value, a NULL
    context value stored as the feature's mean so that it scales to 0.
    """
    import pickle

    import pandas as pd
    import pyarrow as pa

    index = {k: pd.Index(s.items) for k, s in specs.items()}
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
        ids = batch.column("receipt_id").to_numpy(zero_copy_only=False).astype(np.int64)
        maps = batch.column("item_counts")
        offsets = maps.offsets.to_numpy()
        start = offsets[0]
        offsets = offsets - start
        n_entries = offsets[-1]
        names = maps.keys.slice(start, n_entries).dictionary_encode()
        codes = names.indices.to_numpy(zero_copy_only=False)
        products = names.dictionary.to_pylist()
        evals = maps.items.slice(start, n_entries).to_numpy(zero_copy_only=False).astype(np.float64)
        erow = np.repeat(np.arange(n), np.diff(offsets))
        ctx = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in context]
        groups = {(): np.arange(n)}
        if keys:
            found = pd.DataFrame({c: batch.column(c).to_pandas() for c in keys}).groupby(keys).indices
            groups = {k if isinstance(k, tuple) else (k,): rows for k, rows in found.items()}
        for k, rows in groups.items():
            spec = specs.get(k)
            if spec is None:
                continue
            local = np.full(n, -1)
            local[rows] = np.arange(len(rows))
            n_items = len(spec.items)
            cols = index[k].get_indexer(products)[codes] if n_entries else codes
            ok = (local[erow] >= 0) & (cols >= 0)
            ri = [local[erow[ok]]]
            ci = [cols[ok]]
            vv = [evals[ok]]
            for c, values in enumerate(ctx):
                j = n_items + c
                v = values[rows]
                v[np.isnan(v)] = spec.mean[j]
                ri.append(np.arange(len(rows)))
                ci.append(np.full(len(rows), j))
                vv.append(v)
            block = (np.concatenate(ri), np.concatenate(ci), np.concatenate(vv), labels[rows], ids[rows])
            out = {f"k{i}": [k[i]] for i in range(len(keys))}
            out["payload"] = [pickle.dumps(block, protocol=pickle.HIGHEST_PROTOCOL)]
            yield pa.RecordBatch.from_pydict(out)


def _unpack(row, n_keys):
    import pickle

    ri, ci, v, y, ids = pickle.loads(row["payload"])
    return (tuple(row[f"k{i}"] for i in range(n_keys)), ri, ci, v, y, ids)


def design_blocks(rows: DataFrame, specs: dict, context: Sequence[str], keys: Sequence[str] = ("candidate",)):
    """RDD of sparse blocks (key, row_idx, col_idx, raw_value, y, receipt_ids).

    Blocks are built column-wise from Arrow batches (no per-row Python) and cost memory in
    proportion to the entries present, not to rows x vocabulary.
    """
    from cartlift.session import ship_package

    ship_package(rows.sparkSession)
    keys, context = list(keys), list(context)
    cols = [*keys, "receipt_id", "label", "item_counts", *[F.col(c).cast("double").alias(c) for c in context]]
    bc = rows.sparkSession.sparkContext.broadcast(specs)
    schema = ", ".join([f"k{i} string" for i in range(len(keys))] + ["payload binary"])
    packed = rows.select(*cols).mapInArrow(lambda it: _arrow_blocks(it, bc.value, keys, context), schema)
    n_keys = len(keys)
    return packed.rdd.map(lambda r: _unpack(r, n_keys))


# ----------------------------------------------------------------------------- training chunks

SHARED = ()  # the key of rows that all models train on
CHUNK_ROWS = 1 << 14
STEP_ROWS = 1 << 16
SPARSE = 64  # a feature that fewer than one row in so many has is kept as single entries


@dataclass
class Chunk:
    """Rows of one model as the solvers read them, each array in its smallest exact type.

    ``features`` numbers the features that occur in the chunk: 0 is a constant 1, whose weight is
    the bias, and j + 1 the model's feature j.  ``full`` lists those that many rows have, by their
    place in ``features``, and ``dense`` their values in every row, so that steps are mostly matrix
    products; the entries of the others are (row, col, value), sorted by row, with ``col`` a place in
    ``features`` too.  So a step's work depends on the features at hand, not on how many the model has.
    """

    key: tuple
    features: np.ndarray
    y: np.ndarray
    full: np.ndarray
    dense: list[np.ndarray]
    row: np.ndarray
    col: np.ndarray
    value: np.ndarray


def _small(values: np.ndarray) -> np.ndarray:
    """``values`` in the smallest type that holds all of them exactly."""
    for kind in (np.uint8, np.uint16, np.int32, np.float32):
        if not len(values) or (kind is np.float32 or 0 <= values.min() and values.max() <= np.iinfo(kind).max):
            small = values.astype(kind)
            if (small == values).all():
                return small
    return values


def _chunk(key: tuple, blocks: list[tuple]) -> Chunk:
    sizes = [len(b[4]) for b in blocks]
    y = np.concatenate([b[4] for b in blocks])
    row = np.concatenate([b[1] + first for b, first in zip(blocks, np.cumsum([0, *sizes]))])
    col, value = (np.concatenate([b[i] for b in blocks]) for i in (2, 3))
    order = np.lexsort((row, col))
    row, col, value = row[order], col[order], value[order]
    count = np.bincount(col)
    features = np.flatnonzero(count)
    place = np.cumsum(count > 0)  # the constant has place 0
    common = count * SPARSE >= len(y)
    dense = [np.ones(len(y), np.uint8)]
    ends = np.cumsum(count)
    for j in features[common[features]]:
        held = slice(ends[j] - count[j], ends[j])
        values = np.zeros(len(y))
        values[row[held]] = value[held]
        dense.append(_small(values))
    rest = np.flatnonzero(~common[col])
    rest = rest[np.argsort(row[rest], kind="stable")]
    full = np.append(0, place[features[common[features]]])
    return Chunk(key, np.append(0, features + 1), _small(y), full, dense, _small(row[rest]), _small(place[col[rest]]), _small(value[rest]))


def _chunks(blocks):
    """Joins the small blocks of every model to chunks of about ``CHUNK_ROWS`` rows."""
    waiting: dict = {}
    for block in blocks:
        mine = waiting.setdefault(block[0], [])
        mine.append(block)
        if sum(len(b[4]) for b in mine) >= CHUNK_ROWS:
            yield _chunk(block[0], waiting.pop(block[0]))
    for key, mine in waiting.items():
        yield _chunk(key, mine)


def _training_chunks(blocks):
    """(cached chunks, the same in as many parts as a step has tasks, number of rows).

    A step has tasks of about ``STEP_ROWS`` rows, since starting smaller ones takes longer than
    their work, and no more of them than run at once, however many rows there are.
    """
    cached = blocks.mapPartitions(_chunks).persist(StorageLevel.MEMORY_AND_DISK)
    rows = cached.map(lambda c: len(c.y)).sum()
    tasks = min(math.ceil(rows / STEP_ROWS), cached.context.defaultParallelism)
    return cached, cached.coalesce(max(tasks, 1)), rows


def _dense(c: Chunk) -> np.ndarray:
    return np.array(c.dense, np.float64)


def _scores(c: Chunk, dense: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Linear score of every row, by weights of unscaled values."""
    v = raw[c.features]
    return np.bincount(c.row, weights=c.value * v[c.col], minlength=len(c.y)) + v[c.full] @ dense


def _gradient(c: Chunk, dense: np.ndarray, r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's features and X^T r of the unscaled values."""
    sums = np.bincount(c.col, weights=c.value * r[c.row], minlength=len(c.features)).astype(float)
    sums[c.full] += dense @ r
    return c.features, sums


def _hessian(c: Chunk, dense: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """X^T diag(d) X of the unscaled values, for the pairs of features that share a row.

    A pair is one number: the lower feature times 2^32, plus the higher one.
    """
    n = len(c.features)
    row, col = c.row.astype(np.int64), c.col.astype(np.int64)
    weighted = c.value * d[row]
    places, products = [], []
    # Pairs of a row's entries, those ``gap`` places apart at a time.
    at, gap = np.arange(len(row)), 0
    while len(at):
        places.append(col[at] * n + col[at + gap])
        products.append(weighted[at] * c.value[at + gap])
        gap += 1
        at = at[: np.searchsorted(at, len(row) - gap)]
        at = at[row[at] == row[at + gap]]
    for j, values in zip(c.full, dense) if len(row) else ():
        places.append(np.minimum(j, np.arange(n)) * n + np.maximum(j, np.arange(n)))
        products.append(np.bincount(col, weights=weighted * values[row], minlength=n))
    i, j = np.triu_indices(len(c.full))
    places.append(c.full[i] * n + c.full[j])
    root = np.sqrt(d)
    square = np.zeros((len(dense), len(dense)))
    for at in range(0, len(d), 2048):  # parts that fit in a core's cache
        part = dense[:, at : at + 2048] * root[at : at + 2048]
        square += part @ part.T
    products.append(square[i, j])
    places, products = np.concatenate(places), np.concatenate(products)
    places, products = places[products != 0], products[products != 0]
    if n * n > 4 * len(places):
        places, products = _summed((places, products))
    else:
        products = np.bincount(places, weights=products, minlength=n * n)
        places = np.flatnonzero(products)
        products = products[places]
    return (c.features[places // n] << 32) + c.features[places % n], products


def _summed(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers of all parts, in order, and the sum of each one's values."""
    numbers, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return numbers, np.bincount(place, weights=np.concatenate([p[1] for p in parts]), minlength=len(numbers))


def _add(a: tuple, b: tuple) -> tuple:
    return tuple(_summed(p, q) if isinstance(p, tuple) else p + q for p, q in zip(a, b))


def _filled(sums: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    out = np.zeros(size)
    out[sums[0]] = sums[1]
    return out


# ----------------------------------------------------------------------------- gradient descent


PASS_STEPS = 32  # most gradient steps that are looked at in one pass
STEP_ERROR = 1e-14  # a gradient is the one foreseen if no weight moves by more than this otherwise
CORE = 256  # features whose common curvature is used to look ahead


def _gd_pass(c: Chunk, raw: np.ndarray, core: np.ndarray) -> tuple:
    """Gradients and losses at every row of ``raw``, and the curvature at the first one."""
    dense, v = _dense(c), raw[:, c.features]
    sums, losses = np.zeros(v.shape), np.zeros(len(v))
    d = np.empty(len(c.y))
    for at in range(0, len(c.y), 2048):  # parts that fit in a core's cache
        x, y = dense[:, at : at + 2048], c.y[at : at + 2048] > 0
        entries = slice(*np.searchsorted(c.row, (at, at + 2048)))
        row, col, value = c.row[entries].astype(np.int64) - at, c.col[entries], c.value[entries]
        z = v[:, c.full] @ x
        if len(row):
            for i in range(len(z)):
                z[i] += np.bincount(row, weights=value * v[i, col], minlength=len(y))
        h = 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))
        losses -= np.log(np.clip(np.where(y, h, 1 - h), 1e-10, 1 - 1e-10)).sum(axis=1)
        d[at : at + 2048] = h[0] * (1 - h[0])
        h -= y
        sums[:, c.full] += h @ x.T
        if len(row):
            for i in range(len(z)):
                sums[i] += np.bincount(col, weights=value * h[i, row], minlength=len(c.features))
    pairs, values = _hessian(c, dense, d)
    i, j = pairs >> 32, pairs & 0xFFFFFFFF
    kept = (i == j) | (core[i] & core[j])
    return (c.features, sums), losses, (pairs[kept], values[kept])


def _gd_sums(chunks, raw: np.ndarray, core: np.ndarray):
    """Sums over one part's chunks, for the features at hand: (features, a, b) for gradients a @ b."""
    found = [_gd_pass(c, raw, core) for c in chunks]
    if found:
        features = np.unique(np.concatenate([g[0] for g, _, _ in found]))
        sums = np.zeros((len(raw), len(features)))
        for (mine, values), _, _ in found:
            sums[:, np.searchsorted(features, mine)] += values
        rare = ~core[features]
        parts = [(features[~rare], np.eye(len(raw)), sums[:, ~rare])]
        if rare.any():
            # Thousands of rare names change alike from step to step: a few rows tell all of theirs.
            u, size, v = np.linalg.svd(sums[:, rare], full_matrices=False)
            told = size > 1e-15 * size[0]
            parts.append((features[rare], u[:, told] * size[told], v[told]))
        yield parts, sum(loss for _, loss, _ in found), _summed(*(h for _, _, h in found))


def _curvature(spec: ModelSpec, core: np.ndarray, pairs: np.ndarray, values: np.ndarray):
    """The function that estimates how the gradient changes with a change of bias and weights.

    It has all pairs of core features; the others, which few rows have, count by themselves.
    """
    i, j = pairs >> 32, pairs & 0xFFFFFFFF
    own = np.zeros(len(core))
    own[i[i == j]] = values[i == j]
    own[1:] /= spec.std**2
    at = np.flatnonzero(core)
    place = np.cumsum(core) - 1
    inner = core[i] & core[j]
    h = np.zeros((len(at), len(at)))
    h[place[i[inner]], place[j[inner]]] = values[inner]
    h[place[j[inner]], place[i[inner]]] = values[inner]
    scale = np.diag(np.append(1.0, 1 / spec.std)[at])
    scale[0, 1:] = -(spec.mean / spec.std)[at[1:] - 1]
    h = scale.T @ h @ scale

    def change(delta: np.ndarray) -> np.ndarray:
        out = own * delta
        out[at] = h @ delta[at]
        return out

    return change


def gradient_descent(blocks, spec: ModelSpec, rate: float = 0.1, steps: int = 1000, l2: float = 0.1):
    """Fixed-step full-batch gradient descent with L2 on the weights (not the bias).

    Returns (weights, bias, costs) where costs[i] is the regularised log loss after step
    i + 1, recomputed from the updated weights with probabilities clipped to
    [1e-10, 1 - 1e-10].

    Every step uses the gradient over all rows at its own weights, but a distributed pass serves many
    steps: the driver looks ahead by the curvature, the pass takes the gradients at all the
    weights foreseen, and steps count as far as those gradients are the ones foreseen.  The
    next pass starts from there, with the rest corrected.
    """
    cached, chunks, m = _training_chunks(blocks)
    theta, costs = np.zeros(spec.dim + 1), []  # the bias, then the weights
    if not m:
        return theta[1:], 0.0, costs
    penalty = np.append(0.0, np.full(spec.dim, l2))
    core = np.zeros(spec.dim + 1, bool)
    core[1 + np.argsort(-(spec.mean**2 + spec.std**2), kind="stable")[:CORE]] = True
    core[0] = True

    def gradients(path: np.ndarray) -> tuple:
        v = path[:, 1:] / spec.std
        raw = np.column_stack((path[:, 0] - v @ spec.mean, v))
        found = chunks.mapPartitions(lambda part: _gd_sums(part, raw, core)).collect()
        g = np.zeros(path.shape)
        for parts, _, _ in found:
            for features, a, b in parts:
                g[:, features] += a @ b
        g[:, 1:] = (g[:, 1:] - g[:, :1] * spec.mean) / spec.std
        return g, sum(loss for _, loss, _ in found), _curvature(spec, core, *_summed(*(h for _, _, h in found)))

    known = theta[None]  # weights whose gradients are known, from the last step that counts on
    slopes, _, change = gradients(known)
    while len(costs) < steps:
        path, foreseen = [known[0]], []
        for i in range(min(PASS_STEPS, steps - len(costs))):
            near = min(i, len(known) - 1)
            foreseen.append(slopes[near] + change(path[i] - known[near]))
            path.append(path[i] - rate * (foreseen[i] + penalty * path[i]) / m)
        path = np.array(path)
        found, losses, change = gradients(path[1:])
        wrong = rate / m * np.abs(found[:-1] - np.array(foreseen[1:]).reshape(-1, spec.dim + 1)).max(axis=1) > STEP_ERROR
        right = int(np.argmax(wrong)) + 1 if wrong.any() else len(path) - 1
        costs += [loss / m + penalty @ w**2 / (2 * m) for loss, w in zip(losses[:right], path[1:])]
        known, slopes = path[right:], found[right - 1 :]
    cached.unpersist()
    return known[0][1:], float(known[0][0]), costs


# ----------------------------------------------------------------------------- Newton (converged L2)


def _newton_pass(c: Chunk, dense: np.ndarray, y: np.ndarray, raw: np.ndarray) -> tuple:
    z = _scores(c, dense, raw)
    p = 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))
    loss = float(np.sum(np.logaddexp(0.0, z) - y * z))
    return _gradient(c, dense, p - y), _hessian(c, dense, p * (1 - p)), loss, len(y), float(y.sum())


def _has(c: Chunk, dense: np.ndarray, feature: int) -> np.ndarray:
    """1 for the rows whose value of the model's feature is positive, else 0."""
    out = np.zeros(len(c.y))
    place = np.searchsorted(c.features, feature + 1)
    if place < len(c.features) and c.features[place] == feature + 1:
        if place in c.full:
            return (dense[np.searchsorted(c.full, place)] > 0).astype(float)
        out[c.row[(c.col == place) & (c.value > 0)]] = 1
    return out


def _newton_sums(chunks, weights: dict, targets: dict):
    """Sums of every model over one part's chunks."""
    out: dict = {}
    for c in chunks:
        dense = _dense(c)
        for key in weights if c.key == SHARED else weights.keys() & {c.key}:
            y = _has(c, dense, targets[key]) if c.key == SHARED else c.y
            new = _newton_pass(c, dense, y, weights[key])
            out[key] = _add(out[key], new) if key in out else new
    return out.items()


def _solved(pairs: np.ndarray, values: np.ndarray, ridge: np.ndarray, g: np.ndarray) -> np.ndarray:
    """x with (H + diag(ridge)) x = g, for the symmetric H of the given pairs.

    Of two features that share a row, the one that meets more others is in the core.  The rest,
    such as names sold once, never meet each other, so they are eliminated one by one and
    only the core is solved as a dense system.
    """
    n = len(g)
    i, j = pairs >> 32, pairs & 0xFFFFFFFF
    diagonal = ridge.copy()
    diagonal[i[i == j]] += values[i == j]
    i, j, values = i[i != j], j[i != j], values[i != j]
    order = np.argsort(np.bincount(i, minlength=n) + np.bincount(j, minlength=n), kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    upper, lower = np.where(rank[i] > rank[j], i, j), np.where(rank[i] > rank[j], j, i)
    core = np.zeros(n, bool)
    core[upper] = True
    place = np.where(core, np.cumsum(core), np.cumsum(~core)) - 1
    inner = core[lower]
    dense = np.diag(diagonal[core])
    dense[place[upper[inner]], place[lower[inner]]] = values[inner]
    dense[place[lower[inner]], place[upper[inner]]] = values[inner]
    cross = np.zeros((core.sum(), n - core.sum()))
    cross[place[upper[~inner]], place[lower[~inner]]] = values[~inner]
    scaled = cross / diagonal[~core]
    x = np.empty(n)
    x[core] = np.linalg.solve(dense - scaled @ cross.T, g[core] - scaled @ g[~core])
    x[~core] = (g[~core] - x[core] @ cross) / diagonal[~core]
    return x


def newton_l2(blocks, specs: dict, l2: float = 1.0, tol: float = 1e-10, max_iter: int = 100, targets: dict | None = None):
    """Minimises sum log loss + l2 * ||w||^2 / 2 (bias unpenalised) for every model at once.

    Equivalent to mean log loss + ||w||^2 / (2m) with C = 1 / l2.  Returns key -> theta
    (weights then bias), or None for a model whose train rows hold one label.

    Blocks with the key ``SHARED`` hold rows of all models.  A model's label is then whether the row
    has its feature ``targets[key]``, whose std must be infinite, so that the model makes no use of it.

    The values are divided by their std but not centred, which only moves the bias and keeps
    the Hessian as sparse as the rows.  A model has converged when its step is below ``tol``, or
    so small that only rounding keeps it from shrinking.
    """
    cached, chunks, rows = _training_chunks(blocks)
    if not rows:
        return dict.fromkeys(specs)
    scales = {k: np.append(1.0, 1 / s.std) for k, s in specs.items()}
    thetas = {k: np.zeros(s.dim + 1) for k, s in specs.items()}  # the bias, then the weights
    prev = {k: None for k in specs}
    last = {k: None for k in specs}
    size = {k: math.inf for k in specs}
    done: dict = {}
    for _ in range(max_iter):
        active = {k: t * scales[k] for k, t in thetas.items() if k not in done}
        if not active:
            break
        sums = chunks.mapPartitions(lambda part, active=active: _newton_sums(part, active, targets or {}))
        stats = dict(sums.reduceByKey(_add, len(active)).collect())  # the driver gets one sum a model
        for k in active:
            if k not in stats:
                done[k] = None
                continue
            g, (pairs, h), loss, m, pos = stats[k]
            if pos == 0 or pos == m:
                done[k] = None
                continue
            theta, scale = thetas[k], scales[k]
            obj = loss + l2 * float(theta[1:] @ theta[1:]) / 2
            if prev[k] is not None and obj > prev[k] + 1e-12 * abs(prev[k]) and last[k] is not None:
                thetas[k] = (theta + last[k]) / 2  # step rejected: halve it
                continue
            prev[k], last[k] = obj, theta.copy()
            ridge = np.append(0.0, np.full(len(theta) - 1, l2))
            h = h * scale[pairs >> 32] * scale[pairs & 0xFFFFFFFF]
            step = _solved(pairs, h, ridge, _filled(g, len(theta)) * scale + ridge * theta)
            thetas[k] = theta - step
            before, size[k] = size[k], np.max(np.abs(step))
            if size[k] < tol or before / 2 < size[k] < 1e-7:
                w = thetas[k][1:]
                done[k] = np.append(w, thetas[k][0] + (w / specs[k].std) @ specs[k].mean)
    cached.unpersist()
    if len(done) < len(thetas):
        raise RuntimeError(f"no convergence after {max_iter} steps: {sorted(thetas.keys() - done.keys())}")
    return done


# ----------------------------------------------------------------------------- weights and scoring


def weights_frame(spark, specs: dict, thetas: dict, keys: Sequence[str] = ("candidate",)) -> DataFrame:
    """(keys..., kind, feature, mean, std, weight) plus one 'bias' row per model."""
    keys = list(keys)
    rows = []
    for k, spec in specs.items():
        theta = thetas.get(k)
        for j, (kind, feat) in enumerate(spec.names):
            if theta is not None:
                rows.append((*k, kind, feat, float(spec.mean[j]), float(spec.std[j]), float(theta[j])))
        rows.append((*k, "bias", "bias", None, None, None if theta is None else float(theta[-1])))
    schema = ", ".join(f"{c} string" for c in keys) + ", kind string, feature string, mean double, std double, weight double"
    return spark.createDataFrame(rows, schema)


def linear_scores(rows: DataFrame, weights: DataFrame, context: Sequence[str], keys: Sequence[str] = ("candidate",)) -> DataFrame:
    """(keys..., receipt_id, probability): sigmoid of the clipped linear score.

    The scaler is folded into the weights, so rows are never densified: present products
    join their weight, and each model's constant and context weights (one row per model)
    are broadcast.  A model without weights (one training label) gives no rows.
    """
    keys = list(keys)
    v = weights.where(F.col("kind") != "bias").withColumn("v", F.col("weight") / F.col("std"))
    items = v.where(F.col("kind") == "item")
    item_const = items.groupBy(*keys).agg(F.sum(-F.col("v") * F.col("mean")).alias("ic"))
    ctx = v.where(F.col("kind") == "context").groupBy(*keys).pivot("feature", list(context)).agg(
        F.first("v").alias("v"), F.first("mean").alias("m")
    )
    bias = weights.where(F.col("kind") == "bias").select(*keys, F.col("weight").alias("b"))
    per_model = F.broadcast(bias.join(item_const, keys, "left").join(ctx, keys, "left").where(F.col("b").isNotNull()))
    ctx_sum = F.lit(0.0)
    for c in context:
        term = F.col(f"`{c}_v`") * (F.col(c).cast("double") - F.col(f"`{c}_m`"))
        ctx_sum = ctx_sum + F.coalesce(term, F.lit(0.0))
    base = rows.select(*keys, "receipt_id", *context).join(per_model, keys).select(
        *keys, "receipt_id", (F.col("b") + F.coalesce("ic", F.lit(0.0)) + ctx_sum).alias("s")
    )
    item_part = (
        rows.select(*keys, "receipt_id", F.explode("item_counts").alias("feature", "n"))
        .join(items.select(*keys, "feature", "v"), keys + ["feature"])
        .select(*keys, "receipt_id", (F.col("v") * F.col("n")).alias("s"))
    )
    z = base.withColumn("_b", F.lit(True)).unionByName(item_part.withColumn("_b", F.lit(False))).groupBy(*keys, "receipt_id").agg(
        F.sum("s").alias("z"), F.max("_b").alias("_b")
    )
    zc = F.least(F.greatest(F.col("z"), F.lit(-500.0)), F.lit(500.0))
    return z.where(F.col("_b")).select(*keys, "receipt_id", (1.0 / (1.0 + F.exp(-zc))).alias("probability"))
