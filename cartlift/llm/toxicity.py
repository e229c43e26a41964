"""Toxicity categories predicted by a chain of sparse linear classifiers.

The categories are predicted one after the other, and each model sees the probabilities of
the earlier ones beside the text's words.  While training, those probabilities come from
models that did not see the row (out-of-fold), as they will for new texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlift.llm.ftrl import FtrlClassifier, scores, softmax
from cartlift.llm.tables import map_texts

BUCKETS = 1 << 18
FIT_ROWS = 8000  # labelled documents the chain is fitted on
FOLDS = 3
PREFIX = 5  # letters of a word's stem feature

# Words that tell the kinds of toxic text apart among documents labelled toxic.
CATEGORIES = {
    "insult": ["idiot", "moron", "stupid", "clown", "loser"],
    "contempt": ["scum", "trash", "worthless", "disgusting", "pathetic"],
}
_NOT_WORD = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


class WordFeatures:
    """Distinct hashed words and word beginnings of texts; remembers the words it has met."""

    def __init__(self, remember: int = 500_000):
        self.known: dict[bytes, tuple[int, int]] = {}
        self.remember = remember

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = set((text or b"").decode("utf-8", "replace").lower().encode().translate(_NOT_WORD).split())
        if len(self.known) > self.remember:
            self.known.clear()
        found: set[int] = set()
        for w in words:
            pair = self.known.get(w)
            if pair is None:
                stem = w.decode("utf-8", "replace")[:PREFIX].encode()
                pair = self.known[w] = (zlib.crc32(w) % BUCKETS, zlib.crc32(b"^" + stem) % BUCKETS)
            found.update(pair)
        return np.fromiter(sorted(found), np.int64, len(found))


def _features() -> Callable:
    features = WordFeatures()
    return lambda texts: [[features(t).astype(np.int32).tobytes() for t in texts]]


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int32)


class ToxicityChain:
    """One weight column per category over the hashed words, the earlier categories'
    probabilities and a bias, and the probability from which the last one counts."""

    def __init__(self, names: list[str], weights: list[np.ndarray], threshold: float):
        self.names, self.weights, self.threshold = names, weights, threshold

    def probabilities(self, words: np.ndarray) -> list[float]:
        if not len(words):
            return [0.0] * len(self.names)
        out: list[float] = []
        for w in self.weights:
            x = w[words].sum() + w[BUCKETS : BUCKETS + len(out)] @ np.array(out) + w[-1]
            out.append(float(1 / (1 + np.exp(-np.clip(x, -50, 50)))))
        return out


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """Middle of the gap between scores where the F1 of the positives is highest."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    at = int(f1.argmax())
    return float((p[order[at]] + p[order[min(at + 1, len(y) - 1)]]) / 2)


def sample_rows(rows: DataFrame, about: int, key: str) -> DataFrame:
    """About ``about`` rows, or all if there are fewer, chosen by a hash of ``key``."""
    share = min(1.0, about / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(29)), F.lit(1 << 30)) < share * (1 << 30))


def fit_chain(labelled: DataFrame, categories: list[str], fit_rows: int = FIT_ROWS, key: str = "doc_id", text: str = "text") -> ToxicityChain:
    """Fits the chain to the 0/1 columns ``categories``, in that order.

    At most about ``fit_rows`` rows are used, chosen by a hash of ``key``; rows with a null
    in a category are ignored.  A category without positives gets probability near 0.
    """
    rows = sample_rows(labelled.dropna(subset=categories), fit_rows, key)
    names = [f"_y{i}" for i in range(len(categories))]
    sample = map_texts(
        rows.withColumns({n: F.col(c).cast("int") for n, c in zip(names, categories)}),
        _features,
        "_words binary",
        [key, *names],
        text,
    )
    data = sample.toPandas().sort_values(key, kind="stable").sample(frac=1, random_state=0)
    size = BUCKETS + len(categories)
    fold = np.arange(len(data)) % FOLDS
    x = [(w, np.ones(len(w), np.float32)) for w in map(_numbers, data["_words"])]
    weights, earlier = [], np.zeros((len(data), 0))
    for name in names:
        y = data[name].to_numpy(np.int64)
        extra = np.arange(BUCKETS, BUCKETS + earlier.shape[1])
        full = [(np.append(c, extra), np.append(v, e)) for (c, v), e in zip(x, earlier)]

        def fit(use: np.ndarray, full: list = full, y: np.ndarray = y) -> np.ndarray:
            model = FtrlClassifier(size, 2, rate=0.3, l1=1.0)
            return model.fit([full[i] for i in np.flatnonzero(use)], y[use]).weights()

        unseen = np.zeros(len(data))
        for k in range(FOLDS):
            if (fold == k).any():
                unseen[fold == k] = softmax(scores(fit(fold != k), [full[i] for i in np.flatnonzero(fold == k)]))[:, 1]
        earlier = np.column_stack((earlier, unseen))
        w = fit(np.ones(len(data), bool))
        weights.append(w[:, 1] - w[:, 0])
    threshold = _best_threshold(earlier[:, -1], y) if len(data) and y.any() else 1.0
    return ToxicityChain(categories, weights, threshold)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, keep: list[str], text: str = "text") -> DataFrame:
    """Adds ``p_<category>`` for every category and ``is_toxic``, the verdict on the last.

    A text without words, or null, has probability 0 in every category.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def make() -> Callable:
        features, model = WordFeatures(), sent.value

        def compute(texts: list) -> list[list]:
            rows = [model.probabilities(features(t)) for t in texts]
            return [*[[r[i] for r in rows] for i in range(len(model.names))], [r[-1] >= model.threshold for r in rows]]

        return compute

    fields = ", ".join(f"`p_{c}` double" for c in chain.names)
    return map_texts(docs, make, f"{fields}, is_toxic boolean", keep, text)


def seeded_category(toxic: str, words: list[str], text: str = "text") -> Column:
    """1 where a document labelled toxic holds one of ``words``, else 0; null without a label."""
    return F.when(F.col(toxic).isNull(), None).otherwise(
        ((F.col(toxic) == 1) & F.coalesce(F.col(text), F.lit("")).rlike(r"(?i)\b(" + "|".join(words) + r")\b")).cast("int")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity categories and verdict of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").dropna()
    # No more labels than the chain is fitted on: they go to the texts, not the texts to them.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample_rows(labels, FIT_ROWS, "doc_id")), "doc_id")
    labelled = labelled.withColumns({c: seeded_category("toxic", words) for c, words in CATEGORIES.items()})
    chain = fit_chain(labelled, [*CATEGORIES, "toxic"])
    return score_toxicity(docs, chain, ["doc_id"])
