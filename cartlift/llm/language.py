"""Language identification from character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three letters.  A sparse multinomial
logistic regression is fitted on a bounded sample of labelled documents, and a temperature
fitted on held-out ones calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlift.llm.ftrl import FtrlClassifier, fit_temperature, scores, softmax
from cartlift.llm.tables import map_texts, text_verdict

BUCKETS = 1 << 16
FIT_ROWS = 3000  # labelled documents the classifier is fitted on, shared equally by the languages
UNKNOWN = "und"
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For every character of the basic plane: its lower-case letter, or a space."""
    table = np.full(1 << 16, _SPACE, np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """Hash buckets of all letter n-grams (n = 1, 2, 3) of a UTF-8 text, with repeats.

    Letters are lower-cased; runs of anything else count as one space.  A text without
    letters, or none, has no n-grams.
    """
    codes = np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    rare = codes >= 1 << 16
    c = _letters()[np.where(rare, _SPACE, codes)]
    if rare.any():
        known = {x: x if chr(x).isalpha() else _SPACE for x in np.unique(codes[rare]).tolist()}
        c[rare] = [known[x] for x in codes[rare].tolist()]
    gap = c == _SPACE
    if gap.all():
        return np.empty(0, np.int64)
    c = c[~(gap & np.append(True, gap[:-1]))]
    c = np.concatenate(([np.uint32(_SPACE)], c, [np.uint32(_SPACE)])).astype(np.uint32)
    one = c[c != _SPACE] * np.uint32(0x9E3779B1)
    two = (c[:-1] * np.uint32(0x85EBCA6B)) ^ (c[1:] * np.uint32(0xC2B2AE35))
    three = (two[:-1] * np.uint32(0x27D4EB2F)) ^ (c[2:] * np.uint32(0x165667B1))
    h = np.concatenate((one, two * np.uint32(0x9E3779B1), three))
    return ((h ^ (h >> np.uint32(15))) & np.uint32(BUCKETS - 1)).astype(np.int64)


def _counts() -> Callable:
    """Per text: distinct buckets and their counts."""

    def compute(texts: list) -> list[list]:
        found = [np.unique(ngram_buckets(t), return_counts=True) for t in texts]
        return [[f[0].astype(np.int32) for f in found], [f[1].astype(np.int32) for f in found]]

    return compute


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Number of documents that hold each bucket, over all of ``docs``."""

    def total(batches):
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                flags = np.zeros(BUCKETS, bool)
                flags[ngram_buckets(t)] = True
                seen += flags
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["bucket", "n"])

    rows = docs.select(F.col(text).cast("binary")).mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


class LanguageModel:
    """Languages, one weight row per bucket (term weighting and temperature folded in)."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray):
        self.languages, self.weights, self.bias = languages, weights, bias

    def predict(self, texts: list) -> list[list]:
        """Most probable language and its probability; ``und`` and 0 for a text without letters."""
        names, sure = [], []
        for t in texts:
            at = ngram_buckets(t)
            if not len(at) or not self.languages:
                names.append(UNKNOWN)
                sure.append(0.0)
                continue
            p = softmax(self.weights.take(at, axis=0).sum(axis=0, dtype=np.float64) / len(at) + self.bias)
            best = int(p.argmax())
            names.append(self.languages[best])
            sure.append(float(p[best]))
        return [names, sure]


def fit_language_model(labelled: DataFrame, fit_rows: int = FIT_ROWS, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from ``text`` and ``lang`` of ``labelled``; rows without a language are ignored.

    Document frequencies cover every row.  The classifier sees at most about ``fit_rows``
    rows, the same number of each language, chosen by a hash of ``key``.
    """
    rows = labelled.where(F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col(lang) == name, min(1.0, fit_rows / len(languages) / sizes[name])).otherwise(share)
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) < share * (1 << 30)
    sample = map_texts(rows.where(chosen), _counts, "_buckets array<int>, _counts array<int>", [key, lang], text).toPandas()
    sample = sample[sample["_buckets"].map(len) > 0].sort_values(key, kind="stable").sample(frac=1, random_state=0)
    idf = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(rows, text))) + 1
    # Term frequencies are shares of a text's n-grams; the factor brings them near 1.
    x = [
        (np.asarray(b, np.int64), 20 * idf[b] * np.asarray(c) / sum(c))
        for b, c in zip(sample["_buckets"], sample["_counts"])
    ]
    y = np.array([languages.index(v) for v in sample[lang]], np.int64)
    held = np.arange(len(x)) % 5 == 4
    train = [r for r, h in zip(x, held) if not h]
    w = FtrlClassifier(BUCKETS, len(languages)).fit(train, y[~held]).weights()
    t = fit_temperature(scores(w, [r for r, h in zip(x, held) if h]), y[held])
    return LanguageModel(languages, (20 * idf[:, None] * w[:-1] / t).astype(np.float32), w[-1] / t)


def _held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to the ``keep`` columns of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # one weight row per bucket, whatever the table's size
    return map_texts(docs, lambda: sent.value.predict, "lang_pred string, score double", keep, text)


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents whose language is recognised with probability ``least`` or more, with all
    their columns, whatever the names.

    The languages are learnt from the labelled documents.  Where none is labelled, there is
    nothing to recognise them by, and only documents without letters go.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def recognised(texts: list) -> list[bool]:
        return [name != UNKNOWN and sure >= least for name, sure in zip(*sent.value.predict(texts))]

    return docs.where(text_verdict(lambda: recognised))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of every document; a quarter of them is held out of learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", _held_out())
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify(docs, model, ["doc_id", "held_out"])
