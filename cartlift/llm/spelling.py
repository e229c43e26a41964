"""Groups spelling variants: words that one edit apart, with the form that most texts use.

1. Words are counted over all texts.
2. Every letter is hashed to one of a few symbols.  Words that are one edit apart have reduced
   forms that are equal or one edit apart, and the reduced forms have few such neighbours, as
   there are few symbols to put in.
3. The reduced neighbourhoods are joined with the reduced vocabulary.  Being near is mutual, so
   a neighbourhood holds only what is shorter, or has a higher symbol in one place: of every two
   near words, one finds the other.
4. The pairs found are compared in full, so the result has every pair and no other.

Neighbourhoods are hashes that follow from those of a word's beginnings and ends, so even a
very long word costs no more than a few numbers per letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlift.llm.shingles import mix
from cartlift.llm.tables import saved
from cartlift.session import ship_package

# U+00C0 to U+00FF are two bytes in UTF-8, the first of which no other character has.
OTHER = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else 0x20 for b in range(256))
HELD_WORDS = 1 << 19  # distinct words that a task counts before it passes them on
SYMBOLS = 8
BASE = np.uint64(0x9E3779B97F4A7C15)  # of the polynomial hash, modulo 2^64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BATCH_KEYS = 1 << 20  # neighbours made at a time


def latin_words(text: bytes) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF of a UTF-8 text, with A-Z in lower case."""
    return OTHER.sub(b" ", text.lower()).translate(LETTERS).split()


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` (occurrences) of all words of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(latin_words(value.as_py()))
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    found = texts.where(F.col(text).isNotNull()).select(F.col(text).cast("binary")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def reduced(words: list[str]) -> np.ndarray:
    """Symbols from 1 of words of one length, a row for each."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return (mix(points, 11) % np.uint64(SYMBOLS) + np.uint64(1)).reshape(len(words), -1)


def neighbourhoods(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the rows of ``symbols`` themselves, and of the strings one edit away that are
    shorter or have a higher symbol in one place; and which of these there are."""
    n, length = symbols.shape
    power = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(length - 1, BASE))))[::-1]
    placed = symbols * power
    before = np.cumsum(placed, axis=1)
    whole = before[:, -1:]
    # With one letter fewer after them, those before it move down a place: the odd base has an
    # inverse modulo 2^64.
    shorter = (before - placed) * INVERSE + whole - before
    steps = np.arange(1, SYMBOLS, dtype=np.uint64)
    higher = whole[:, :, None] + power[:, None] * steps
    real = symbols[:, :, None] + steps <= SYMBOLS
    near = np.concatenate((whole, shorter, higher.reshape(n, -1)), axis=1)
    return whole[:, 0], near, np.concatenate((np.ones((n, length + 1), bool), real.reshape(n, -1)), axis=1)


def _keys(words: DataFrame, around: bool) -> DataFrame:
    """``id`` and ``reduced`` hash of each word, or of it and its neighbours (``around``); ``same``
    tells the word's own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), object)
            lengths = np.array([len(t) for t in texts])
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                step = max(1, BATCH_KEYS // (int(length) * SYMBOLS))
                for i in range(0, len(own), step):
                    some = own[i : i + step]
                    key, near, real = neighbourhoods(reduced(texts[some].tolist()))
                    owner, same = ids[some], np.ones(len(some), bool)
                    if around:
                        # Taking either of two equal neighbours away leaves the same string.
                        real[:, 2 : length + 1] &= near[:, 2 : length + 1] != near[:, 1:length]
                        same = (near == key[:, None])[real]
                        key, owner = near[real], np.repeat(owner, real.sum(axis=1))
                    yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(key.view(np.int64)), pa.array(same)], names=["id", "reduced", "same"])

    return words.select("id", "word").mapInArrow(run, "id long, reduced long, same boolean")


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``near_word`` and ``near_n`` for all pairs of ``words`` (``id``, ``word``, ``n``)
    that one inserted, deleted or replaced code point turns into each other."""
    ship_package(words.sparkSession)
    other = _keys(words, around=False).select(F.col("id").alias("other"), "reduced")
    # Words with equal reduced forms find each other; one of the two is enough.
    pairs = _keys(words, around=True).join(other, "reduced").where("id < other or not same").select("id", "other")
    named = lambda n: words.select(F.col("id").alias(n), F.struct("id", "word", "n").alias(f"{n}_word"))
    whole = pairs.join(named("id"), "id").join(named("other"), "other").select(F.col("id_word").alias("a"), F.col("other_word").alias("b"))
    near = whole.where(F.levenshtein("a.word", "b.word", 1) == 1)
    both = near.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
    return both.select(F.col("x.a.id").alias("id"), F.col("x.b.word").alias("near_word"), F.col("x.b.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, from ``word`` and ``form``.

    Every round doubles the steps taken.  As a form is far more frequent than its word, chains
    end, after few steps.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(
    texts: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3, times: int = 2
) -> DataFrame:
    """Every word of at least ``least_length`` code points and ``least_count`` occurrences, with
    the spelling it is a variant of.

    ``form`` is the most frequent word one edit away (of equally frequent ones the first in
    code-point order), if it occurs at least ``times`` times as often; ``root`` is where the
    forms of forms end, the word itself if it has none.  ``n``, ``form_n`` and ``n_near`` count
    occurrences of both and the words one edit away.  Null texts have no words; repeated rows
    count as often as they occur; other columns are not read.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or chains of forms may not end")
    counted = word_counts(texts, text).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count))
    words = saved(counted.withColumn("id", F.monotonically_increasing_id()), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word"))).alias("best")
    near = near_words(words).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best)
    often = F.col("best")["less"] <= -times * F.col("n")
    judged = saved(
        words.join(near, "id", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, F.col("best")["word"]).alias("form"),
            F.when(often, -F.col("best")["less"]).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
