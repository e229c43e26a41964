"""Passages of benchmark items in documents, also where they were slightly changed.

An item may differ from a passage by a budget of k edits.  Cut into k + 1 pieces, one of them
must then occur unchanged: an automaton finds the pieces, and Myers' bit-parallel algorithm
computes the edit distance around each hit.  Items too short for an edit are found where they
occur unchanged as whole words.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlift.llm.tables import map_texts, saved, text_verdict
from cartlift.session import ship_package

EDIT_SHARE = 0.05  # edits allowed for each character of an item
ITEMS_PER_PASS = 20_000  # items whose pieces one automaton holds (tens of MB); more take more passes
_WORDS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
# Thai to Burmese, Khmer, kana and Chinese characters: written without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


@cache
def _sign(char: str) -> bool:
    """Whether a character beyond ASCII is punctuation, a symbol or a space."""
    return char > "\x7f" and unicodedata.category(char)[0] in "PSZ"


def normalised(text: bytes | None) -> str:
    """Lower-cased words joined by single spaces, one character per UTF-8 byte."""
    line = (text or b"").decode("utf-8", "replace").lower()
    if not line.isascii():
        for sign in filter(_sign, set(line)):
            line = line.replace(sign, " ")
    return b" ".join(line.encode().translate(_WORDS).split()).decode("latin-1")


def parted(line: str, at: int) -> bool:
    """Whether a word of the normalised ``line`` can begin or end at ``at``."""
    if at in (0, len(line)) or " " in line[at - 1 : at + 1]:
        return True
    before = line[max(0, at - 4) : at].encode("latin-1").decode("utf-8", "ignore")[-1:]
    after = line[at : at + 4].encode("latin-1").decode("utf-8", "ignore")[:1]
    return bool(_UNSPACED.search(before + after)) and not unicodedata.category(after).startswith("M")


def closest(pattern: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any part of ``text``, and that part's end.

    ``masks`` has, for each character, the bits of its places in the pattern.
    """
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance, best, end = full, 0, len(pattern), len(pattern), 0
    for i, char in enumerate(text, 1):
        match = masks.get(char, 0)
        cross = match | down
        across = (((match & up) + up) ^ up) | match
        plus, minus = down | (full & ~(across | up)), up & across
        if plus & top:
            distance += 1
        elif minus & top:
            distance -= 1
        if distance < best:
            best, end = distance, i
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(cross | plus)), plus & cross
    return best, end


class Matcher:
    """Finds items (id, UTF-8 text) in texts."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float = EDIT_SHARE):
        self.items: list[tuple[int, str, int, dict[str, int]]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for key, text in items:
            line = normalised(text)
            characters = line.encode("latin-1").decode("utf-8")
            if not any(map(str.isalnum, characters)):
                continue
            # Edits count bytes, as the lines do; whether an item has room for any is up to its characters.
            budget = int(len(line) * edit_share) if int(len(characters) * edit_share) else 0
            masks: dict[str, int] = {}
            for i, char in enumerate(line):
                masks[char] = masks.get(char, 0) | 1 << i
            cuts = [len(line) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(line[a:b], []).append((len(self.items), a))
            self.items.append((key, line, budget, masks))
        self.finder = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.finder.add_word(piece, (len(piece), places))
        if pieces:
            self.finder.make_automaton()

    def __call__(self, text: bytes | None) -> list[tuple[int, int]]:
        """Ids of the items that occur in ``text`` within their budget, with the distance."""
        line = normalised(text)
        if not self.items or not line:
            return []
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.finder.iter(line):
            for number, offset in places:
                key, item, budget, masks = self.items[number]
                start = end + 1 - length - offset  # where the item would begin without edits before the piece
                if found.get(number) == 0 or (number, start) in tried:
                    continue
                if not budget:
                    if parted(line, start) and parted(line, end + 1):
                        found[number] = 0
                    continue
                tried.add((number, start))
                if line.startswith(item, max(start, 0)):
                    found[number] = 0
                    continue
                window = line[max(0, start - budget) : start + len(item) + budget]
                distance = closest(item, masks, window)[0]
                if distance <= min(budget, found.get(number, budget)):
                    found[number] = distance
        return sorted((self.items[number][0], distance) for number, distance in found.items())


def _passes(items: DataFrame, key: str, text: str) -> Iterator[Broadcast]:
    """Benchmark items in lots of about ``ITEMS_PER_PASS``; equal texts are searched once, by their least id.

    The driver reads a lot when its turn comes and keeps none.
    """
    rows = items.where(F.col(text).isNotNull()).groupBy(text).agg(F.min(key).alias("key"))
    rows = saved(rows.select("key", F.col(text).cast("binary").alias("text")), "benchmark-items")
    lots = max(1, math.ceil(rows.count() / ITEMS_PER_PASS))
    for lot in range(lots):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(lots)) == lot)
        yield items.sparkSession.sparkContext.broadcast([(r["key"], bytes(r["text"])) for r in own.collect()])


def _search(lot: Broadcast) -> Callable:
    def make() -> Callable[[list], list[list]]:
        match = Matcher(lot.value)
        return lambda texts: [[match(t) for t in texts]]

    return make


def _clean(lot: Broadcast) -> Callable:
    def make() -> Callable[[list], list[bool]]:
        match = Matcher(lot.value)
        return lambda texts: [not match(t) for t in texts]

    return make


def benchmark_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and item found in it: ``key``, ``item``, ``distance`` in edits.

    Every item with a letter or digit is searched.  Null and empty texts match nothing; of items
    with the same text the least id is reported.
    """
    found = None
    for lot in _passes(items, item, text):
        some = map_texts(docs, _search(lot), "_found array<struct<item:long,distance:long>>", [key], text)
        some = some.where(F.size("_found") > 0).select(key, F.inline("_found").alias(item, "distance"))
        found = some if found is None else found.unionByName(some)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Documents in which no item occurs."""
    ship_package(docs.sparkSession)
    for lot in _passes(items, item, text):
        docs = docs.where(text_verdict(_clean(lot), text))
    return docs


def document_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
