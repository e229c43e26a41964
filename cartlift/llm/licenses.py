"""Licence notices and identifiers in texts.

One Aho-Corasick automaton finds notice phrases and licence tags in a text's words.  What
follows a tag is a licence expression such as ``(MIT OR GPL-2.0-only) AND BSD-3-Clause``; a
shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cartlift.llm.tables import map_texts

# Phrases that always count, with their labels.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Further notice phrases, with the licence each stands for.
MORE_NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "all rights reserved": "proprietary",
    "permission is hereby granted free of charge": "mit",
}

# Licence families, and how freely a text under them may be reused (1: with attribution at
# most, 0: not at all).
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "apache": 1.0, "cc-by": 1.0,
    "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.4, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
EXCEPTION = 0.2  # what an exception (WITH) adds

_TAG = "spdx license identifier"
_TAG_LINE = re.compile(rb"spdx-license-identifier\s*:\s*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
_BINDS = {"OR": 1, "AND": 2, "WITH": 3}
# Everything but digits, letters and non-ASCII bytes separates words; A-Z are lower-cased.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def family(identifier: str) -> str | None:
    """Longest known family that begins a licence identifier (``GPL-2.0-only``: ``gpl``)."""
    low = identifier.lower()
    return max((f for f in FREEDOM if low == f or low.startswith((f + "-", f + "."))), key=len, default=None)


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Freedom of a licence expression, and its families.

    OR lets the user choose (the freer side counts), AND binds to both (the stricter one
    does), WITH adds an exception to a licence.  An unknown licence grants nothing.  Returns
    None where the text is not an expression.
    """
    output: list[tuple[float, set[str]]] = []
    pending: list[str] = []

    def reduce() -> None:
        operator, b, a = pending.pop(), output.pop(), output.pop()
        if operator == "WITH":
            output.append((min(1.0, a[0] + EXCEPTION), a[1]))
        else:
            output.append((max(a[0], b[0]) if operator == "OR" else min(a[0], b[0]), a[1] | b[1]))

    operand = True  # whether a licence may stand next
    for token in _TOKEN.findall(expression):
        binds = _BINDS.get(token.upper())
        if token == "(":
            if not operand:
                break
            pending.append(token)
        elif operand != (binds is None and token != ")"):
            break
        elif token == ")":
            while pending and pending[-1] != "(":
                reduce()
            if not pending:
                break
            pending.pop()
        elif binds:
            while pending and _BINDS.get(pending[-1], 0) >= binds:
                reduce()
            pending.append(token.upper())
            operand = True
        else:
            known = family(token)
            output.append((FREEDOM.get(known, 0.0), {known} if known else set()))
            operand = False
    if operand or "(" in pending:
        return None
    while pending:
        reduce()
    return output[0]


def scanner(base: dict[str, str] = NOTICES, more: dict[str, str] = MORE_NOTICES) -> Callable[[list], list[list]]:
    """Function that scans UTF-8 texts; see ``scan_licenses`` for what it finds."""
    finder = ahocorasick.Automaton()
    for phrase in {*base, *more, _TAG}:
        finder.add_word(f" {phrase} ", phrase)
    finder.make_automaton()

    def scan(text: bytes | None) -> tuple:
        words = (text or b"").translate(_WORDS).split()
        line = " " + b" ".join(words).decode("latin-1") + " "
        places, base_labels, labels, grades, tagged = [], set(), set(), [], False
        longest: dict[int, str] = {}  # of the further phrases that begin at one place
        for end, phrase in finder.iter(line):
            start = end - len(phrase) - 1
            if phrase == _TAG:
                tagged = True
            elif phrase in base:
                places.append(start)
                base_labels.add(base[phrase])
            else:
                longest[start] = max(longest.get(start, ""), phrase, key=len)
        for label in [*base_labels, *(more[phrase] for phrase in longest.values())]:
            labels.add(label)
            grades.append(FREEDOM.get(label, 0.0))
        expressions = []
        if tagged:
            for found in _TAG_LINE.findall(text):
                expression = found.decode("utf-8", "replace").strip()
                if value := evaluate(expression):
                    expressions.append(expression)
                    grades.append(value[0])
                    labels |= value[1]
        before = np.cumsum([0, *(len(w) + 1 for w in words)]) if places else ()  # characters before each word
        at = np.searchsorted(before, places).tolist()
        return (
            len(words),
            len(at),
            min(at, default=None),
            max(at, default=None),
            ",".join(sorted(base_labels)),
            ",".join(sorted(labels)),
            min(grades, default=0.0),
            expressions,
        )

    return lambda texts: [list(column) for column in zip(*map(scan, texts))] or [[] for _ in range(8)]


def scan_licenses(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Adds what whole texts say about their licence.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: places of the phrases in
    ``NOTICES`` (null without one); ``base_labels`` and ``labels``: comma-joined, from those
    phrases and from all findings; ``score``: freedom of the strictest finding, 0 without
    any; ``expressions``: licence expressions after tags, where valid.  A null text is empty.
    """
    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, expressions array<string>"
    )
    return map_texts(docs, scanner, fields, keep, text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence findings of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["doc_id"])
