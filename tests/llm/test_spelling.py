"""Spelling variants against a version that compares all words, on texts made up here."""

import random
import re
from collections import Counter

from cartlift.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def brute_force(texts):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_variants_equal_brute_force(spark):
    draw = random.Random(8)
    letters = "abcdeÉé÷"
    words = ["".join(draw.choices(letters, k=draw.randrange(4, 8))) for _ in range(60)]
    words += [w[:i] + draw.choice(letters) + w[i + j :] for w in words for i in range(len(w)) for j in (0, 1)]
    words += ["colour", "color", "colr", "Color", "e" * 3000, "e" * 3001, "e" * 2999 + "a"]
    texts = [" ".join([w] * (3 ** draw.randrange(5)) + [w.upper()]) for w in words]
    texts += [None, "", "12 !", texts[0], texts[0], "colour\ncolour1color " * 40]
    got = spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, id long")).collect()
    assert {tuple(r) for r in got} == brute_force(texts) and len(got) > 100


def test_no_texts_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
