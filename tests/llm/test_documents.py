"""Operators on whole documents, against brute-force versions on small rows made up here."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from cartlift.llm import contamination
from cartlift.llm.contamination import benchmark_matches, drop_contaminated
from cartlift.llm.language import fit_language_model, identify, keep_identified
from cartlift.llm.licenses import evaluate, scan_licenses
from cartlift.llm.near_duplicates import drop_near_duplicates, link_documents
from cartlift.llm.toxicity import fit_chain, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_components(texts):
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [shingles(t) for t in texts]
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def near_copies():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=60)
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "One two\nthree", "a b c d e", "a b c d e f"]
    for size in (5, 6, 7, 8, 9, 12, 20, 60, 300):
        base = draw.choices(words, k=size)
        for edits in (0, 0, 1, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
            texts.append(" ".join(copy + draw.choices(words, k=edits)))
    # Unlike documents that share a long passage, some with little else.
    texts += [" ".join(passage + draw.choices(words, k=draw.randrange(1, 80))) for _ in range(60)]
    return texts


def test_near_duplicate_groups_equal_brute_force(spark):
    texts = near_copies()
    got = {r[0]: (r[1], r[2]) for r in link_documents(table(spark, texts)).collect()}
    assert got == brute_components(texts)


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d e f g", None, "A b c d e f g", "other words", ""]
    kept = drop_near_duplicates(table(spark, texts))
    assert kept.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4]


def test_repeated_and_missing_ids_do_not_keep_copies(spark):
    texts = ["a b c d e f g", "h i j k l m n o", "other words"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2]), (2, texts[0]), (None, texts[2]), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, texts[0]), (None, texts[1]), (2, texts[2]), (3, None), (3, None)], key=str)


def test_links_hold_where_one_id_has_several_texts(spark):
    texts = near_copies()
    rows = [(i // 3, t) for i, t in enumerate(texts)]
    want = {}
    for i, (_, root) in brute_components(texts).items():
        want.setdefault(root, []).append(i // 3)
    got = link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == sorted((i, min(own)) for own in want.values() for i in own)


def test_near_duplicates_of_no_documents(spark):
    assert link_documents(table(spark, [])).count() == 0


ITEM = "What is the tallest mountain of the northern continent, and who first climbed it in winter?"


def test_benchmark_items_are_found_with_edits(spark):
    edited = ITEM.replace("tallest", "tollest").upper()
    texts = [f"before {ITEM} after", f"x\n{edited}\ty", "what is the tallest mountain", None, "", ITEM[:40] + " " * 9 + ITEM[40:]]
    items = spark.createDataFrame([(7, ITEM), (8, "too short"), (9, None), (10, ITEM)], "item_id long, text string")
    docs = table(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in benchmark_matches(docs, items).collect()}
    assert set(found) >= {(0, 7), (1, 7)} and not {2, 3, 4} & {d for d, _ in found}
    assert found[0, 7] == 0 and found[1, 7] == 1
    assert {2, 3, 4} <= {r["doc_id"] for r in drop_contaminated(docs, items).collect()}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    # Questions and documents made up for the test.
    question = "北方大陆最高的山叫什么名字，谁在冬天第一个登上了它的山顶？"
    items = [(1, "Who wrote “Emma”?"), (2, question), (3, "最高的山？"), (4, "?!"), (5, "？"), (6, "ภูเขา"), (7, "42")]
    texts = ['x who wrote "EMMA" y', "who wrote emmanuel", f"问题：{question}答案", "哪座是最高的山。", "สูงภูเขาที่", "142 ?! ？", "of 42.", "最高的河"]
    items, docs = spark.createDataFrame(items, "item_id long, text string"), table(spark, texts)
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in benchmark_matches(docs, items).collect()}
    assert found == {(0, 1, 0), (2, 2, 0), (2, 3, 0), (3, 3, 0), (4, 6, 0), (6, 7, 0)}
    assert {r["doc_id"] for r in drop_contaminated(docs, items).collect()} == {1, 5, 7}


def test_benchmark_items_come_in_lots(spark, monkeypatch):
    monkeypatch.setattr(contamination, "ITEMS_PER_PASS", 4)
    texts = [f"item number {i}" for i in range(12)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert len(next(contamination._passes(items, "item_id", "text")).value) < 12
    docs = table(spark, [*texts, "none"])
    assert sorted((r["doc_id"], r["item_id"]) for r in benchmark_matches(docs, items).collect()) == [(i, i) for i in range(12)]
    assert [r["doc_id"] for r in drop_contaminated(docs, items).collect()] == [12]


def test_licence_expressions():
    assert evaluate("MIT") == (1.0, {"mit"})
    assert evaluate("GPL-2.0-only OR MIT") == (1.0, {"gpl", "mit"})
    assert evaluate("GPL-2.0-only AND MIT OR BSD-3-Clause")[0] == 1.0
    assert evaluate("GPL-2.0-only AND (MIT OR BSD-3-Clause)")[0] == 0.3
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0")[0] == pytest.approx(0.5)
    assert evaluate("MIT AND") is None and evaluate("(MIT") is None and evaluate("") is None


def test_licence_scan(spark):
    texts = ["The MIT\nLicense, twice: mit-license", "mit licenses", None, "# SPDX-License-Identifier: GPL-3.0-only\ncode"]
    rows = {r["doc_id"]: r for r in scan_licenses(table(spark, texts), ["doc_id"]).collect()}
    assert (rows[0]["n_words"], rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"]) == (6, 2, 1, 4)
    assert rows[0]["base_labels"] == "mit"
    assert rows[1]["n_base"] == 0 and rows[1]["first_word"] is None and rows[2]["n_words"] == 0
    assert rows[3]["labels"] == "gpl" and rows[3]["base_labels"] == ""


def test_languages_are_told_apart_on_unseen_texts(spark):
    draw = random.Random(3)
    stock = {"en": ["the", "thing", "with", "which"], "de": ["der", "über", "schön", "nicht"]}
    langs = [draw.choice(["en", "de"]) for _ in range(120)]
    docs = table(spark, [" ".join(draw.choices(stock[x], k=12)) for x in langs], langs)
    model = fit_language_model(docs.where("doc_id < 80"))
    got = {r[0]: r[1] for r in identify(docs, model, ["doc_id"]).collect()}
    assert all(got[i] == langs[i] for i in range(80, 120))
    odd = identify(table(spark, [None, "", "123 !?"]), model, ["doc_id"]).collect()
    assert [(r["lang_pred"], r["score"]) for r in odd] == [("und", 0.0)] * 3


def test_rows_in_a_known_language_stay_whole(spark):
    langs = ["en", "de"] * 40
    texts = ["the thing with which " * 3 if x == "en" else "der über schön nicht " * 3 for x in langs]
    docs = table(spark, [*texts, None, "12 %"], [*langs, "en", None]).selectExpr("*", "-doc_id as score", "'mine' as lang_pred")
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["score"], r["lang_pred"]) for r in kept.collect()) == [(i, -i, "mine") for i in range(80)]


def test_without_labels_all_documents_with_letters_stay(spark):
    texts = ["the thing", "über", "12 %", None, "", "山"]
    kept = keep_identified(table(spark, texts, [None] * 6))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 5]


def test_licence_places_in_a_long_text(spark):
    text = "x " * 3 + "é MIT license, " * 50_000
    row = scan_licenses(table(spark, [text]), ["doc_id"]).first()
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (150_003, 50_000, 4, 150_001)


def test_toxic_words_are_learnt(spark):
    draw = random.Random(4)
    toxic = [i % 3 == 0 for i in range(300)]
    texts = [" ".join([*draw.choices([f"w{k}" for k in range(50)], k=20), *["scumbag"] * t]) for t in toxic]
    docs = table(spark, texts).withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int")).withColumn("rude", F.col("toxic"))
    chain = fit_chain(docs.where("doc_id < 240"), ["rude", "toxic"])
    got = {r["doc_id"]: r["is_toxic"] for r in score_toxicity(docs, chain, ["doc_id"]).collect()}
    assert all(got[i] == toxic[i] for i in range(240, 300))
    assert not score_toxicity(table(spark, [None]), chain, ["doc_id"]).first()["is_toxic"]
