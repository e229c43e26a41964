"""The whole pipeline, on documents made up here whose extra columns have awkward names."""

import random

import pytest

import corpus_pipeline
from cartlift.llm import near_duplicates
from cartlift.llm.mixing import mix_documents
from cartlift.llm.near_duplicates import link_documents
from cartlift.llm.sharding import shard_documents

CLASHES = ["_row", "_id", "_text", "_word", "_maybe", "_size", "_copies", "c0", "key", "row", "size", "copies"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHES)
ITEM = "Which river crosses the old town below the third bridge of the northern road?"


def made_up(n):
    draw = random.Random(1)
    stock = {"en": ["the", "thing", "with", "which", "river", "north"], "de": ["der", "über", "schön", "nicht", "fluss", "straße"]}
    rows = []
    for i in range(n):
        lang = draw.choice(["en", "de"])
        text = " ".join(w + draw.choice(["", "s", "en"]) for w in draw.choices(stock[lang], k=30))
        rows.append([i, text, lang, draw.choice(["web", "web", "web", "books"])])
    rows += [[n, rows[0][1], rows[0][2], "web"], [n + 1, rows[1][1] + " " + ITEM, rows[1][2], "web"], [n + 2, None, "en", None], [n + 3, "12 !", None, "web"]]
    return [(*r, len(r[1] or ""), *(f"{c}{r[0]}" for c in CLASHES)) for r in rows]


def test_stages_keep_clean_documents_whole(spark, tmp_path):
    rows = made_up(200)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*(f.split()[0].strip("`") for f in SCHEMA.split(", ")), "shard"]
    got = [tuple(r) for r in out.collect()]
    assert {r[:-1] for r in got} == set(rows[:200])
    assert max(sum(r[0] == i for r in got) for i in range(200)) == 2 and 0 <= min(r[-1] for r in got) <= max(r[-1] for r in got) < 16


def test_mixing_and_sharding_of_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_documents(empty).count() == 0 and shard_documents(empty, 4).columns == [*empty.columns, "shard"]


@pytest.mark.parametrize("words", [40, 150])
def test_comparisons_grow_with_the_copies_not_with_their_pairs(spark, monkeypatch, words):
    draw, made = random.Random(2), []
    compare = near_duplicates._compare

    def counted(pairs, sets):
        found = compare(pairs, sets)
        made.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_compare", counted)
    base = [f"w{i}" for i in range(words)]
    copies = [[w if draw.random() > 2.5 / words else f"x{draw.randrange(10**9)}" for w in base] for _ in range(400)]
    totals = []
    for n in (200, 400):
        made.clear()
        link_documents(spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies[:n])], "doc_id long, text string")).count()
        totals.append(sum(made))
    assert totals[1] <= 3 * totals[0] and totals[1] < 400 * 20
