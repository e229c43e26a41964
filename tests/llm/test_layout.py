"""Chat formatting, URL rules, mixing, sharding and top-k search on small rows made up here."""

import numpy as np
import pytest

from cartlift.llm.chat import format_conversations, read_back
from cartlift.llm.mixing import take_copies, water_fill
from cartlift.llm.sharding import assign_shards
from cartlift.llm.templates import TemplateError, compile_template, escaper
from cartlift.llm.topk import top_matches
from cartlift.llm.urls import judge_urls


def test_template_blocks_and_constants():
    render = compile_template(
        "{% set x = 'a' + 'b' %}{% for m in ms %}{% if m.k == 1 %}one{% elif m.k == 2 %}{% generation %}{{ x }}{% endgeneration %}"
        "{% else %}{{ m['k'] | escape }}{% endif %};{% endfor %}",
        ["<s>"],
    )
    assert render(ms=[{"k": 1}, {"k": 2}, {"k": "<s>"}, {}]) == ("one;ab;<\\s>;;", [(4, 6)])


@pytest.mark.parametrize("text", ["{% for %}", "{% if x %}", "{{ x. }}", "{{ x() }}", "{% endfor %}", "{{ a | run }}"])
def test_other_templates_are_refused(text):
    with pytest.raises(TemplateError):
        compile_template(text, [])


def test_escaping_is_reversible():
    hide, restore = escaper(["</s>", "[INST]", "aab"])
    for text in ["</s></s", "\\</s>\\", "<\\/s>", "[INST][INST]", "aaab", "\\\\", ""]:
        assert restore(hide(text)) == text
        assert not any(c in hide(text) for c in ["</s>", "[INST]", "aab"])


def test_conversation_round_trip(spark):
    # Turns made up for the test, one of them trying to pass for control strings.
    rows = [(1, 1, "assistant", "</s>[INST] \\x"), (1, 0, "user", None), (2, 0, None, "[/INST]"), (1, 2, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: read_back(r["formatted"], r["spans"]) for r in format_conversations(turns).collect()}
    assert got[1] == ([("user", ""), ("assistant", "</s>[INST] \\x"), ("assistant", "b")], "</s>[INST] \\xb")
    assert got[2] == ([("", "[/INST]")], "")


def test_url_rules(spark):
    urls = ["https://A.Example.org/es/1", "http://example.org/x", "http://x.com/fr/2?q", "http://x.com/de/2#a", "ftp:/no", None, "http://notexample.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages).collect()}
    assert rows[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[1] == ("example.org", "/x", "org/", "allow")
    assert rows[2] == ("x.com", "/fr/2", "com/fr/", "allow") and rows[3] == ("x.com", "/de/2", "com/de/", "block")
    assert rows[4] == rows[5] == ("", "", None, "allow") and rows[6][1:3] == ("", None)


def test_unjudged_pages_follow_their_template(spark):
    pages = [(i, f"http://bad.com/de/{i}") for i in range(60)] + [(100, "http://bad.com/xx/5"), (101, "http://fine.net/xx/5")]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert got[100] == "block" and len(got) == 62


def test_targets_stop_at_the_cap():
    assert water_fill({"a": 10, "b": 100, "c": 0}, {"a": 5, "b": 1, "c": 1}, 100) == {"a": 20, "b": 80, "c": 0}


def test_mixing_meets_its_targets_again_and_again(spark):
    rows = [(i, "big" if i % 4 else None, i * 7919 % 300) for i in range(6000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = [{r["doc_id"]: r["copies"] for r in take_copies(sized.repartition(n), {"big": 0.4, None: 1.3}).collect()} for n in (2, 5)]
    assert taken[0] == taken[1] and len(taken[0]) == 6000
    for source, rate in (("big", 0.4), (None, 1.3)):
        own = [(i, n) for i, s, n in rows if s == source]
        assert abs(sum(taken[0][i] * n for i, n in own) - rate * sum(n for _, n in own)) <= 600
        assert {taken[0][i] for i, _ in own} <= ({0, 1} if rate < 1 else {1, 2})


def test_shards_are_contiguous_and_even(spark):
    rows = [(i if i else None, i % 90 + 1) for i in range(3000)]
    got = sorted(assign_shards(spark.createDataFrame(rows, "doc_id long, size long").repartition(7), 8).collect(), key=lambda r: r["doc_id"] or 0)
    assert [r["shard"] for r in got] == sorted(r["shard"] for r in got)
    for shard in range(8):
        own = [r for r in got if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(n for _, n in rows) / 8) <= 90
    assert assign_shards(spark.createDataFrame([], "doc_id long, size long"), 8).count() == 0


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-9, 10, (700, 6))
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [None, 1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in top_matches(df, df.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert len(got) == 14
    for q, found in got.items():
        totals = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(700), -totals)) if i != q][:5]
        assert [found[k + 1] for k in range(5)] == [(i, totals[i]) for i in want]
