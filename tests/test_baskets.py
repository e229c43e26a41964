from cartlift.operators import baskets as B
from cartlift.operators import selection as S
from helpers import lines

# Made-up receipts covering repeated rows, NULL fields, case variants and a product named
# like a context feature.
ROWS = [
    (1, "2025-09-05 12:10", "main", 30),
    (1, "2025-09-05 12:12", "dip a", 4),
    (1, "2025-09-05 12:10", "side", 10),
    (2, "2025-09-06 00:30", "main", 30),
    (2, "2025-09-06 00:30", "dip a", 4),
    (2, "2025-09-06 00:30", "dip a", 4),
    (3, "2025-09-07 19:00", "Can 0.33L", 8),
    (3, "2025-09-07 19:00", "DIP A", 4),
    (4, None, None, None),
    (5, "2025-09-08 13:00", None, None),
    (5, "2025-09-08 13:00", "x", 2),
    (5, "2025-09-08 13:05", "hour", -1),
    (None, "2025-09-08 13:00", "dip a", 4),
]


def test_basket_summary_rules(spark):
    got = {r["receipt_id"]: r for r in B.basket_table(lines(spark, ROWS)).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert (got[1]["cart_size"], got[1]["distinct_products"], float(got[1]["total_value"])) == (3, 3, 44.0)
    assert (got[2]["cart_size"], got[2]["distinct_products"], float(got[2]["total_value"])) == (3, 2, 38.0)
    assert got[2]["hour"] == 0 and got[2]["day_of_week"] == 6 and got[2]["is_weekend"] == 1
    assert got[3]["day_of_week"] == 7 and got[3]["distinct_products"] == 2
    assert (got[4]["cart_size"], got[4]["distinct_products"], float(got[4]["total_value"])) == (0, 0, 0.0)
    assert got[4]["ts"] is None and got[4]["day_of_week"] is None and got[4]["is_weekend"] == 0
    assert (got[5]["cart_size"], float(got[5]["total_value"])) == (2, 1.0)
    assert got[1]["ts"].minute == 10


def test_item_counts_match_cart_size(spark):
    df = lines(spark, ROWS)
    counts = B.basket_item_counts(df).groupBy("receipt_id").sum("n").collect()
    sizes = {r["receipt_id"]: r["cart_size"] for r in B.basket_summary(df).collect()}
    for r in counts:
        assert r["sum(n)"] == sizes[r["receipt_id"]]
    assert {r["receipt_id"] for r in counts} == {1, 2, 3, 5}


def test_feature_table_keeps_kinds_apart(spark):
    feats = B.basket_feature_table(lines(spark, ROWS)).where("receipt_id = 5").collect()
    kinds = {(r["kind"], r["feature"]): r["value"] for r in feats}
    assert kinds[("item", "hour")] == 1.0
    assert kinds[("context", "hour")] == 13.0
    assert kinds[("context", "total_value")] == 1.0
    binary = {(r["kind"], r["feature"]): r["value"] for r in B.binarize_features(B.basket_feature_table(lines(spark, ROWS))).where("receipt_id = 2").collect()}
    assert binary[("context", "hour")] == 0 and binary[("context", "cart_size")] == 1


def test_item_matrix_is_written_whole(spark, tmp_path):
    wide = B.item_count_matrix(lines(spark, ROWS), ["side", "dip a", "DIP A", "never sold"])
    wide.write.parquet(str(tmp_path / "matrix"))
    back = spark.read.parquet(str(tmp_path / "matrix"))
    assert back.columns == ["receipt_id", "DIP A", "never sold", "side", "other_items"]
    got = {r[0]: sum(r[1:4]) + sum(r["other_items"].values()) for r in back.collect()}
    assert got == {r[0]: r[1] for r in B.basket_item_counts(lines(spark, ROWS)).groupBy("receipt_id").agg({"n": "sum"}).collect()}


def test_selection_exact_names(spark):
    df = lines(spark, ROWS)
    kept = S.without_items(df, ["dip a"]).collect()
    assert len(kept) == len(ROWS) - 4
    assert any(r["product_name"] is None for r in kept)
    assert sorted({r["receipt_id"] for r in S.baskets_containing(df, "dip a").collect()}) == [1, 2]
    assert sorted({r["receipt_id"] for r in S.baskets_without(df, ["dip a"]).collect()}) == [3, 4, 5]
    elig = {(r["receipt_id"], r["candidate"]) for r in S.eligible_candidates(df, [("dip a", 1), ("side", 2)]).collect()}
    assert (1, "dip a") not in elig and (3, "dip a") in elig and (1, "side") not in elig


def test_basket_tables_shuffle_the_lines_once(spark, capsys):
    rows = lines(spark, [(1, "2026-02-02 09:00", "a", 1), (1, "2026-02-02 09:00", "a", 1), (2, None, "b", 2)])
    for table in (B.basket_summary(rows), B.basket_profiles(rows)):
        table.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert {r["receipt_id"]: r["cart_size"] for r in table.collect()} == {1: 2, 2: 1}
