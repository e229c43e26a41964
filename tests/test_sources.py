import datetime as dt
from decimal import Decimal

import pytest
from cartlift.plans.baskets import load_receipt_csv
from cartlift.plans.upsell import candidate_label_balance
from helpers import lines

# Made-up records: odd names, a repeated row, a time skipped by clocks in much of Europe.
CSV = '''terminal,data_bon,id_bon,SalePriceWithVAT,retail_product_name
POS-1,2026-03-29 02:30:00.000001,1,4.50,"Dip, ""hot""\\
 large "
POS-1,2026-03-29 02:30:00.000001,2,4,NA
POS-1,2026-03-29 02:30:00.000001,2,4,NA
,,,,
,,x,1.5,""
'''


def test_till_csv_keeps_texts_and_times(spark, tmp_path):
    (tmp_path / "till.csv").write_text(CSV)
    t = dt.datetime(2026, 3, 29, 2, 30, 0, 1)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Bucharest")
    try:
        got = [tuple(r) for r in load_receipt_csv(spark, str(tmp_path / "till.csv")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    na = (2, t, "NA", Decimal("4.00"))
    want = [(1, t, 'Dip, "hot"\\\n large ', Decimal("4.50")), na, na, (None,) * 4, (None, None, "", Decimal("1.50"))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_till_csv_with_a_wrong_time_is_refused(spark, tmp_path):
    (tmp_path / "till.csv").write_text(CSV.replace("2026-03-29 02:30:00.000001,1", "2026-02-30 10:00:00,1"))
    with pytest.raises(Exception, match="no valid receipt time"):
        load_receipt_csv(spark, str(tmp_path / "till.csv"))


def _tables(spark, folder, rows):
    lines(spark, rows).write.mode("overwrite").parquet(f"{folder}/receipt_lines.parquet")
    lists = spark.createDataFrame([("dips_a", 1, "Smoky Dip")], "list_name string, candidate_pos int, product_name string")
    lists.write.mode("overwrite").parquet(f"{folder}/candidate_lists.parquet")


def test_jobs_see_a_changed_table(spark, tmp_path):
    rows = [(i, "2026-03-14 12:10", name, 2) for i in range(20) for name in ("Fries", "Smoky Dip")]
    positives = []
    for some in (rows, rows[:10]):
        _tables(spark, tmp_path, some)
        positives.append(sorted(tuple(r) for r in candidate_label_balance(spark, str(tmp_path)).collect()))
    assert positives[0] != positives[1]
