import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

LINES_SCHEMA = "receipt_id bigint, receipt_ts timestamp_ntz, product_name string, line_price decimal(10,2), terminal string, exported_at timestamp_ntz"


def lines(spark, rows):
    """Receipt lines from (receipt_id, 'YYYY-MM-DD HH:MM' or None, product, price) tuples."""
    out = []
    for rid, ts, name, price in rows:
        t = None if ts is None else dt.datetime.strptime(ts, "%Y-%m-%d %H:%M")
        p = None if price is None else Decimal(str(price)).quantize(Decimal("0.01"))
        out.append((rid, t, name, p, "POS-1", dt.datetime(2026, 5, 1)))
    return spark.createDataFrame(out, LINES_SCHEMA)


def oracle(tables_dir, sql):
    con = duckdb.connect()
    for t in ("receipt_lines", "pos_exports", "menu_products", "candidate_lists"):
        con.execute(f"create view {t} as select * from '{tables_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel=1e-9):
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)

    def rows(df):
        return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False)), key=repr)

    for a, b in zip(rows(got), rows(want)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
