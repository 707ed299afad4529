"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import decimal
import glob
import os
from collections import Counter

import duckdb


def normalize(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def duck_rows(sql, folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(normalize(x) for x in r) for r in df.collect()]


def assert_same(df, sql, folder):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = Counter(s_rows), Counter(d_rows)
    only_s, only_d = s - d, d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in reference, e.g. {list(only_d)[:3]}")
    return len(s_rows)
