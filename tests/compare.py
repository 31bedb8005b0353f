"""Helpers to compare Spark results with DuckDB results as multisets."""

import datetime as dt
import math

import duckdb


def duck(data_dir: str, sql: str, tables=None):
    con = duckdb.connect()
    names = tables or ["news_index", "crawl", "replies", "gazetteer", "npp_tiles", "occurrences", "scenes", "pixels"]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def _norm(v):
    if v is None:
        return "∅"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, duck_cols, duck_rows):
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    got = normalized([tuple(r) for r in spark_df.collect()])
    exp = normalized(duck_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    diffs = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diffs, diffs[:5]
