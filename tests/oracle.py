"""Compare a Spark DataFrame with the rows a DuckDB statement returns over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def diff(df, sql: str, data_dir: str, limit: int = 5) -> list[str]:
    """Differences between the DataFrame and the statement's rows as a multiset; empty when they agree."""
    con = duck_connect(data_dir)
    rel = con.sql(sql)
    names = list(rel.columns)
    problems = []
    if [c.lower() for c in names] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} sql {names}")
        common = [c for c in names if c in df.columns]
        if not common:
            return problems
        names = common
        rel = con.sql(f"SELECT {', '.join(names)} FROM ({sql})")
    want = rows_of(rel.fetchall())
    got = rows_of(df.select(*names).collect())
    if want != got:
        missing = list((want - got).elements())[:limit]
        extra = list((got - want).elements())[:limit]
        problems.append(f"rows differ: {sum((want - got).values())} missing, {sum((got - want).values())} extra "
                        f"of {sum(want.values())}; missing e.g. {missing}; extra e.g. {extra}")
    return problems
