"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = (
    "unearned_premium", "motor_premium", "treaty_position", "product_info", "motor_line_info", "country_group",
    "reinsurer_alias", "reinsurer_grade", "claim_development", "claim_reserve", "spot_curve", "forward_pd", "commission_terms",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    rows = cursor.fetchall()
    con.close()
    return columns, rows


def _normal(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return value.isoformat()
    return value


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            key.append((2, str(v)))
    return tuple(key)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return str(a) == str(b)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-6,
                     key: list[str] | None = None) -> int:
    """The Spark result and the SQL result hold the same rows (as multisets).

    Rows are matched by their non-float columns (or `key`), floats compared with a
    tolerance. Returns the number of rows compared.
    """
    columns = spark_df.columns
    ours = [tuple(_normal(v) for v in r) for r in spark_df.collect()]
    sql_columns, theirs = duckdb_rows(data_dir, sql)
    assert [c.upper() for c in sql_columns] == [c.upper() for c in columns], (sql_columns, columns)
    theirs = [tuple(_normal(v) for v in r) for r in theirs]
    assert len(ours) == len(theirs), f"{len(ours)} rows from Spark, {len(theirs)} from SQL"
    if key is None:
        float_cols = {i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() in ("double", "float")}
        key_idx = [i for i in range(len(columns)) if i not in float_cols]
    else:
        key_idx = [columns.index(k) for k in key]

    def order(row):
        return _sort_key(tuple(row[i] for i in key_idx)) + _sort_key(row)

    ours.sort(key=order)
    theirs.sort(key=order)
    for a, b in zip(ours, theirs):
        for name, x, y in zip(columns, a, b):
            assert _same(x, y, rel, abs_), f"{name}: {x!r} != {y!r} in {a} vs {b}"
    return len(ours)
