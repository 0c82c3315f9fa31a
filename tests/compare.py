"""Order-insensitive comparison of result tables, NULL kept apart from NaN."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow as pa


def _plain(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _plain(v)) for k, v in value.items())
    return value


def table_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    data = [table.column(c).to_pylist() for c in columns]
    return [tuple(_plain(col[i]) for col in data) for i in range(table.num_rows)]


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return table_rows(df.select(*columns).toArrow(), columns)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((1, 0.0, ""))
        elif isinstance(v, (bool, int, float)):
            out.append((2, float(v), repr(v)))
        else:
            out.append((3, 0.0, repr(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], key_len: int, rel: float = 1e-9):
    """Rows equal as multisets; the first ``key_len`` values of a row sort it."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    a = sorted(actual, key=lambda r: (_sort_key(r[:key_len]), _sort_key(r)))
    e = sorted(expected, key=lambda r: (_sort_key(r[:key_len]), _sort_key(r)))
    bad = [(x, y) for x, y in zip(a, e) if not _same(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def assert_matches_statement(df, expected: pa.Table, key: list[str], rel: float = 1e-9):
    """A Spark result equals a table computed by a SQL statement: same columns, same rows."""
    assert df.columns == expected.column_names, f"{df.columns} != {expected.column_names}"
    columns = key + [c for c in df.columns if c not in key]
    assert_same_rows(spark_rows(df, columns), table_rows(expected, columns), len(key), rel)
