"""Compare a Spark query with its plain-SQL definition run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "viewers",
    "videos",
    "video_ratings",
    "heldout_ratings",
    "watch_events",
    "rating_lines",
    "editor_pairs",
    "video_vectors",
]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple(
        (x is None, round(x, 4) if isinstance(x, float) else str(x) if not isinstance(x, (int, bool)) else x)
        if not isinstance(x, tuple)
        else (False, str(x))
        for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def compare(spark_df, root: str, sql: str, columns: list[str] | None = None) -> tuple[int, list]:
    """Return (row count, list of mismatching rows) between Spark and DuckDB.

    Rows are matched after sorting; numbers agree within 1e-6.
    """
    cols, expected = duckdb_rows(root, sql)
    names = columns or cols
    got = spark_df.select(*names).collect()
    exp_rows = normalized(expected)
    got_rows = normalized(got)
    if len(exp_rows) != len(got_rows):
        exp_set, got_set = set(map(str, exp_rows)), set(map(str, got_rows))
        missing = [r for r in exp_rows if str(r) not in got_set][:5]
        extra = [r for r in got_rows if str(r) not in exp_set][:5]
        return len(exp_rows), [("count", len(exp_rows), len(got_rows))] + [("missing", r) for r in missing] + [
            ("extra", r) for r in extra
        ]
    diffs = [("differ", e, g) for e, g in zip(exp_rows, got_rows) if not _close(e, g)]
    return len(exp_rows), diffs[:10]
