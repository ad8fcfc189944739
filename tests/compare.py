"""Compare a Spark DataFrame with a DuckDB SQL result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "fieldlake" / "plans" / "sql"
TABLES = ("sensor_readings", "landing_files", "calibration_rules", "ingest_marks")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in row) for row in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (same columns, any order)."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(tables_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} duckdb={dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b or _close(srows, drows):
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark={len(srows)} duckdb={len(drows)}\n"
        f"  only in spark: {only_s}\n  only in duckdb: {only_d}"
    )


def _coarse(row):
    return tuple(round(v, 3) if isinstance(v, float) else v for v in row)


def _close(xs: list[tuple], ys: list[tuple]) -> bool:
    """Same rows up to floating-point noise and one step of 6-decimal rounding."""
    if len(xs) != len(ys):
        return False

    def key(r):
        return tuple((v is None, str(v)) for v in _coarse(r))

    for x, y in zip(sorted(xs, key=key), sorted(ys, key=key)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1.5e-6):
                    return False
            elif u != v:
                return False
    return True


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
