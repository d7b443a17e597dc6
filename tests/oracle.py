"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ["shop_events", "event_backfill", "analyst_questions", "funnel_requests", "dimension_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck_frame(sql: str, folder: str, stored: dict | None = None) -> pd.DataFrame:
    """Run a statement over the input tables in ``folder`` and ``stored`` tables, given as lists of their files."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, files in (stored or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet({files})")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False, stored: dict | None = None) -> int:
    """Assert the Spark DataFrame and the DuckDB statement return the same rows; return the count."""
    left = spark_df.toPandas()
    right = duck_frame(sql, folder, stored)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lrows, rrows = rows_of(left), rows_of(right)
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    if not ordered:
        lrows, rrows = sorted(lrows, key=_key), sorted(rrows, key=_key)
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        assert len(a) == len(b)
        for col, x, y in zip(left.columns, a, b):
            assert _close(x, y), f"row {i} column {col}: spark={x!r} duckdb={y!r}\n{a}\n{b}"
    return len(lrows)
