"""What several test files share: table folders, DuckDB views and frame comparison."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every parquet table of a folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def assert_frames_equal(got: pd.DataFrame, exp: pd.DataFrame, rtol: float = 1e-7,
                        atol: float = 1e-9) -> None:
    """Equal as multisets of rows; numbers within tolerance, NULL equals NULL."""
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp), (len(got), len(exp))
    cols = list(got.columns)
    g = got.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    e = exp.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in cols:
        a, b = g[c], e[c]
        if pd.api.types.is_numeric_dtype(a) or pd.api.types.is_numeric_dtype(b):
            a = a.astype(float).to_numpy()
            b = b.astype(float).to_numpy()
            ok = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
        elif pd.api.types.is_datetime64_any_dtype(a):
            ok = (a.isna() & b.isna()) | (pd.to_datetime(a, utc=True) == pd.to_datetime(b, utc=True))
            ok = ok.to_numpy()
        else:
            ok = np.array([(pd.isna(x) and pd.isna(y)) or x == y for x, y in zip(a, b)])
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ, e.g. " \
                         f"{g[~ok].head(2).to_dict('records')} vs {e[~ok].head(2).to_dict('records')}"
