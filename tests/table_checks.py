"""Row comparison and DuckDB over the test tables, shared by the tests.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is
given by the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf* table folders")
    return root


def tables_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(sf: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of a scale registered as a view."""
    if sf not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        folder = tables_dir(sf)
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
        _DUCK[sf] = con
    return _DUCK[sf]


def duck_df(sql: str, sf: str = "sf0.01") -> pd.DataFrame:
    return duck(sf).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def assert_frames_match(actual, expected: pd.DataFrame, key, rel: float = 1e-9,
                        abs_tol: float = 1e-9) -> None:
    """Compare a Spark result with a pandas expectation on a key, row by row."""
    got = actual.toPandas() if hasattr(actual, "toPandas") else actual
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"rows: got {len(got)}, expected {len(expected)}"
    gi = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    assert len(gi) == len(got), "key not unique in result"
    bad = []
    for r in expected.to_dict("records"):
        k = tuple(_norm(r[c]) for c in key)
        g = gi.get(k)
        if g is None:
            bad.append(("missing", k))
            continue
        for c in expected.columns:
            a, e = _norm(g[c]), _norm(r[c])
            if hasattr(a, "__len__") and not isinstance(a, str) and hasattr(e, "__len__"):
                a, e = list(a), list(e)
                if len(a) != len(e) or not all(math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
                                               for x, y in zip(a, e)):
                    bad.append((k, c, a, e))
                continue
            if isinstance(a, float) or isinstance(e, float):
                if a is None or e is None:
                    if not (a is None and e is None):
                        bad.append((k, c, a, e))
                elif not math.isclose(float(a), float(e), rel_tol=rel, abs_tol=abs_tol):
                    bad.append((k, c, a, e))
            elif a != e:
                bad.append((k, c, a, e))
        if len(bad) > 10:
            break
    assert not bad, bad[:10]
