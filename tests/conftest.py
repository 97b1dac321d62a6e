"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import datetime
import glob
import math
import os
import tempfile

# Spark runs one Python process per core, so matrix routines need no threads of their own.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from paramjoin.session import local_session
    s = local_session(cores="8", shuffle_partitions=8, app="paramjoin-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paramjoin-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(root: str, name: str) -> str:
    """'odd' is the small folder of awkward rows; others are scale factors."""
    return os.path.join(root, name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd
        if v is pd.NA or v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime().replace(tzinfo=None)
    except (TypeError, ValueError):
        pass
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rough(v):
    """A value to sort by: numbers that differ in their last digits mostly sort alike."""
    if isinstance(v, float):
        return f"{v:.6g}"
    return tuple(map(_rough, v)) if isinstance(v, tuple) else repr(v)


def _near(a, b) -> bool:
    """Equal, numbers within a millionth of their size (or of one)."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_near, a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def same_rows(df, expected_pdf) -> tuple[bool, str]:
    """Compare a Spark result with a pandas frame as multisets of rows."""
    cols = df.columns
    if list(expected_pdf.columns) != cols:
        return False, f"columns {cols} vs {list(expected_pdf.columns)}"
    order = lambda row: ([_rough(v) for v in row if not isinstance(v, float)], str(_rough(row)))
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=order)
    exp = sorted((tuple(_norm(x) for x in row)
                  for row in expected_pdf.itertuples(index=False, name=None)), key=order)
    if len(got) == len(exp) and all(map(_near, got, exp)):
        return True, ""
    for a, b in zip(got, exp):
        if not _near(a, b):
            return False, f"{len(got)} vs {len(exp)} rows; first difference\n{a}\n{b}"
    return False, f"{len(got)} vs {len(exp)} rows"
