"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import numpy as np
import pytest

from panelkit.session import local_session


def data_dir(sf: str) -> str:
    """Folder of one scale of the landed tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelkit-tests-")
    session = local_session(
        8,
        "panelkit-tests",
        **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``root`` registered as views."""
    con = duckdb.connect()
    for name in ("area_reports", "release_files", "releases", "area_emissions", "area_population"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        elif isinstance(v, (datetime, date)):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return out


def rows_of(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Compare two row lists as multisets (or in order), floats within a tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {j}: {x!r} vs {y!r}\n{ra}\n{re_}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (
                        f"row {i} col {j}: {x!r} vs {y!r}\n{ra}\n{re_}"
                    )
            else:
                assert x == y, f"row {i} col {j}: {x!r} vs {y!r}\n{ra}\n{re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
