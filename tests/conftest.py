"""Shared fixtures: one local SparkSession and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="fieldwatch-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("fieldwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        # a zone far from UTC, so that any dependence on it shows up
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="fieldwatch-test-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def assert_rows_equal(actual, expected, ordered=False, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of row tuples, floats within a tolerance."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, e)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (a, e)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, e)
            else:
                assert x == y, (a, e)
