"""Helpers shared by the tests: data folders and row comparisons."""

from __future__ import annotations

import math
import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    """The tables of one scale; "odd" is the small copy with nulls and repeats."""
    return os.path.join(data_root(), "odd" if sf == "odd" else f"sf{sf}")


def _key(value):
    """Sort key: type-tagged, floats coarsened so near-equal values sort together."""
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, "NaN") if math.isnan(value) else (1, round(value, 3))
    if isinstance(value, (list, tuple)):
        return (2, tuple(_key(v) for v in value))
    if isinstance(value, bool):
        return (3, int(value))
    if isinstance(value, (int,)):
        return (1, round(float(value), 3))
    return (4, str(value))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False):
    """Compare two row lists as multisets (or in order); floats to 1e-9 relative."""
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=lambda r: tuple(_key(v) for v in r))
        e = sorted(e, key=lambda r: tuple(_key(v) for v in r))
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, e.g. got {bad[0][0]} expected {bad[0][1]}"
