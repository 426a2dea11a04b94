"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows):
    got = canon(tuple(r) for r in df.collect())
    want = canon(expected_rows)
    missing = [r for r in want if r not in got][:5]
    extra = [r for r in got if r not in want][:5]
    assert got == want, f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}"
