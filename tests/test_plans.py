"""Plan checks: no Python in the jobs' plans, and no unpartitioned window over raw rows."""

from __future__ import annotations

import inspect
import re

import pytest

from feedmart import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [f for name, f in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and f.__module__ == jobs.__name__
        and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]]


def _bracket_groups(text: str) -> int:
    """Number of top-level ``[...]`` groups in ``text``."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def _unbounded_global_windows(plan: str) -> list[str]:
    """Windows without partition keys whose input is not a top-k or per-partition counts.

    A window operator prints ``Window [exprs], [partition keys], [order]``; without
    partition keys it prints only two lists.
    """
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        m = re.search(r"\bWindow (\[.*)$", line)
        if m and _bracket_groups(m.group(1)) == 2:
            below = "\n".join(lines[i + 1:i + 8])
            if "TakeOrderedAndProject" not in below and "_part" not in below:
                found.append(line.strip()[:200])
    return found


@pytest.mark.parametrize("job", JOBS, ids=[f.__name__ for f in JOBS])
def test_job_plan(spark, tiny, job):
    df = job(spark, tiny)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not _unbounded_global_windows(plan)
