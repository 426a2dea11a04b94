"""Every query with a SQL statement of its result gives exactly that result."""

from __future__ import annotations

import pytest

from feedmart import jobs
from feedmart.plans import batch, people
from tests.conftest import duck
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_loads_at_the_same_time_match_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    merged = jobs.merge_overlapping_loads(spark, folder)
    assert_same_rows(merged.drop("id"), duck(folder).execute(batch.MERGED_RUNS_SQL).fetchall())
    given = duck(folder).execute("SELECT source_id, id FROM people").fetchall()
    ids = {r.source_id: r.id for r in merged.collect()}
    assert all(ids[k] == i for k, i in given) and len(set(ids.values())) == len(ids)
    assert min([i for k, i in ids.items() if k not in dict(given)], default=10**9) > max(dict(given).values())
