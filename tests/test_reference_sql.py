"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from tablescope import jobs
from tablescope.plans import columns, scores

from tests.helpers import as_bag, duckdb_rows


def test_latest_member_rows_on_odd_rows(spark, data_root):
    """Ties on (updated_at, pt) may hold different rows there: any tied row is a valid pick."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    got = jobs.latest_member_rows(spark, odd).collect()
    best = duckdb_rows(
        odd,
        """SELECT * EXCLUDE (rk) FROM (SELECT *, rank() OVER (PARTITION BY member_id
           ORDER BY updated_at DESC NULLS LAST, pt DESC) AS rk FROM member_profile) WHERE rk = 1""",
    )
    allowed = as_bag(best)
    members_seen = [r.member_id for r in got]
    assert len(members_seen) == len(set(members_seen)) == len({r[0] for r in best})
    for row in as_bag(got):
        assert row in allowed
