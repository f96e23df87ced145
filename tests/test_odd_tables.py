"""The jobs with a SQL statement of their result, compared with DuckDB on the odd tables.

The odd tables are a small copy of the inputs with nulls, repeated rows and repeated keys, so these
runs check that every job handles unusable lines, repeated heads and repeated link records the way
its statement says.
"""

from __future__ import annotations

import os

import pytest

from conftest import duck, same_rows
from test_jobs_against_sql import ITERATIVE, QUICK

# Iterative jobs that cover the stop rules, the saved state and the edge-table ranking.
ODD_ITERATIVE = [
    (job, statement)
    for job, statement in ITERATIVE
    if job.__name__ in {"rank_fixed_three", "rank_converged", "plateau_trace", "step_from_state",
                        "rank_link_edges_top_ten", "rank_edges_as_of"}
]


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job,statement", QUICK + ODD_ITERATIVE,
                         ids=[j.__name__ for j, _ in QUICK + ODD_ITERATIVE])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, statement):
    df = job(spark, odd_dir)
    expected = duck(odd_dir).execute(statement).fetchall()
    same_rows(df.collect(), expected, df.columns)
