"""Each job with a reference statement equals it, on the smallest tables
and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

import oracle
from stellate.plans import catalog_jobs, customer_jobs, history_jobs, report_jobs, staging_jobs, warehouse_jobs
from stellate.plans.reference_sql import available, reference_sql

MODULES = (staging_jobs, warehouse_jobs, report_jobs, catalog_jobs, history_jobs, customer_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


NAMES = [n for n in available() if job(n) is not None]


def test_every_statement_has_a_job():
    streams = {n for n in available() if n.startswith("stream_")}
    assert set(available()) - streams == set(NAMES)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_jobs_match_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = oracle.duck(root)
    failures = {}
    for name in NAMES:
        problem = oracle.diff(job(name)(spark, root), con, reference_sql(name))
        if problem:
            failures[name] = problem
    assert not failures
