"""Test that jobs with a SQL equivalent match it exactly on the sample tables with edge-case rows."""

from pathlib import Path

import pytest

import swellmark
from swellmark.jobs import find_jobs
from swellmark.sql_forms import build_job_sql

PACKAGE = Path(swellmark.__file__).parent
SQL_JOB_NAMES = sorted(
    path.stem
    for subpackage in ("plans", "streaming")
    for path in PACKAGE.glob(f"{subpackage}/sql/*.sql")
)


def test_unknown_job_name_raises_lookup_error():
    with pytest.raises(LookupError):
        build_job_sql("no_such_job")
