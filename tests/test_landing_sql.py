"""Landing-metadata jobs against the DuckDB statements of what they return."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from tenderflow.plans import jobs
from tenderflow.plans.landing_sql import LANDING_SQL

JOBS = {
    "member_families": jobs.member_families,
    "page_name_dates": jobs.page_name_dates,
    "page_retention": jobs.page_retention,
    "current_page_copies": jobs.current_page_copies,
    "duplicate_landings": jobs.duplicate_landings_report,
}


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("feed_pages", "feed_archives", "index_pages", "code_list_files"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(LANDING_SQL))
def test_job_equals_landing_sql(spark, folder, name):
    cols, want = _duckdb_rows(folder, LANDING_SQL[name])
    df = JOBS[name](spark, folder)
    assert df.columns == cols
    got = [tuple(_plain(v) for v in r) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
