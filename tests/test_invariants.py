"""Results that must not depend on the session: time zone and shuffle width; plans without Python."""

from __future__ import annotations

import pytest

from test_feed_model import collect, same_rows
from tenderflow.plans import jobs


@pytest.fixture
def zone_and_width(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")}
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["record_lifecycle", "entry_timestamps", "submission_deadlines",
                                  "first_versions", "current_tender_snapshot"])
def test_same_rows_in_any_zone_and_width(zone_and_width, folder, name):
    spark = zone_and_width
    job = getattr(jobs, name)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    base = collect(job(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    other = job(spark, folder)
    # Instants collect as the same Python datetimes whatever the session zone.
    same_rows(collect(other), base, [])


def test_output_tables_run_without_python(spark, folder):
    for name in ("tenders_table", "award_results", "tenders_wide_table", "in_house_assignments",
                 "market_consultations", "current_tender_snapshot"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
