"""A job parses no more of a page than it reads: what is not asked for is skipped by the parser, and that is faster."""

import os

import pytest

from tenderflow.plans import feed, insights, jobs, workflows
from tenderflow.sources import page_store
from tenderflow.sources.pages import parse_pages


@pytest.mark.parametrize("job, levels", [
    (jobs.visited_entries, ["links", "ids"]),
    (workflows.refresh_changes, ["tender_snapshot"]),
    (jobs.record_id_segments, ["ids"]),
    (insights.similar_tenders, ["links", "buyer"]),
    (jobs.column_projection, ["links", "tender"]),
    (insights.supplier_companies, ["links", "awards"]),
    (jobs.feed_tombstones, ["tombstones"]),
])
def test_job_parses_what_it_reads(spark, data_root, monkeypatch, job, levels):
    asked = []

    def recorded(pages, level="full", **options):
        asked.append(level)
        return parse_pages(pages, level, **options)

    for module in (feed, jobs, page_store):
        monkeypatch.setattr(module, "parse_pages", recorded)
    job(spark, os.path.join(data_root, "sf0.001"))
    assert asked == levels
