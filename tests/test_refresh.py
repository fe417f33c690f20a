"""Page store: batch merge, streaming refresh (increments, replay) and the snapshot after it."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import feed_model as M
from test_feed_model import collect, same_rows
from tenderflow.plans import workflows
from tenderflow.plans.refresh import store_candidates
from tenderflow.sources.page_store import PageStore
from tenderflow.sources.tables import read_table
from tenderflow.streaming.refresh_stream import archive_stream, refresh_store_stream

AS_OF, CUTOFF = dt.date(2024, 7, 31), dt.date(2024, 2, 29)


def model_store(folder, retention=True, pages=("feed_pages",), archives=("feed_archives",), only=None):
    """Rows of the page store; ``only`` names the archives that count, by file name."""
    best = {}
    for r in [r for table in pages for r in M.read(folder, table)]:
        fam = M.family(r["member_name"])
        if fam:
            row = dict(store=r["store"], family=fam, page_name=r["member_name"], period=M.period(r["archive"]),
                       load_seq=r["load_seq"], member_pos=r["member_pos"], source="store", xml=r["xml"])
            key = (row["store"], fam, row["page_name"])
            if key not in best or (row["period"], row["load_seq"], row["member_pos"]) > \
                    (best[key]["period"], best[key]["load_seq"], best[key]["member_pos"]):
                best[key] = row
    stores = {a["archive_id"]: a["store"] for table in archives for a in M.read(folder, table)}
    for m in [m for table in archives for m in M.archive_members(folder, table)]:
        if m["error"] is not None or (only is not None and M.last_segment(m["path"]) not in only):
            continue
        name = M.last_segment(m["member_name"])
        fam = M.family(name)
        if fam:
            row = dict(store=stores[m["archive_id"]], family=fam, page_name=name, period=m["period"],
                       load_seq=m["load_seq"], member_pos=m["member_pos"], source="archive", xml=m["xml"])
            key = (row["store"], fam, name)
            if key not in best or (row["period"], row["load_seq"], row["member_pos"]) > \
                    (best[key]["period"], best[key]["load_seq"], best[key]["member_pos"]):
                best[key] = row
    rows = list(best.values())
    if retention:
        rows = [r for r in rows if M.name_date(r["page_name"]) is None or M.name_date(r["page_name"]) >= CUTOFF]
    return rows


def test_store_merge(spark, folder):
    got = collect(workflows.store_merge_job(spark, folder))
    same_rows(got, model_store(folder, retention=False), [])
    assert any(r["source"] == "archive" for r in got)


def _stream_rows(rows):
    return [dict({k: v for k, v in r.items() if k != "source"}, page_date=M.name_date(r["page_name"])) for r in rows]


def test_store_refresh_stream(spark, folder):
    got = collect(workflows.store_refresh_stream_job(spark, folder))
    same_rows(got, _stream_rows(model_store(folder)), [])


def test_stream_increments_restart_and_replay(spark, folder, scratch_dir):
    """Two increments, a restart with nothing new, and a replay of both give the batch answer."""
    archives = pq.read_table(os.path.join(folder, "feed_archives.parquet"))
    half = archives.num_rows // 2
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    pq.write_table(archives.slice(0, half), os.path.join(landing, "feed_archives-1.parquet"))
    store = PageStore(spark, os.path.join(scratch_dir, "pages"))
    store.land(store_candidates(read_table(spark, folder, "feed_pages")))
    columns = ["store", "family", "page_name", "period", "load_seq", "member_pos", "source", "xml"]

    def refreshed(checkpoint):
        refresh_store_stream(store, archive_stream(spark, landing), os.path.join(scratch_dir, checkpoint), AS_OF)
        return collect(store.pages().select(*columns))

    assert refreshed("checkpoint")
    pq.write_table(archives.slice(half), os.path.join(landing, "feed_archives-2.parquet"))
    want = model_store(folder)
    same_rows(refreshed("checkpoint"), want, [])
    same_rows(refreshed("checkpoint"), want, [])
    same_rows(refreshed("checkpoint-2"), want, [])


def as_landed(store):
    """Pages of a store in the form of landed ones."""
    return [dict(landing_id=i, store=r["store"], archive="", period=r["period"], load_seq=r["load_seq"],
                 member_pos=r["member_pos"], member_name=r["page_name"], xml=r["xml"])
            for i, r in enumerate(store)]


def model_snapshot(folder, store):
    """Current tenders of a page store, by the sequential model."""
    feed = M.Feed(folder, pages=as_landed(store))
    return [M.tender_snapshot_row(v) for v in feed.snapshot().values() if v["kind"] == "tender"]


def test_snapshot_after_refresh(spark, folder):
    same_rows(collect(workflows.snapshot_after_refresh(spark, folder)), model_snapshot(folder, model_store(folder)), [])


def test_refresh_changes(spark, folder):
    by_key = lambda rows: {(r["family"], r["entry_id"]): r for r in rows}
    tables = ("feed_pages", "source_pages")
    landed = M.Feed(folder, pages=[r for t in tables for r in M.read(folder, t)])
    before = by_key(M.tender_snapshot_row(v) for v in landed.snapshot().values() if v["kind"] == "tender")
    after = by_key(model_snapshot(folder, model_store(folder, pages=tables, archives=("feed_archives", "named_archives"))))
    want = []
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            change = "added" if old is None else "removed" if new is None else "changed"
            want.append(dict(new or dict.fromkeys(old), family=key[0], entry_id=key[1], change=change))
    assert {r["change"] for r in want} == {"added", "removed", "changed"}
    same_rows(collect(workflows.refresh_changes(spark, folder)), want, [])
