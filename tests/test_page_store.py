"""The lasting page store: versions, scheduled runs, and output files in visiting order.

Pages, archives and listing pages that tests build here are made up.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

import feed_model as M
from test_feed_model import collect, same_rows
from test_refresh import model_snapshot, model_store
from tenderflow.plans import jobs, workflows
from tenderflow.plans.refresh import store_candidates
from tenderflow.sources.links import anchor_hrefs
from tenderflow.sources.page_store import PAGE_SCHEMA, PageStore
from tenderflow.sources.pages import parse_pages
from tenderflow.sources.tables import read_table

FEED = "licitacionesPerfilesContratanteCompleto3"


def page(name, period, load=1, pos=0, text="<feed/>", source="store", origin=1):
    return "s", "PerfilesContratante", name, period, load, pos, source, origin, text


def held(store):
    return {(r.page_name, r.period, r.xml) for r in store.pages().collect()}


@pytest.fixture
def store(spark, scratch_dir):
    return PageStore(spark, os.path.join(scratch_dir, "store"))


def test_only_months_with_changes_are_rewritten(spark, store):
    land = lambda *rows: store.merge(spark.createDataFrame(rows, PAGE_SCHEMA), "2024-07-31")
    land(page("a_20240301_1.atom", 202403), page("a_20240401_1.atom", 202404), page("a.atom", 202404), page("a_20240228_1.atom", 202402))
    before = store._version()[1]
    assert held(store) == {("a_20240301_1.atom", 202403, "<feed/>"), ("a_20240401_1.atom", 202404, "<feed/>"), ("a.atom", 202404, "<feed/>")}
    land(page("a_20240401_1.atom", 202405, text="new"), page("a.atom", 202403, text="old"))
    after = store._version()[1]
    assert held(store) == {("a_20240301_1.atom", 202403, "<feed/>"), ("a_20240401_1.atom", 202405, "new"), ("a.atom", 202404, "<feed/>")}
    march = [c for c in before if c.endswith("202403")]
    assert march and all(before[c] == after[c] for c in march)
    store.compact("2024-09-01")
    assert {name for name, *_ in held(store)} == {"a_20240401_1.atom", "a.atom"}
    number = store._version()[0]
    store.compact("2024-09-01")
    assert store._version()[0] == number


def test_a_run_that_stops_leaves_the_version_before_it(spark, store):
    store.merge(spark.createDataFrame([page("a.atom", 1)], PAGE_SCHEMA))
    number = store._version()[0]
    store._write(spark.createDataFrame([page("a.atom", 2)], PAGE_SCHEMA))  # stopped before its version was created
    assert held(store) == {("a.atom", 1, "<feed/>")}
    with open(os.path.join(store.base, "versions", f"{number + 1:012d}.json"), "w") as half:  # stopped while creating it
        half.write('{"cells": {')
    assert held(store) == {("a.atom", 1, "<feed/>")}
    store.merge(spark.createDataFrame([page("b.atom", 2)], PAGE_SCHEMA))
    assert {name for name, *_ in held(store)} == {"a.atom", "b.atom"}


def test_two_runs_cannot_follow_the_same_version(spark, store):
    store._commit(3, {})
    with pytest.raises(Exception, match="exist"):
        store._commit(3, {})


def test_pages_are_parsed_once(store, spark, folder):
    def check():
        read = store.parsed()
        for level in ("links", "entries", "tender_snapshot", "full"):
            columns = ["store", "family", "page_name", "page_state", "page"]
            text = lambda pages: sorted(map(str, pages.select(*columns).collect()))
            assert text(read(level)) == text(parse_pages(store.pages(), level=level))
        return {f for c in store._version()[1].values() for f in c["parsed"]}

    store.merge(store_candidates(read_table(spark, folder, "feed_pages")))
    first = check()
    number = store._version()[0]
    assert check() == first and store._version()[0] == number
    store.merge(spark.createDataFrame([page("new_20240301_1.atom", 202403, text="<feed><entry><id>1</id></entry></feed>"), page("bad.atom", 202403, text="<feed>")], PAGE_SCHEMA))
    second = check()
    assert first < second and len(second - first) == 2
    store.merge(spark.createDataFrame([page("new_20240301_1.atom", 202404, text="<feed/>")], PAGE_SCHEMA))
    third = check()
    assert len(second - third) == len(third - second) == 1
    store.remove_superseded()
    assert check() == third


def test_an_empty_store_has_no_parsed_pages(store):
    assert store.parsed()("full").collect() == []


def archive(pages):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in pages:
            z.writestr(name, "<feed/>")
    return out.getvalue()


def test_later_runs_keep_the_pages_of_archives_that_were_newest_before(spark, data_root, scratch_dir):
    os.symlink(os.path.join(data_root, "sf0.001/feed_pages.parquet"), os.path.join(scratch_dir, "feed_pages.parquet"))
    base = os.path.join(scratch_dir, "base")
    for run, month in enumerate(("202408", "202409"), 1):
        html = "".join(f'<a href="{FEED}_{m}.zip">x</a>' for m in ("202408", "202409") if m <= month)
        content = archive([f"{FEED}_{month}05_010101.atom"])
        spark.createDataFrame([(1, "https://made.up/list", html)], "page_id long, url string, html string").write.mode("overwrite").parquet(os.path.join(scratch_dir, "index_pages.parquet"))
        spark.createDataFrame([(run, "new", f"downloads/{FEED}_{month}.zip", run, len(content), content)], "archive_id long, store string, path string, load_seq long, length long, content binary").write.mode(
            "overwrite").parquet(os.path.join(scratch_dir, "feed_archives.parquet"))
        found = workflows.planned_refresh(spark, scratch_dir, dt.date(2024, 9, 30), base=base).filter("store = 'new'").collect()
        assert sorted(r.period for r in found) == [202408, 202409][:run]


def planned_names(folder, limit, n):
    """File names of the newest ``n`` months of links on each listing page, none later than ``limit``."""
    firsts = {}
    for link in sorted(M.archive_links(folder), key=lambda r: r["pos"]):
        if link["period"] <= limit:
            firsts.setdefault(link["page_id"], {}).setdefault(link["period"], link)
    return {M.last_segment(links[p]["href"]) for links in firsts.values() for p in sorted(links)[-n:]}


def test_planned_refresh_takes_planned_archives_only(spark, folder):
    want = [{k: v for k, v in r.items() if k != "member_pos"} for r in model_store(folder, only=planned_names(folder, 999999, 1))]
    same_rows(collect(workflows.planned_refresh(spark, folder)), want, [])


def model_runs(folder, dates):
    """The page store after a scheduled run on each of ``dates``."""
    held, want = {}, []
    stores = {a["archive_id"]: a["store"] for t in ("feed_archives", "named_archives") for a in M.read(folder, t)}
    members = [m for t in ("feed_archives", "named_archives") for m in M.archive_members(folder, t) if m["error"] is None]
    for as_of in dates:
        names = planned_names(folder, as_of.year * 100 + as_of.month, 1 if held else 5)
        for m in members:
            name = M.last_segment(m["member_name"])
            if M.family(name) and M.last_segment(m["path"]) in names:
                key, order = (stores[m["archive_id"]], M.family(name), name), (m["period"], m["load_seq"], m["member_pos"])
                if key not in held or order > held[key][0]:
                    held[key] = order, m["xml"]
        month = as_of.year * 12 + as_of.month - 1 - 5
        last = (dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1) - dt.timedelta(days=1)).day
        cutoff = dt.date(month // 12, month % 12 + 1, min(as_of.day, last))
        held = {k: v for k, v in held.items() if (M.name_date(k[2]) or cutoff) >= cutoff}
        want += [dict(as_of=as_of, store=s, family=f, page_name=n, period=order[0], load_seq=order[1], page_date=M.name_date(n), xml=xml)
                 for (s, f, n), (order, xml) in held.items()]
    return want


def test_scheduled_runs(spark, folder):
    want = model_runs(folder, workflows.month_ends("2024-01", "2024-06"))
    assert len({r["as_of"] for r in want}) == 6
    same_rows(collect(workflows.scheduled_runs(spark, folder)), want, [])


def test_tenders_by_run(spark, folder):
    dates, want = workflows.month_ends("2024-04", "2024-06"), []
    pages = model_runs(folder, dates)
    for as_of in dates:
        store = [dict(r, member_pos=0) for r in pages if r["as_of"] == as_of]
        want += [dict(r, as_of=as_of) for r in model_snapshot(folder, store)]
    assert want
    same_rows(collect(workflows.tenders_by_run(spark, folder)), want, [])


@pytest.mark.parametrize("partitions", ["8", "3"])
def test_files_list_the_records_in_visiting_order(spark, folder, partitions):
    records = sorted(M.Feed(folder).snapshot().values(), key=lambda v: (v["source_ord"], v["page_pos"], v["item_pos"]))
    tables = {}
    for v in records:
        row = {c: v[c] for c in ("record_id", "link", "effective_at")}
        tables.setdefault((v["family"], f"{v['kind']}s"), []).append(row | {"lot": None})
        for r in M.children(M.payload(v["entry"])[1], "TenderResult") if v["kind"] == "tender" else []:
            lot = M.text(r, "AwardedTenderedProject", "ProcurementProjectLotID")
            tables.setdefault((v["family"], "results"), []).append(row | {"lot": "Sin lotes" if lot is None else lot})
    want = [dict(row, family=f, table_name=t, row_no=i) for (f, t), rows in tables.items() for i, row in enumerate(rows)]
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        same_rows(collect(workflows.ordered_tables(spark, folder)), want, [])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_closing_tags_in_comments_and_quoted_text_do_not_end_a_page(spark):
    pages = {"<feed><!-- </feed> --><entry/></feed>": "feed", "<feed><title><![CDATA[</feed> x]]></title></feed>": "feed",
             "<feed></feed><!-- </feed> -->": "feed", "<feed><!-- </feed> --></feed> x": "malformed"}
    found = parse_pages(spark.createDataFrame([(x,) for x in pages], "xml string"), level="links", keep_xml=True).collect()
    assert {r.xml: r.page_state for r in found} == pages


def test_bad_and_empty_links_keep_their_place():
    html = '<a href>1</a><a href="http://[bad/x">2</a><a>none</a><A HREF="f_202401.zip">3</A>'
    assert anchor_hrefs(html, "https://made.up/list/") == ["https://made.up/list/", None, "https://made.up/list/f_202401.zip"]


def test_buyer_suppliers_add_up_awards(spark, folder):
    awards = jobs.award_rows(spark, folder).toPandas().merge(jobs.party_identifiers(spark, folder).toPandas(), on=["family", "entry_id"])
    awards = awards[awards.awarded_net.notna()].assign(buyer=awards.buyer_tax_id.str.strip().str.upper(), winner=awards.winner_id.str.strip().str.upper())
    awards = awards[awards.buyer.fillna("").ne("") & awards.winner.fillna("").ne("")]
    want = {k: (len(g), g.awarded_net.sum()) for k, g in awards.groupby(["buyer", "winner"])}
    found = jobs.buyer_suppliers(spark, folder).collect()
    assert {(r.buyer_tax_id, r.winner_id): (r.awards, r.awarded_net) for r in found} == want and want


def test_new_store_takes_in_only_the_newest_copies(spark, folder, scratch_dir):
    store = workflows._page_store(spark, folder, scratch_dir)
    names = [tuple(r) for r in store.pages().select("store", "family", "page_name").collect()]
    assert names and len(names) == len(set(names))
    assert {r.origin for r in store.pages().collect()} == {r.landing_id for r in jobs.current_page_copies(spark, folder).collect()}


def test_long_texts_lie_in_several_row_groups(spark, scratch_dir):
    """A task reads whole row groups, so one large group would be parsed by a single core."""
    store = PageStore(spark, os.path.join(scratch_dir, "store"))
    # Text made up for the test: digests, which hardly shrink when they are compressed.
    text = F.expr("array_join(transform(sequence(1, 1000), i -> sha2(concat(id, '-', i), 256)), '')")
    store.land(spark.range(0, 400, 1, 1).select(
        F.lit("s").alias("store"), F.lit("f").alias("family"), F.concat(F.lit("page_"), "id").alias("page_name"), F.lit(202401).alias("period"),
        F.lit(1).cast("bigint").alias("load_seq"), F.col("id").cast("int").alias("member_pos"), F.lit("store").alias("source"), F.col("id").alias("origin"), text.alias("xml")))
    (file,) = {r[0] for r in store.pages().select("_metadata.file_path").distinct().collect()}
    assert pq.ParquetFile(file.removeprefix("file:")).num_row_groups > 1
