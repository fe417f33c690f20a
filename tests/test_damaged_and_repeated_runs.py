"""Runs over changed, damaged or differently stored input, and the store jobs.

Archives and pages built here are made up for the tests.
"""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tenderflow.functions.times import wall_time, xsd_date
from tenderflow.plans import jobs, workflows
from tenderflow.plans.export import long_date_text, short_date_text
from tenderflow.sources.pages import parse_pages
from tenderflow.streaming.refresh_stream import archive_stream


def _zip(damage=False):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("notes.txt", "x")
        z.writestr("a_PerfilesContratante_20240101_000000.atom", "<feed>" + "abcdefgh" * 50 + "</feed>")
    data = bytearray(out.getvalue())
    if damage:
        at = data.index(b".atom") + 5
        data[at:at + 12] = b"\xff" * 12
    return bytes(data)


def test_a_second_run_sees_pages_that_landed_since(spark, data_root, scratch_dir):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001/feed_pages.parquet"))
    path = os.path.join(scratch_dir, "feed_pages.parquet")
    half = pages.filter("landing_id % 2 = 0")
    half.write.parquet(path)
    before = jobs.chain_heads(spark, scratch_dir).count(), jobs.feed_statistics(spark, scratch_dir).agg(F.sum("pages_visited")).first()[0]
    pages.filter("landing_id % 2 = 1").write.mode("append").parquet(path)
    after = jobs.feed_statistics(spark, scratch_dir).agg(F.sum("pages_visited")).first()[0]
    assert after == jobs.feed_statistics(spark, os.path.join(data_root, "sf0.001")).agg(F.sum("pages_visited")).first()[0]
    assert after > (before[1] or 0)


@pytest.mark.parametrize("parts", [1, 3])
def test_archive_stream_reads_files_and_folders(spark, data_root, scratch_dir, parts):
    source = os.path.join(data_root, "sf0.001/feed_archives.parquet")
    archives = spark.read.parquet(source)
    if parts == 1:
        os.symlink(source, os.path.join(scratch_dir, "feed_archives.parquet"))
    else:
        archives.repartition(parts).write.parquet(os.path.join(scratch_dir, "feed_archives.parquet"))
    seen = []
    query = (archive_stream(spark, scratch_dir).writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
             .option("checkpointLocation", os.path.join(scratch_dir, "progress")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(seen) == archives.count()


def test_times_and_dates_are_read_strictly(spark):
    texts = ["2024", "2024-03", "2024-03-01", "2024-03-01T10:00:00+01:00"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(wall_time(F.col("t")).alias("w"), xsd_date(F.col("t")).alias("d")).collect()
    assert [r.w for r in found] == [None, None, None, dt.datetime(2024, 3, 1, 10)]
    assert [r.d for r in found] == [None, None, dt.date(2024, 3, 1), dt.date(2024, 3, 1)]


def test_export_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
        row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-31 02:30:00' AS t, DATE'2024-03-31' AS d")
        assert tuple(row.select(long_date_text(F.col("t")), short_date_text(F.col("d"))).first()) == ("31/03/2024 02:30", "31/03/2024")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_nothing_may_follow_the_root_element(spark):
    pages = {"<feed></feed>": "feed", "<feed></feed>\n<!-- end --> <?p?>\n": "feed", "<feed></feed>more": "malformed", "<feed></feed><feed></feed>": "malformed"}
    found = parse_pages(spark.createDataFrame([(x,) for x in pages], "xml string"), level="links", keep_xml=True).collect()
    assert {r.xml: r.page_state for r in found} == pages


def test_replay_changes_nothing(spark, folder):
    columns = ["store", "family", "page_name", "period", "load_seq", "page_date", "xml"]
    rows = lambda df: sorted(map(str, df.select(*columns).collect()))
    assert rows(workflows.refresh_replay(spark, folder)) == rows(workflows.store_refresh_stream_job(spark, folder))


def test_compaction_keeps_the_newest_copy_of_each_recent_page(spark, folder):
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet").unionByName(spark.read.parquet(f"{folder}/source_pages.parquet")).toPandas()
    found = workflows.store_compaction(spark, folder).toPandas()
    assert not found.duplicated(["store", "family", "page_name"]).any()
    assert found.page_date.dropna().min() >= dt.date(2024, 2, 29)
    pages["period"] = pages.archive.str.extract(r"_(\d{6})\.")[0].fillna(0).astype(int)
    newest = pages.sort_values(["period", "load_seq", "member_pos", "landing_id"]).groupby(["store", "member_name"]).landing_id.last()
    assert all(newest[r.store, r.page_name] == r.landing_id for r in found.itertuples())


def test_planned_refresh_ignores_other_archives(spark, folder):
    planned = workflows.planned_refresh(spark, folder)
    merged = workflows.store_merge_job(spark, folder)
    assert planned.filter("source = 'store'").count() > 0
    assert planned.select("store", "family", "page_name").exceptAll(merged.select("store", "family", "page_name")).count() == 0


def test_supplier_shares_add_up(spark, folder):
    found = jobs.buyer_suppliers(spark, folder).toPandas()
    awards = jobs.award_rows(spark, folder).toPandas()
    assert 0 < found.awards.sum() <= len(awards)
    assert found.groupby("buyer_tax_id").share.sum().round(9).eq(1).all()
    assert (found.groupby("buyer_tax_id")["rank"].min() == 1).all()
