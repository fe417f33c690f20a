"""Whole jobs: store merge, streaming refresh, conversion, export and the daily refresh."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions.names import last_segment, name_date
from tenderflow.operators import catalog as cat_ops
from tenderflow.operators.landing import current_copies, landing_meta
from tenderflow.plans import tables
from tenderflow.plans.export import rows_in_file_order, write_tables
from tenderflow.plans.feed import Feed
from tenderflow.plans.jobs import AS_OF, MONTHS, _codes, _pages, first_link_per_period, snapshot_columns
from tenderflow.plans.kept_versions import kept_versions
from tenderflow.plans.refresh import archive_candidates, content_candidates, store_candidates
from tenderflow.plans.summary import output_sizes, run_summary, stage_outcomes
from tenderflow.session import broadcast_if_small, cut_lineage, keep, stored, work_path
from tenderflow.sources.archives import archive_contents, verdicts_of
from tenderflow.sources.page_store import PageStore
from tenderflow.sources.tables import read_table
from tenderflow.streaming.refresh_stream import archive_stream, refresh_store_stream

PAGE = ["store", "family", "page_name", "period", "load_seq"]


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_archives")


def _page_store(spark: SparkSession, folder: str, base: str | None) -> PageStore:
    """The page store below ``base``, or a new one; an empty store begins with the newest copies of the landed pages.

    Superseded copies are found by their names and numbers, so their text is neither written nor rewritten later.
    """
    store = PageStore(spark, f"{base or work_path(spark, 'refresh')}/pages")
    if store.is_empty():
        store.land(store_candidates(_newest_copies(_pages(spark, folder))))
    return store


def _newest_copies(pages: DataFrame) -> DataFrame:
    newest = broadcast_if_small(keep(current_copies(landing_meta(pages)).select(F.col("landing_id").alias("newest"))))
    return pages.join(newest, F.col("landing_id").eqNullSafe(F.col("newest")), "left_semi")


def _dated(pages: DataFrame, *columns: str) -> DataFrame:
    return pages.withColumn("page_date", name_date(F.col("page_name"))).select(*PAGE, *columns, "page_date", "xml")


def store_merge_job(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Batch upsert of landed pages and valid archive members into the page store."""
    store = _page_store(spark, folder, base)
    store.merge(archive_candidates(_archives(spark, folder)))
    return store.pages().select(*PAGE, "member_pos", "source", "xml")


def _streamed_store(spark: SparkSession, folder: str, as_of: dt.date, months: int, base: str | None) -> PageStore:
    base = base or work_path(spark, "store-refresh")
    store = _page_store(spark, folder, base)
    refresh_store_stream(store, archive_stream(spark, folder), f"{base}/checkpoint", as_of, months)
    return store


def store_refresh_stream_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                             months: int = MONTHS, base: str | None = None) -> DataFrame:
    """Stream the archive table into the page store, newest copy per page name, with retention.

    ``base`` is the folder of a lasting store: with the same folder, the next run takes only
    archives that have landed since, also after a stop in between.  Without it the store is new.
    """
    return _dated(_streamed_store(spark, folder, as_of, months, base).pages(), "member_pos")


def planned_archives(archives: DataFrame, plan: DataFrame) -> DataFrame:
    """Downloads whose file name is that of a planned link, in every store."""
    names = plan.select(last_segment(F.col("href")).alias("_file")).distinct()
    return archives.join(names, last_segment(F.col("path")) == F.col("_file"), "left_semi")


def planned_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = MONTHS, base: str | None = None) -> DataFrame:
    """The page store refreshed from only those archives that the load plan names.

    With the folder of a lasting store as ``base``, its pages stay and the plan follows from them.
    """
    store = _page_store(spark, folder, base)
    plan = cat_ops.plan_load(first_link_per_period(spark, folder), store.pages(), months)
    store.merge(archive_candidates(planned_archives(_archives(spark, folder), plan)), as_of, months)
    return store.pages().select(*PAGE, "source", "xml")


def refresh_replay(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """The page store after each store's last archives arrive a second time; a replay changes nothing."""
    store = _streamed_store(spark, folder, as_of, months, None)
    archives = _archives(spark, folder)
    last = archives.groupBy("store").agg(F.max("load_seq").alias("load_seq"))
    store.merge(archive_candidates(archives.join(last, ["store", "load_seq"], "left_semi")), as_of, months)
    return _dated(store.pages())


def store_compaction(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = MONTHS, base: str | None = None) -> DataFrame:
    """Rewrite a page store without superseded and expired pages, and free their storage.

    ``base`` is the folder of an existing store; without it, a new one first takes in every landed copy.
    """
    store = PageStore(spark, f"{base or work_path(spark, 'compacted-store')}/pages")
    if store.is_empty():
        store.land(store_candidates(_pages(spark, folder).unionByName(read_table(spark, folder, "source_pages"))))
    store.compact(as_of, months)
    store.remove_superseded()
    return _dated(store.pages().withColumn("landing_id", F.col("origin")), "landing_id")


def month_ends(first: str, last: str) -> list[dt.date]:
    """The last day of each month from ``first`` to ``last`` (``yyyy-mm``)."""
    months = range(*[int(m[:4]) * 12 + int(m[5:]) + extra for m, extra in ((first, 0), (last, 1))])
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def _scheduled(spark: SparkSession, folder: str, dates: list[dt.date], months: int, base: str) -> Iterator[tuple[dt.date, PageStore]]:
    """Run the scheduled refresh for each of ``dates``; gives the page store as each run leaves it."""
    store = PageStore(spark, f"{base}/pages")
    links = cut_lineage(first_link_per_period(spark, folder))
    archives = _archives(spark, folder).unionByName(read_table(spark, folder, "named_archives"))
    for as_of in dates:
        plan = cat_ops.latest_periods(links.filter(F.col("period") <= as_of.year * 100 + as_of.month), months if store.is_empty() else 1)
        contents = stored(archive_contents(planned_archives(archives, plan)), "archive-contents")
        verdicts_of(contents).filter("NOT accepted").write.mode("overwrite").parquet(f"{base}/problems/as_of={as_of}")
        store.merge(content_candidates(contents), as_of, months)
        yield as_of, store
        store.remove_superseded()


def scheduled_runs(spark: SparkSession, folder: str, dates: list[dt.date] | None = None, months: int = MONTHS, base: str | None = None) -> DataFrame:
    """Run the scheduled refresh once for each of ``dates`` on one lasting page store; returns the store after each run.

    A run sees the listing pages as they were: links up to its own month.  It loads the newest
    ``months`` archives into an empty store, else only the newest, and then removes expired pages.
    Archives that cannot be read are listed below ``<base>/problems``, and the run goes on without them.
    """
    runs = _scheduled(spark, folder, dates or month_ends("2024-01", "2024-06"), months, base or work_path(spark, "scheduled-runs"))
    after = [stored(_dated(store.pages()).select(F.lit(as_of).alias("as_of"), "*"), "store-after-run") for as_of, store in runs]
    return reduce(DataFrame.unionByName, after)


def tenders_by_run(spark: SparkSession, folder: str, dates: list[dt.date] | None = None, months: int = MONTHS, base: str | None = None) -> DataFrame:
    """State and budget of every tender as each scheduled run leaves them, with the date ``as_of`` of the run.

    The runs are those of :func:`scheduled_runs`.  Each carries the records of the run before it on, so
    it decides only those on new or dropped pages again.
    """
    base = base or work_path(spark, "tenders-by-run")
    after = []
    for as_of, store in _scheduled(spark, folder, dates or month_ends("2024-04", "2024-06"), months, base):
        feed = _store_feed(store)
        tenders = feed.snapshot(keyed=kept_versions(feed, f"{base}/versions-by-record")).filter("kind = 'tender'")
        after.append(snapshot_columns(tenders).select(F.lit(as_of).alias("as_of"), "*"))
    return reduce(DataFrame.unionByName, after)


def _parsed_feed(pages: DataFrame, parsed: Callable[[str], DataFrame]) -> Feed:
    """``pages`` of a page store, one row for each name, as a feed; where a page came from is its id.

    ``parsed`` reads them and maybe others by level (see :meth:`tenderflow.sources.page_store.PageStore.parsed`).
    """
    named = lambda pages: (pages.withColumn("landing_id", F.concat_ws("-", "source", "origin", "member_pos"))
                           .withColumnRenamed("page_name", "member_name"))
    return Feed(named(pages), named(pages), parsed=lambda level: named(parsed(level)))


def _store_feed(store: PageStore) -> Feed:
    """The pages of a compacted store as a feed."""
    parsed = store.parsed()
    return _parsed_feed(parsed("links"), parsed)


def snapshot_after_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                           months: int = MONTHS) -> DataFrame:
    """Current tender snapshot rebuilt over the refreshed page store."""
    store = _streamed_store(spark, folder, as_of, months, None)
    return snapshot_columns(_store_feed(store).snapshot("tender_snapshot").filter(F.col("kind") == "tender"))


def refresh_changes(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """The tenders that a refresh of all landing stores adds, changes or removes.

    Taking the removed and changed tenders out of the snapshot before and putting the added and
    changed rows in gives the snapshot after.  Removed rows have NULL in all but their keys.

    Most pages belong to both snapshots.  So all are parsed when they have landed in the store, before
    it drops superseded and expired ones, and both snapshots read them from there.
    """
    pages = _pages(spark, folder).unionByName(read_table(spark, folder, "source_pages"))
    archives = _archives(spark, folder).unionByName(read_table(spark, folder, "named_archives"))
    tenders = lambda feed: snapshot_columns(feed.snapshot("tender_snapshot").filter(F.col("kind") == "tender"))
    store = PageStore(spark, work_path(spark, "changed-store"), level="tender_snapshot")
    store.land(store_candidates(_newest_copies(pages)).unionByName(archive_candidates(archives)))
    parsed = store.parsed()
    before = tenders(_parsed_feed(parsed("links").filter("source = 'store'"), parsed))
    store.compact(as_of, months)
    after = tenders(_parsed_feed(store.pages(), parsed))
    keys = ["family", "entry_id"]
    row = F.struct(*[c for c in after.columns if c not in keys])
    sides = (before.select(*keys, row.alias("old"), F.lit(None).cast(after.select(row).schema[0].dataType).alias("new"))
             .unionByName(after.select(*keys, F.lit(None).cast(before.select(row).schema[0].dataType).alias("old"), row.alias("new"))))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .select(*keys, change.alias("change"), "new.*").filter(F.col("change").isNotNull()))


def feed_conversion(spark: SparkSession, folder: str, split: bool = False,
                    kinds: tuple[str, ...] = tables.KINDS, out: str | None = None) -> DataFrame:
    """Whole conversion: landed pages to tables written per family; returns rows per table and family.

    Defaults are the command-line job's: wide layout and every kind.
    """
    snapshot = stored(Feed(_pages(spark, folder)).snapshot("full"), "snapshot")
    built = tables.build_tables(snapshot, _codes(spark, folder), split=split, kinds=kinds, ordered=True)
    target = out or work_path(spark, "conversion")
    written = write_tables(built, target)
    parts = [spark.read.parquet(path).groupBy("family").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "family", "rows", F.lit(path).alias("path"))
             for name, path in written.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def table_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every table as CSV with export headers per family; returns the header line of each table.

    Headers are written even for a table with no rows.
    """
    snapshot = stored(Feed(_pages(spark, folder)).snapshot("full"), "snapshot")
    built = tables.build_tables(snapshot, _codes(spark, folder), split=True)
    built["wide"] = tables.tenders_wide(snapshot, _codes(spark, folder))
    target = out or work_path(spark, "export")
    written = write_tables(built, target, fmt="csv", headers=True)
    rows = []
    for name, df in built.items():
        for pos, field in enumerate(df.schema.fields):
            rows.append((name, pos, field.name, (field.metadata or {}).get("header", field.name),
                         (field.metadata or {}).get("format", "text"), written[name]))
    return spark.createDataFrame(rows, "table string, pos int, column string, header string, format string, path string")


def ordered_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the four tables of each family in visiting order; returns their records as the files hold them.

    ``row_no`` counts the records of a table from the first row of its first file, by file name.
    """
    snapshot = stored(Feed(_pages(spark, folder)).snapshot("full"), "snapshot")
    written = write_tables(tables.build_tables(snapshot, _codes(spark, folder), ordered=True), out or work_path(spark, "ordered-tables"))
    parts = []
    for name, path in written.items():
        rows = rows_in_file_order(spark, path)
        lot = F.col("lot") if name == "results" else F.lit(None).cast("string")
        parts.append(rows.select("family", F.lit(name).alias("table_name"), "row_no", "record_id", "link", "effective_at", lot.alias("lot")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _summary(spark: SparkSession, outcomes: DataFrame, built: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the tables, counting their rows on the way, and summarise the run."""
    counters = {name: Observation(name) for name in built}
    written = write_tables(built, target, counters=counters)
    counts = spark.createDataFrame([(n, c.get["rows"]) for n, c in counters.items()], "output string, rows bigint")
    return run_summary(outcomes, output_sizes(spark, written), counts)


def daily_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = MONTHS,
                  out: str | None = None, base: str | None = None) -> DataFrame:
    """Scheduled job: plan loads, land archives into the page store, remove expired pages, rebuild the
    split tenders and results tables and summarise the run.

    Give every run the same ``base``: pages of archives that earlier runs loaded stay in its store,
    only the newest archive is loaded again, and only records on new or dropped pages are decided again.
    """
    base = base or work_path(spark, "daily-refresh")
    store = _page_store(spark, folder, base)
    planned = cut_lineage(cat_ops.plan_load(first_link_per_period(spark, folder), store.pages(), months))
    contents = stored(archive_contents(planned_archives(_archives(spark, folder), planned)), "archive-contents")
    store.merge(content_candidates(contents), as_of, months)
    feed = _store_feed(store)
    snapshot = feed.snapshot(keyed=kept_versions(feed, f"{base}/versions-by-record"))
    built = tables.build_tables(snapshot, _codes(spark, folder), kinds=("tender",), ordered=True)
    outcomes = stage_outcomes(verdicts_of(contents), feed.edges).unionByName(
        planned.agg(F.lit("plan").alias("stage"), F.count(F.lit(1)).alias("ok"), F.lit(0).cast("bigint").alias("failed")))
    return _summary(spark, outcomes, built, out or work_path(spark, "daily-tables"))


def run_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of a conversion run over the landing tables: stages, outputs, sizes and problems."""
    contents = stored(archive_contents(_archives(spark, folder)), "archive-contents")
    feed = Feed(_pages(spark, folder))
    built = tables.build_tables(stored(feed.snapshot("full"), "snapshot"), _codes(spark, folder), ordered=True)
    return _summary(spark, stage_outcomes(verdicts_of(contents), feed.edges), built, work_path(spark, "summary-tables"))
