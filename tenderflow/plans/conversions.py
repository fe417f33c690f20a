"""Conversions beyond one landing store: archives one by one, and several sources in one output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions.names import last_segment
from tenderflow.functions.values import plain_decimal
from tenderflow.plans import tables
from tenderflow.plans.export import write_tables
from tenderflow.plans.feed import Feed
from tenderflow.plans.jobs import _codes
from tenderflow.session import stored, work_path
from tenderflow.sources.archives import unpack_archives
from tenderflow.sources.tables import read_table


def subject_and_budget() -> list[Column]:
    """First project name and net budget of the columns ``payload`` and ``e``, whatever the kind of record."""
    consultation = F.col("payload") == "consultation"
    folder, other = F.col("e.ContractFolderStatus.ProcurementProject"), F.col("e.PreliminaryMarketConsultationStatus.ProcurementProject")
    pick = lambda value: F.when(consultation, value(other)).otherwise(value(folder))
    return [pick(lambda p: F.get(p["Name"], 0)).alias("subject"),
            plain_decimal(pick(lambda p: p["BudgetAmount"]["TaxExclusiveAmount"])).alias("budget_net")]


def archive_pages(archives: DataFrame) -> DataFrame:
    """Members of each archive with a ``landing_id``, written once; an archive that cannot be unpacked has one row with its error.

    What the server announced as length plays no part: an archive counts if all of it can be read.
    """
    members = unpack_archives(archives.drop("expected_length"))
    return stored(members.withColumn("landing_id", F.monotonically_increasing_id()), "archive-pages")


def archive_conversion(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Convert each downloaded archive on its own; returns all snapshots.

    The walk begins at the page named like the archive, else at the page with the earliest month
    in its name, and sees only pages of that archive outside of folders; of a repeated name the
    last member counts.  Snapshots are written to ``<out>/snapshots``, a folder for each archive,
    and ``<out>/problems`` lists the archives that gave no record, with the reason.
    """
    archives = read_table(spark, folder, "feed_archives").unionByName(read_table(spark, folder, "named_archives"))
    pages = archive_pages(archives)
    # In the terms of a feed, each archive is a source of its own family, named like its start page.
    source = F.regexp_replace(last_segment(F.col("path")), r"(?i)\.zip$", ".atom")
    copies = (pages.filter(F.col("error").isNull() & ~F.col("member_name").contains("/"))
              .groupBy(F.col("archive_id").cast("string").alias("family"), source.alias("store"), "member_name")
              .agg(F.max_by("landing_id", "member_pos").alias("landing_id")))
    feed = Feed(pages, copies, head_name=F.col("store"))
    records = feed.snapshot("snapshot").join(feed.heads.select("family", "head_name"), "family").select(
        F.col("family").cast("bigint").alias("archive_id"), "entry_id", "head_name", "record_id", "kind", "status", "effective_at", "link",
        *subject_and_budget())
    target = out or work_path(spark, "archive-conversion")
    records.hint("rebalance", "archive_id").write.partitionBy("archive_id").parquet(f"{target}/snapshots")
    written = spark.read.schema(records.schema).parquet(f"{target}/snapshots").select(*records.columns)

    problems = (archives.select("archive_id", "path").join(written.select("archive_id").distinct(), "archive_id", "left_anti")
                .join(pages.groupBy("archive_id").agg(F.max("error").alias("error")), "archive_id", "left"))
    problems.select("archive_id", "path", F.coalesce("error", F.lit("no records")).alias("reason")).write.parquet(f"{target}/problems")
    return written


def combined_conversion(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Combine the landed sources of ``source_pages`` into one output without duplicates; returns its records.

    Sources are read in order of store and family.  The first version of a record wins, whichever
    source it comes from, and a deletion marker may stand in another source than its record.
    The output tables of all sources together are written below ``out``.
    """
    feed = Feed(read_table(spark, folder, "source_pages"), combined=True)
    snapshot = stored(feed.snapshot("full"), "combined-snapshot")
    write_tables(tables.build_tables(snapshot, _codes(spark, folder), split=False), out or work_path(spark, "combined-conversion"))
    return snapshot.select("entry_id", "source_ord", "store", "family", "record_id", "kind", "status", "effective_at", *subject_and_budget())
