"""First versions and first deletion markers carried on from one refresh to the next.

A refresh puts a few pages before those that the chain had already, and drops some at its end.
For most records nothing changes but the page numbers, so only records on new or dropped pages are decided again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.operators.changes import earliest_by_key, first_by_key
from tenderflow.plans.feed import PAGE_KEYS, Feed
from tenderflow.schema import page_schema
from tenderflow.session import broadcast_if_small, cut_lineage, file_system, stored
from tenderflow.sources.pages import change_rows

KEYS = ["family", "key"]


def steady_pages(now: DataFrame, before: DataFrame) -> DataFrame:
    """The visited pages ``now``, with ``steady``: whether a page follows the same pages as ``before``.

    Pages of one chain that moved by the same number of places are still in the same order.
    Those that moved by the most common number are steady; new pages and all others are not.
    """
    was = before.select("landing_id", F.col("page_pos").alias("_was"))
    moved = now.join(was, "landing_id", "left").withColumn("_by", F.col("page_pos") - F.col("_was"))
    usual = (moved.filter("_by IS NOT NULL").groupBy("store", "family", "_by").count()
             .groupBy("store", "family").agg(F.max(F.struct("count", "_by")).getField("_by").alias("_usual")))
    return (moved.join(usual, ["store", "family"], "left")
            .select(*PAGE_KEYS, F.coalesce(F.col("_by") == F.col("_usual"), F.lit(False)).alias("steady")))


def _matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose key is (``left_semi``) or is not (``left_anti``) among ``keys``; NULL is a key like any other."""
    named = keys.toDF("_family", "_key")
    return rows.join(named, F.col("family").eqNullSafe(F.col("_family")) & F.col("key").eqNullSafe(F.col("_key")), how)


def keyed_since(feed: Feed, keyed: DataFrame, pages: DataFrame, level: str = "full") -> DataFrame:
    """What ``feed.keyed(level)`` returns, from the result ``keyed`` of an earlier run that visited ``pages``.

    Read again are pages that are not steady, and steady ones with a record whose first version or
    marker stood on a page that is not.  All other records only get their new page numbers.
    """
    now = cut_lineage(steady_pages(feed.chain.select(*PAGE_KEYS), pages))
    steady = now.filter("steady").select(*PAGE_KEYS)
    places = broadcast_if_small(steady.select("landing_id", F.struct("source_ord", "page_pos").alias("place")))
    placed, lost = keyed, F.lit(False)
    for side in ("v", "t"):
        at, first = F.col(f"_{side}"), F.col(side)
        placed = placed.join(places.toDF("_id", f"_{side}"), first["landing_id"] == F.col("_id"), "left").drop("_id")
        placed = placed.withColumn(f"_{side}_lost", first.isNotNull() & at.isNull()).withColumn(side, F.when(
            at.isNotNull(), first.withField("source_ord", at["source_ord"]).withField("page_pos", at["page_pos"])))
        lost = lost | F.col(f"_{side}_lost")
    placed = placed.select(*KEYS, "v", "t", lost.alias("lost"))

    undecided = cut_lineage(placed.filter("lost").select(*KEYS))
    held = change_rows(feed.parsed_pages(steady, "entries"), PAGE_KEYS, "entries").select("landing_id", *KEYS)
    again = _matching(held, broadcast_if_small(undecided), "left_semi").select("landing_id").distinct()
    read = now.filter("NOT steady").select(*PAGE_KEYS).unionByName(steady.join(again, "landing_id", "left_semi").select(*PAGE_KEYS))
    found = stored(first_by_key(change_rows(feed.parsed_pages(cut_lineage(read), level), PAGE_KEYS, level), KEYS), "changed-records")

    touched = broadcast_if_small(found.select(*KEYS).unionByName(undecided).distinct())
    sides = placed.select(*KEYS, "v", "t")
    decided = earliest_by_key(_matching(sides, touched, "left_semi").unionByName(found), KEYS)
    return _matching(sides, touched, "left_anti").unionByName(decided).filter("v IS NOT NULL OR t IS NOT NULL")


def kept_versions(feed: Feed, base: str) -> DataFrame:
    """First versions and markers of ``feed`` by key, carried on from the last run that kept them below ``base``.

    Each run writes a new folder with its visited pages; these are written last, so a run that stops
    halfway is passed over.  Any complete folder is a right start, and only the newest is
    read: older ones may be deleted.  Another page schema starts anew.
    """
    spark = feed.pages.sparkSession
    home = f"{base.rstrip('/')}/{hashlib.sha256(page_schema('full').encode()).hexdigest()[:16]}"
    fs, folder = file_system(spark, home)
    runs = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    complete = [r for r in runs if fs.exists(file_system(spark, f"{home}/{r}/pages/_SUCCESS")[1])]
    if complete:
        last = f"{home}/{complete[-1]}"
        keyed = keyed_since(feed, spark.read.parquet(f"{last}/keys"), spark.read.parquet(f"{last}/pages"))
    else:
        keyed = feed.keyed("full")
    number = int(runs[-1].split("-")[0]) + 1 if runs else 1
    target = f"{home}/{number:09d}-{uuid.uuid4().hex}"
    keyed.write.option("compression", "zstd").parquet(f"{target}/keys")
    feed.chain.select(*PAGE_KEYS).write.parquet(f"{target}/pages")
    return spark.read.schema(keyed.schema).parquet(f"{target}/keys")
