"""Pages for the page store, from landed pages and from downloaded archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.names import last_segment, name_period
from tenderflow.operators.landing import with_family
from tenderflow.sources.archives import members_of, unpack_archives
from tenderflow.sources.page_store import PAGE_COLUMNS


def store_candidates(feed_pages: DataFrame) -> DataFrame:
    """Landed pages with a family as rows of the page store (``source`` = ``store``)."""
    landed = feed_pages.select("landing_id", "store", "archive", "load_seq", "member_pos", "member_name", "xml")
    return with_family(landed).select(
        "store", "family", F.col("member_name").alias("page_name"), name_period(F.col("archive")).alias("period"), "load_seq",
        F.col("member_pos").cast("int").alias("member_pos"), F.lit("store").alias("source"), F.col("landing_id").alias("origin"), "xml")


def member_candidates(members: DataFrame) -> DataFrame:
    """Page members of readable archives as rows of the page store (``source`` = ``archive``)."""
    named = members.filter(F.col("error").isNull()).withColumn("page_name", last_segment(F.col("member_name")))
    return (with_family(named, "page_name").withColumn("source", F.lit("archive")).withColumn("origin", F.col("archive_id"))
            .select(*PAGE_COLUMNS))


def archive_candidates(archives: DataFrame) -> DataFrame:
    return member_candidates(unpack_archives(archives))


def content_candidates(contents: DataFrame) -> DataFrame:
    """The same from archives that were unpacked before (see :func:`tenderflow.sources.archives.archive_contents`)."""
    return member_candidates(members_of(contents))
