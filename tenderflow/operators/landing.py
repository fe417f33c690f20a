"""Landed pages: families, current copies, repeated landings and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.names import family_of, name_date, name_period

LANDING_META = ["landing_id", "store", "archive", "load_seq", "member_pos", "member_name", "landed_at"]


def with_family(df: DataFrame, name_col: str = "member_name") -> DataFrame:
    """Add ``family`` from the file name and drop rows of no family."""
    return df.withColumn("family", family_of(F.col(name_col))).filter(F.col("family").isNotNull())


def landing_meta(feed_pages: DataFrame) -> DataFrame:
    """Landings with a family, without their page text (cheap to shuffle)."""
    return with_family(feed_pages.select(*LANDING_META))


def current_copies(landings: DataFrame, name_col: str = "member_name") -> DataFrame:
    """Newest landing per (store, family, page name).

    Newest means greatest (period of the archive name, load_seq, member_pos); the
    landing id breaks exact ties.  ``copies`` counts every landing of the name.
    """
    keys = ["store", "family", name_col]
    ranked = (landings.withColumn("period", name_period(F.col("archive")))
              .withColumn("_order", F.struct(F.col("period"), F.col("load_seq"), F.col("member_pos"),
                                             F.col("landing_id"))))
    agg = ranked.groupBy(*keys).agg(F.max("_order").alias("_best"), F.count(F.lit(1)).alias("copies"))
    return agg.select(*keys, F.col("_best.landing_id").alias("landing_id"),
                      F.col("_best.period").alias("period"), F.col("_best.load_seq").alias("load_seq"),
                      F.col("_best.member_pos").alias("member_pos"), F.col("copies"))


def duplicate_landings(landings: DataFrame) -> DataFrame:
    """Page names landed at least twice per store, with how many distinct texts they had."""
    return (landings.groupBy("store", "member_name")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.sha2(F.col("xml"), 256)).alias("distinct_contents"),
                 F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
            .filter(F.col("copies") >= 2))


def retention_cutoff(as_of: dt.date | str, months: int):
    return F.add_months(F.lit(str(as_of)).cast("date"), -months)


def retain(df: DataFrame, as_of: dt.date | str, months: int = 5, name_col: str = "member_name") -> DataFrame:
    """Keep pages whose name date is not before ``as_of`` minus ``months``; undated pages stay.

    Adds ``page_date``.  The date comes from the name only.
    """
    out = df.withColumn("page_date", name_date(F.col(name_col)))
    return out.filter(F.col("page_date").isNull() | (F.col("page_date") >= retention_cutoff(as_of, months)))
