"""Which archives to fetch: first link per month, newest months, load plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_link_per_period(links: DataFrame) -> DataFrame:
    """The link with the smallest ``pos`` per (page_id, period)."""
    w = Window.partitionBy("page_id", "period").orderBy("pos")
    return (links.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("page_id", "period", "pos", "href"))


def latest_periods(firsts: DataFrame, n) -> DataFrame:
    """The ``n`` newest periods of each page, ranked from 1 for the oldest selected.

    ``n`` is an int or a Column (for example a scalar subquery).
    """
    limit = n if not isinstance(n, int) else F.lit(n)
    w_desc = Window.partitionBy("page_id").orderBy(F.col("period").desc())
    kept = firsts.withColumn("_newest", F.row_number().over(w_desc)).filter(F.col("_newest") <= limit)
    w_asc = Window.partitionBy("page_id").orderBy("period")
    return kept.select("page_id", "period", F.row_number().over(w_asc).cast("int").alias("rank"), "href")


def load_size(landings_with_family: DataFrame, months: int = 5):
    """``months`` when the page store holds no page of either family, else 1 (a scalar subquery)."""
    empty = landings_with_family.agg((F.count(F.lit(1)) == 0).alias("empty"))
    return empty.select(F.when(F.col("empty"), F.lit(months)).otherwise(F.lit(1))).scalar()


def plan_load(firsts: DataFrame, landings_with_family: DataFrame, months: int = 5) -> DataFrame:
    """Newest ``months`` archives per listing page on an empty store, else only the newest."""
    return latest_periods(firsts, load_size(landings_with_family, months))
