"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderflow.functions.values import bind
from tenderflow.session import stored

__all__ = ["NOT_SPACE", "SPACES", "bind", "read", "row_of", "running_total", "stored", "words_of"]

# ASCII white space; everything between runs of it is a word.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Bits of a 64-bit hash that are left out of a bucket's number; 8 remain, for 256 buckets.
BUCKET_SHIFT = 56


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def words_of(text: Column) -> Column:
    """Words of a text between ASCII white space; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def row_of(docs: DataFrame) -> Column:
    """The whole input row as one struct column ``doc``, so that result columns never clash with it."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def running_total(df: DataFrame, keys: list[str], order: Column, amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same keys that come before each row.

    Rows of a key are ordered by a hash of ``order``.  Each key is dealt over hash buckets
    that are summed on their own; only one row per key and bucket meets in a second step
    that finds where each bucket starts, so a key with a large share of all rows is never
    gathered in one task.  ``df`` is read twice: pass a stored table.  Rows that tie on
    ``order`` are interchangeable and may swap places.
    """
    rank = F.xxhash64(order)
    dealt = df.withColumns({"_rank": rank, "_bucket": F.shiftrightunsigned(rank, BUCKET_SHIFT).cast("int"), "_amount": amount.cast("long")})
    totals = dealt.groupBy(*keys, "_bucket").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("_bucket").alias("_s_bucket"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_bucket").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    same = F.col("_bucket") == F.col("_s_bucket")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    joined = summed.join(starts, same, "left")
    return joined.select(*df.columns, (F.col("_within") + F.col("_start")).alias(name))
