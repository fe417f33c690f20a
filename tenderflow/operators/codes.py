"""Code-to-label decoding against (list, code, label) rows.

An absent code gives NULL; a listed code gives its label (NULL when the list row
has none); an unlisted code passes through.  Code lists are small reference data:
the lookup is broadcast once its row count is checked, else shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.session import broadcast_if_small

CODE_LIST_ROW_LIMIT = 100_000


def decode(df: DataFrame, column: str, codes: DataFrame, list_name: str, out: str | None = None,
           small: bool | None = None) -> DataFrame:
    """Replace (or add as ``out``) ``column`` by its label from list ``list_name``.

    ``small`` says whether ``codes`` is known to fit the broadcast limit; when
    None its rows are counted here.
    """
    out = out or column
    lookup = (codes.filter(F.col("list") == list_name)
              .select(F.col("code").alias("_code"), F.col("label").alias("_label"), F.lit(True).alias("_hit")))
    if small is None:
        lookup = broadcast_if_small(lookup, CODE_LIST_ROW_LIMIT)
    elif small:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, df[column] == F.col("_code"), "left")
    value = (F.when(F.col(column).isNull(), F.lit(None).cast("string"))
             .when(F.col("_hit"), F.col("_label")).otherwise(F.col(column)))
    return joined.withColumn(out, value).drop("_code", "_label", "_hit")


def fits_broadcast(codes: DataFrame) -> bool:
    """One row count of all code lists, reused for every decoded column."""
    return codes.count() <= CODE_LIST_ROW_LIMIT
