"""Code lists from Genericode files: ``SimpleCodeList/Row/Value[@ColumnRef]/SimpleValue``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.schema import CODE_LIST, XML_OPTIONS

CODE_COLUMN = "code"
LABEL_COLUMN = "nombre"


def _value(values, ref: str):
    return F.get(F.filter(values, lambda v: v["_ColumnRef"] == ref), 0)["SimpleValue"]


def read_code_lists(files: DataFrame) -> DataFrame:
    """(list, code, label) rows; when a code repeats in a list the later row wins.

    ``files`` has ``list_name`` and ``xml``.  Values are kept as written.
    """
    parsed = files.select("list_name", F.from_xml("xml", CODE_LIST, XML_OPTIONS).alias("doc"))
    rows = parsed.select("list_name", F.posexplode("doc.SimpleCodeList.Row").alias("pos", "row"))
    coded = rows.select(F.col("list_name").alias("list"), "pos",
                        _value(F.col("row.Value"), CODE_COLUMN).alias("code"),
                        _value(F.col("row.Value"), LABEL_COLUMN).alias("label"))
    latest = (coded.filter(F.col("code").isNotNull()).groupBy("list", "code")
              .agg(F.max(F.struct("pos", "label")).alias("_last")))
    return latest.select("list", "code", F.col("_last.label").alias("label"))
