"""A corpus pipeline: good texts in a known language, one of each group of copies, mixed by source and encoded.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written as Parquet
and read back as the ``docs`` of the next.  All but the last return the columns of the
documents table.  ``folder`` holds the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm import bpe, language, mixing, quality, simhash
from tenderflow.llm.common import read, stored
from tenderflow.llm.queries import WEIGHTS, vocabulary


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without a clear language; the labels of the others teach it."""
    found = language.identify(docs, language.dictionaries(docs))
    return found.filter("accepted").select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=4, distance=4)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out blocks of text so that the sources come to their target weights."""
    return mixing.mixed_texts(docs, WEIGHTS).select("doc.*").withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text."""
    return bpe.encode(docs, vocabulary()).select("doc.doc_id", "doc.source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_texts),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("source mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
