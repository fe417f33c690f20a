"""URL filter: listed rules first, a logistic regression on character n-grams for the rest."""

from __future__ import annotations

import csv
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm.common import row_of

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path."""

    host: str
    path: str
    allow: bool


def host(url: Column) -> Column:
    """What stands after the first ``://``, up to a slash, query or fragment; A-Z lowered."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as text and verdict; else NULL."""
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,allow:boolean>")


def ngrams(low: int = 3, high: int = 5) -> Column:
    """Character n-grams of host and path, each marked with the part that it comes from."""
    def of_length(text: Column, part: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - n + 1)
        # The function takes one argument: a second one would be the position in the array.
        grams = F.transform(starts, lambda i: F.concat(F.lit(part[0] + ":"), F.substring(text, i, F.lit(n))))
        return F.when(F.length(text) >= n, grams).otherwise(F.array().cast("array<string>"))

    def of(part: str) -> Column:
        text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
        return F.concat(*[of_length(text, part, n) for n in range(low, high + 1)])

    return F.concat(of("host"), of("path"))


def examples(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the package: invented hosts of unwanted and of ordinary sites."""
    with open(os.path.join(os.path.dirname(__file__), "labelled_urls.csv"), newline="") as file:
        rows = [(r["url"], r["allow"] == "true") for r in csv.DictReader(file)]
    return spark.createDataFrame(rows, "url string, allow boolean")


def train(labelled: DataFrame, features: int = 1 << 15, rows: int = 10_000, penalty: float = 0.001) -> PipelineModel | None:
    """Fit on a table of ``url`` and ``allow``, of which at most ``rows`` URLs are used, chosen by a hash.

    A repeated URL counts once, with the label that most of its rows have.  None if the table is empty.
    """
    sample = (labelled.dropna(subset=["url", "allow"]).select("url", F.col("allow").cast("double").alias("label"))
              .groupBy("url").agg((F.avg("label") >= 0.5).cast("double").alias("label"))
              .orderBy(F.xxhash64("url"), "url").limit(rows)
              .select("label", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).withColumn("grams", ngrams()))
    if sample.isEmpty():
        return None
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(maxIter=30, regParam=penalty, standardization=False)]).fit(sample)


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel | None, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Every row of ``pages`` in ``doc`` with ``host``, ``path``, ``rule``, ``allow`` and ``score``.

    ``score`` is the model's probability that a URL is fine.  It decides where no rule fits.
    URLs that are NULL or have no ``://`` have empty parts and are judged by the model too.
    Without a model everything that no rule blocks is allowed.
    """
    address = F.col(f"`{url}`")
    parts = pages.select(row_of(pages), host(address).alias("host"), path(address).alias("path"))
    ruled = parts.withColumn("ruled", matching_rule(rules))
    if model is None:
        scored = ruled.withColumn("score", F.lit(1.0))
    else:
        scored = model.transform(ruled.withColumn("grams", ngrams())).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc", "host", "path", F.col("ruled.rule").alias("rule"),
                         F.coalesce("ruled.allow", F.col("score") >= threshold).alias("allow"), "score")
