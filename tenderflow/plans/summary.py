"""Run summary: successes and errors per stage, outputs and their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_outcomes(archive_checks: DataFrame, page_states: DataFrame) -> DataFrame:
    """(stage, ok, failed) from archive validation and page parse states."""
    archives = archive_checks.select(F.lit("archives").alias("stage"), F.col("accepted").alias("ok"))
    pages = page_states.select(F.lit("pages").alias("stage"), (F.col("page_state") == "feed").alias("ok"))
    both = archives.unionByName(pages)
    return both.groupBy("stage").agg(F.count_if(F.col("ok")).alias("ok"), F.count_if(~F.col("ok")).alias("failed"))


def output_sizes(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(output, files, bytes, rows) of written table folders; missing or empty outputs are flagged."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    rows = []
    for name, path in written.items():
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            rows.append((name, path, int(summary.getFileCount()), int(summary.getLength())))
        else:
            rows.append((name, path, 0, 0))
    df = spark.createDataFrame(rows, "output string, path string, files bigint, bytes bigint")
    return df.withColumn("problem", F.when(F.col("files") == 0, F.lit("missing"))
                         .when(F.col("bytes") == 0, F.lit("empty")))


def run_summary(outcomes: DataFrame, outputs: DataFrame, row_counts: DataFrame) -> DataFrame:
    """One row per stage and one per output: stage, ok, failed, rows, bytes, problem."""
    stages = outcomes.select("stage", "ok", "failed", F.lit(None).cast("bigint").alias("rows"),
                             F.lit(None).cast("bigint").alias("bytes"), F.lit(None).cast("string").alias("problem"))
    outs = (outputs.join(row_counts, "output", "left")
            .select(F.concat(F.lit("output:"), F.col("output")).alias("stage"),
                    F.when(F.col("problem").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("ok"),
                    F.when(F.col("problem").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("failed"),
                    "rows", "bytes",
                    F.when((F.col("problem").isNull()) & (F.coalesce(F.col("rows"), F.lit(0)) == 0), F.lit("no_rows"))
                    .otherwise(F.col("problem")).alias("problem")))
    return stages.unionByName(outs)
