"""Export: display formats, feed order and writing the tables per family."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tenderflow.functions.names import FAMILIES
from tenderflow.plans.catalog import LONG_DATE, MONEY, NUMBER, SHORT_DATE
from tenderflow.plans.tables import FEED_ORDER
from tenderflow.session import cut_lineage, file_system


def money_text(x: Column) -> Column:
    """``#,##0.00 €`` rounded half up."""
    return F.when(x.isNotNull(), F.concat(F.format_number(F.round(x, 2), 2), F.lit(" €")))


def number_text(x: Column) -> Column:
    """``#,##0`` rounded half up."""
    return F.when(x.isNotNull(), F.format_number(F.round(x, 0), 0))


def short_date_text(x: Column) -> Column:
    return F.regexp_replace(x.cast("date").cast("string"), r"^(\d+)-(\d\d)-(\d\d)$", "$3/$2/$1")


def long_date_text(x: Column) -> Column:
    """``dd/MM/yyyy HH:mm`` of a wall time, rearranged from its parts so that no session time zone shifts it."""
    return F.regexp_replace(x.cast("string"), r"^(\d+)-(\d\d)-(\d\d) (\d\d:\d\d).*$", "$3/$2/$1 $4")


def format_for_export(table: DataFrame) -> DataFrame:
    """Render each column by the display format in its metadata; other columns as text."""
    cols = []
    for field in table.schema.fields:
        fmt = (field.metadata or {}).get("format")
        c = F.col(field.name)
        rendered = {MONEY: money_text, NUMBER: number_text, SHORT_DATE: short_date_text,
                    LONG_DATE: long_date_text}.get(fmt)
        cols.append((rendered(c) if rendered else c.cast("string")).alias(field.name))
    return table.select(*cols)


def in_feed_order(rows: DataFrame) -> DataFrame:
    """Number rows per family in (source, page_pos, item_pos, result_pos) order as ``export_pos``.

    The rows are range-partitioned and sorted on the full order, so no task holds a
    whole family.  Each row gets its index inside its partition; a small table of
    per-partition counts (partitions x families rows) gives each partition's offset
    within its family.  The returned rows are sorted by family and ``export_pos``.
    """
    order = ["family", "source_ord", "page_pos", "item_pos", "result_pos"]
    keys = [F.col(c).asc_nulls_first() for c in order]
    tagged = cut_lineage(rows.select(*order, "entry_id", "record_id").repartitionByRange(*keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_row", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part", "family").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("family").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets), ["_part", "family"]).withColumn(
        "export_pos", (F.col("_offset") + F.col("_row") - F.col("_first")).cast("bigint"))
    return (numbered.select("family", "export_pos", "entry_id", "record_id", "result_pos")
            .orderBy("family", "export_pos"))


def _arranged(table: DataFrame, counter: Observation | None) -> DataFrame:
    """A table in visiting order within each family, without the columns that say so; others as they are.

    Rows are range-partitioned, so part files follow each other by name, however many there are.
    ``counter`` observes ``rows`` behind that exchange: what comes before it runs twice, as ranges are sampled first.
    """
    def counted(rows: DataFrame) -> DataFrame:
        return rows if counter is None else rows.observe(counter, F.count(F.lit(1)).alias("rows"))

    if not set(FEED_ORDER) <= set(table.columns):
        return counted(table)
    keys = [F.col(c).asc_nulls_first() for c in ["family", *FEED_ORDER, "result_pos"] if c in table.columns]
    return counted(table.repartitionByRange(*keys)).sortWithinPartitions(*keys).drop(*FEED_ORDER)


def rows_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a written table with ``row_no``: their place within the family, files taken by name and read from the top."""
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("family", "_file").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("family").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("family", "_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(starts, ["family", "_file"]).withColumn("row_no", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def write_tables(tables: dict[str, DataFrame], path: str, fmt: str = "parquet", headers: bool = False,
                 families: tuple[str, ...] = FAMILIES, counters: dict[str, Observation] | None = None) -> dict[str, str]:
    """Write each table under ``path/<name>`` partitioned by family, columns in catalogue order.

    With ``headers`` (CSV only), columns are renamed to their export headers and
    rendered as text.  Every family folder of every table exists afterwards: a
    family with no rows gets an empty file that still carries the schema (Parquet)
    or the header line (CSV).  Tables with the columns of ``FEED_ORDER`` are written so that their
    files, read by name, list the rows in visiting order.  ``counters`` observe the ``rows`` of their tables while these are written.
    Returns the written folder per table.
    """
    written = {}
    for name, table in tables.items():
        out = df = _arranged(table, (counters or {}).get(name))
        if headers:
            out = format_for_export(df)
            renames = [F.col(f.name).alias((f.metadata or {}).get("header", f.name)) if f.name != "family"
                       else F.col("family") for f in df.schema.fields]
            out = out.select(*renames)
        target = f"{path.rstrip('/')}/{name}"
        _save(out.write.mode("overwrite").partitionBy("family"), target, fmt)
        spark = df.sparkSession
        for family in families:
            folder = f"{target}/family={family}"
            if not _exists(spark, folder):
                empty = spark.createDataFrame([], out.drop("family").schema)
                _save(empty.coalesce(1).write.mode("overwrite"), folder, fmt)
        written[name] = target
    return written


def _save(writer, target: str, fmt: str) -> None:
    if fmt == "csv":
        writer.option("header", "true").csv(target)
    else:
        writer.parquet(target)
