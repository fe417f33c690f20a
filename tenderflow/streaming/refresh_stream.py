"""Streaming refresh: newly landed archives are merged into the page store.

``readStream`` over the archive table, ``trigger(availableNow=True)`` and ``foreachBatch``.
Every micro-batch unpacks its archives and lands their pages as a new version of the
store, so a batch costs what it lands.  Once all archives are in, the store is compacted and
retention applied.  A batch that is delivered again lands copies that compaction drops, so
restarts and replays change nothing and the result equals one batch over all archives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenderflow.plans.refresh import archive_candidates
from tenderflow.sources.page_store import PageStore


def refresh_store_stream(store: PageStore, archives: DataFrame, checkpoint_path: str, as_of: dt.date | str, months: int = 5) -> None:
    """Run the refresh stream until all available archives are in ``store``."""
    query = (archives.writeStream
             .foreachBatch(lambda batch, _: store.land(archive_candidates(batch)))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    store.compact(as_of, months)


def archive_stream(spark: SparkSession, folder: str, table: str = "feed_archives",
                   files_per_batch: int = 1) -> DataFrame:
    """Stream of the archive table ``<folder>/<table>*.parquet``: single files, or folders of part files."""
    path = f"{folder.rstrip('/')}/{table}*.parquet"
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))
