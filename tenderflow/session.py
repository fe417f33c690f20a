"""Session helpers: reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows up to which a side table is broadcast instead of shuffled.  The tables broadcast
# this way are narrow (page ids, positions, short names: under 100 bytes a row), so the
# limit bounds a broadcast to about 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Directory for reliable checkpoints.

    Uses the directory the session already names (``SparkContext`` or the
    ``spark.checkpoint.dir`` setting).  Only a local session without either takes
    a fresh temporary directory; on a cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tenderflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint directory for tables a job writes."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint directory and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame) -> DataFrame:
    """Materialise a narrow stage that several steps of one job read.

    It is checkpointed, not cached: Spark matches cached data by plan, so a later job
    over the same paths would get the old rows although new pages have landed since.
    """
    return cut_lineage(df)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    For wide stages: later steps read only the columns they need, nothing is computed
    twice, and a lost executor costs only the tasks it ran.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``limit``.

    The count is an action, so call this on materialised (checkpointed) or cheap
    inputs.  Larger inputs are returned unchanged and joined by shuffle.
    """
    return F.broadcast(df) if df.count() <= limit else df


def parse_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


# Tasks for each core from which uneven ones even out.  With one or a few more tasks than cores, most
# cores wait for the last.
TASKS_PER_CORE = 2


def needs_spreading(scan: DataFrame) -> bool:
    """True when a file scan yields fewer than ``TASKS_PER_CORE`` partitions for each core of the cluster.

    Parsing page text is CPU-bound.  A small table stored in a few row groups would
    parse on a few cores; a large one already has many more splits than cores.
    Call this on a plain scan (or a checkpointed table): it plans but runs nothing.
    """
    return scan.rdd.getNumPartitions() < TASKS_PER_CORE * parse_parallelism(scan.sparkSession)


def spread(df: DataFrame, *by: str, scan: DataFrame | None = None) -> DataFrame:
    """Spread ``df`` evenly over all cores when ``scan`` (default ``df``) is under-split.

    ``by`` names columns that tell rows apart.  Long texts should have them: without, Spark sorts the
    rows of each task before it deals them out, with all their text in memory.

    At scale the scan has more splits than cores and ``df`` is returned unchanged,
    so no page text is shuffled just to parse it.
    """
    if needs_spreading(scan if scan is not None else df):
        return df.repartition(TASKS_PER_CORE * parse_parallelism(df.sparkSession), *by)
    return df
