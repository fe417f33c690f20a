"""Change-log semantics: first versions, first tombstones, attaching them, lifecycle and kind.

Entry order is (source_ord, page_pos, item_pos).  Deduplication is by position
only; update times are never compared between versions.  These steps take
column names, so they work on any change log of that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.times import instant, millis_between, wall_time

# Gap from update to deletion at or beyond which a deleted record counts as archived.
ARCHIVE_AFTER_MS = 192_369_600_000


_ORDER_SQL = "struct(source_ord, page_pos, item_pos)"
_VERSION_SQL = "struct(family, store, source_ord, page_pos, item_pos, landing_id, link, updated, payload, e)"
_TOMB_SQL = "struct(family, store, source_ord, page_pos, item_pos, landing_id, `when`)"


def first_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """First version ``v`` and first tombstone ``t`` per key in one aggregation.

    ``rows`` mixes entries and tombstones (``is_tomb``) keyed by entry id or ref.
    The aggregation combines map-side, so a hot key costs one row per map task.
    """
    return rows.groupBy(*keys).agg(
        F.expr(f"min_by({_VERSION_SQL}, {_ORDER_SQL}) FILTER (WHERE NOT is_tomb)").alias("v"),
        F.expr(f"min_by({_TOMB_SQL}, {_ORDER_SQL}) FILTER (WHERE is_tomb)").alias("t"))


def earliest_by_key(firsts: DataFrame, keys: list[str]) -> DataFrame:
    """Of several results of :func:`first_by_key` over different pages, the first version and tombstone per key."""
    order = lambda side: f"struct({side}.source_ord, {side}.page_pos, {side}.item_pos)"
    return firsts.groupBy(*keys).agg(*[F.expr(f"min_by({s}, {order(s)}) FILTER (WHERE {s} IS NOT NULL)").alias(s) for s in ("v", "t")])


def expand_first_versions(keyed: DataFrame) -> DataFrame:
    """Rows of first versions with the first tombstone of their id when it applies.

    It applies when its page is visited no later than the entry's page: an earlier
    source, or the same source at the same or an earlier page (a page's tombstones
    precede its entries).  Sources share one tombstone index, as in one sequential
    read of all stores.
    """
    v, t = F.col("v"), F.col("t")
    applies = ((t["source_ord"] < v["source_ord"])
               | ((t["source_ord"] == v["source_ord"]) & (t["page_pos"] <= v["page_pos"])))
    return keyed.filter(v.isNotNull()).select(
        "v.family", F.col("key").alias("entry_id"), "v.store", "v.source_ord", "v.page_pos", "v.item_pos",
        "v.landing_id", "v.link", "v.updated", "v.payload", "v.e",
        F.when(applies, t["when"]).alias("tomb_when"), F.when(applies, t["page_pos"]).alias("tomb_page_pos"))


def expand_first_tombstones(keyed: DataFrame) -> DataFrame:
    return keyed.filter(F.col("t").isNotNull()).select(
        "t.family", F.col("key").alias("ref"), "t.store", "t.source_ord", "t.page_pos", "t.item_pos",
        "t.landing_id", F.col("t.when").alias("when"))


def lifecycle(updated: Column, when: Column, archive_after_ms: int = ARCHIVE_AFTER_MS):
    """(status, effective_at) of a record from its update time and applied tombstone time."""
    upd, gone = instant(updated), instant(when)
    deleted = upd.isNotNull() & gone.isNotNull() & (gone >= upd)
    status = (F.when(deleted & (millis_between(upd, gone) >= archive_after_ms), F.lit("ARCHIVADA"))
              .when(deleted, F.lit("ANULADA")).otherwise(F.lit("VIGENTE")))
    effective = F.when(deleted, wall_time(when)).otherwise(wall_time(updated))
    return status, effective


def with_lifecycle(df: DataFrame, archive_after_ms: int = ARCHIVE_AFTER_MS) -> DataFrame:
    status, effective = lifecycle(F.col("updated"), F.col("tomb_when"), archive_after_ms)
    return df.withColumn("status", status).withColumn("effective_at", effective)


def kind_of(payload: Column, entry: Column) -> Column:
    """``consultation`` for a market consultation; ``assignment`` when the first result
    code is exactly ``11``; else ``tender``."""
    first_code = F.get(entry["ContractFolderStatus"]["TenderResult"], 0)["ResultCode"]
    return (F.when(payload == "consultation", F.lit("consultation"))
            .when((payload == "folder") & (first_code == "11"), F.lit("assignment"))
            .otherwise(F.lit("tender")))


def classify(df: DataFrame) -> DataFrame:
    return df.withColumn("kind", kind_of(F.col("payload"), F.col("e")))
