"""The shared stages of a conversion, from landed pages to the current snapshot.

``Feed`` computes each stage lazily and once:

landings -> current copies -> heads -> next links -> chain walk -> visited pages
-> entries / tombstones -> first versions, first tombstones -> snapshot.

Only page metadata and next links take part in the walk.  Page texts meet the
visited-page table by landing id: a table within the broadcast limit is
broadcast to the texts; a larger one meets the texts after they are parsed where
they lie, so only parsed rows pruned to the level a query needs are shuffled.  A feed
over the lasting page store reads pages that were parsed when they landed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.names import last_segment
from tenderflow.functions.times import wall_time
from tenderflow.operators import changes
from tenderflow.operators.chain import choose_heads, edges_of, resolve_edges, walk_chain
from tenderflow.operators.landing import current_copies, landing_meta
from tenderflow.session import BROADCAST_ROW_LIMIT, broadcast_if_small, cut_lineage, keep, spread
from tenderflow.sources.pages import change_rows, explode_entries, explode_tombstones, parse_pages

PAGE_KEYS = ["family", "store", "source_ord", "page_pos", "landing_id"]


class Feed:
    """Stages of one conversion over a ``feed_pages``-shaped DataFrame.

    ``copies`` names the pages to walk (``landing_id``, ``store``, ``family``, ``member_name``), one
    row per page; without it the current copies are chosen among the landings.
    ``head_name`` is the name of each source's start page, compared ignoring case, instead of
    the fixed name of its family.
    With ``combined`` all sources count as one feed: they are ordered by store and family,
    and a record or deletion marker is the same record in every one of them.
    ``parsed`` reads pages that are parsed already: given a level, it returns them by ``landing_id``.
    """

    def __init__(self, feed_pages: DataFrame, copies: DataFrame | None = None, head_name: Column | None = None,
                 combined: bool = False, broadcast_limit: int = BROADCAST_ROW_LIMIT,
                 parsed: Callable[[str], DataFrame] | None = None):
        self.pages = feed_pages
        self._given_copies = copies
        self._head_name = head_name
        self._combined = combined
        self._broadcast_limit = broadcast_limit
        self._parsed_before = parsed

    # -- landing and chain ------------------------------------------------------------
    @cached_property
    def landings(self) -> DataFrame:
        return landing_meta(self.pages)

    @cached_property
    def copies(self) -> DataFrame:
        """Current copy per (store, family, member_name), metadata only, materialised."""
        if self._given_copies is not None:
            return keep(self._given_copies.select("store", "family", "member_name", "landing_id"))
        return keep(current_copies(self.landings))

    def parsed_pages(self, meta: DataFrame, level: str) -> DataFrame:
        """Pages named by ``meta`` (by landing id), parsed at ``level``, with ``meta``'s columns.

        A page table within the broadcast limit is broadcast to the page text, which
        is then parsed where it lies (spread over all cores when the scan is
        under-split).  A larger one would make the join shuffle raw page text, so
        the text is parsed first where it lies and only the parsed rows, pruned to
        ``level``, are shuffled to their positions.
        """
        if self._parsed_before is not None:
            pages = self._parsed_before(level).select("landing_id", "page_state", "page", "_payload_tokens")
            return pages.join(broadcast_if_small(meta, self._broadcast_limit), "landing_id")
        text = self.pages.select("landing_id", "xml")
        if meta.count() <= self._broadcast_limit:
            return parse_pages(spread(text.join(F.broadcast(meta), "landing_id"), "landing_id", scan=self.pages), level=level)
        return parse_pages(text, level=level).join(meta, "landing_id")

    @cached_property
    def edges(self) -> DataFrame:
        """Next page of each current copy, with its parse state (materialised)."""
        meta = self.copies.select("landing_id", "store", "family", "member_name")
        return keep(edges_of(self.parsed_pages(meta, "links")))

    @cached_property
    def heads(self) -> DataFrame:
        heads = choose_heads(self.copies, self._head_name, ignore_case=self._head_name is not None)
        # One row per source either way.
        w = Window.orderBy("store", "family") if self._combined else Window.partitionBy("family").orderBy("store")
        return keep(heads.withColumn("source_ord", (F.dense_rank().over(w) - 1).cast("int")))

    @cached_property
    def chain(self) -> DataFrame:
        """Reached pages: store, family, page_pos, page_name, landing_id, source_ord."""
        parsed_heads = self.heads.join(self.edges.filter(F.col("page_state") == "feed").select("landing_id"),
                                       "landing_id")
        reached = walk_chain(parsed_heads.select(F.col("landing_id").alias("node")), resolve_edges(self.edges),
                             self._broadcast_limit)
        meta = self.edges.select("landing_id", "store", "family", "page_name", "next_page")
        out = (reached.join(meta, reached["node"] == meta["landing_id"])
               .join(self.heads.select("store", "family", "source_ord"), ["store", "family"])
               .select("store", "family", F.col("pos").alias("page_pos"), "page_name", "landing_id",
                       "source_ord", "next_page"))
        return cut_lineage(out)

    def visited_pages(self, level: str) -> DataFrame:
        """Parsed visited pages with their position columns."""
        return self.parsed_pages(self.chain.select(*PAGE_KEYS), level)

    # -- change log ------------------------------------------------------------------
    def entries(self, level: str = "entries") -> DataFrame:
        """Every entry on a visited page, with its order and head fields."""
        ent = explode_entries(self.visited_pages(level), PAGE_KEYS)
        return ent.select(*PAGE_KEYS, "item_pos", F.col("e.id").alias("entry_id"),
                          F.get(F.col("e.link"), 0)["_href"].alias("link"),
                          F.col("e.updated").alias("updated"), "payload", "e")

    def tombstones(self) -> DataFrame:
        return explode_tombstones(self.visited_pages("entries"), PAGE_KEYS)

    def change_rows(self, level: str = "entries") -> DataFrame:
        """Tombstones and entries of visited pages in one stream, keyed by (family, key).

        ``key`` is the entry id or the tombstone ref; one parse of each page feeds both.
        """
        return change_rows(self.visited_pages(level), PAGE_KEYS, level)

    def keyed(self, level: str = "entries") -> DataFrame:
        """Per (family, key), or per key of combined sources: the first version ``v`` and the first tombstone ``t``."""
        return changes.first_by_key(self.change_rows(level), ["key"] if self._combined else ["family", "key"])

    def first_versions(self, level: str = "entries", keyed: DataFrame | None = None) -> DataFrame:
        """One row per (family, entry_id) with the first version and the tombstone that applies.

        ``keyed`` is the result of :meth:`keyed` where a job has it already.
        """
        firsts = changes.expand_first_versions(self.keyed(level) if keyed is None else keyed)
        return (firsts.withColumn("record_id", last_segment(F.col("entry_id")))
                .withColumn("updated_at", wall_time(F.col("updated"))))

    def first_tombstones(self) -> DataFrame:
        return changes.expand_first_tombstones(self.keyed("entries"))

    def snapshot(self, level: str = "full", keyed: DataFrame | None = None) -> DataFrame:
        """First versions with status, effective time and kind."""
        return changes.classify(changes.with_lifecycle(self.first_versions(level, keyed)))
