"""Page chains: next links, start pages and the walk that gives every page its position.

A feed is a linked list of pages.  From the head, the walk repeatedly follows the
page's last link when its rel is ``next``, to the current copy with that name in
the same store and family.  It stops at a missing or unparsable page and before a
page already reached.

The walk is list ranking by pointer doubling: per page, the first-hit position
found so far and the page s hops ahead.  Each round offers every reached page's
position plus s, 2s and 3s to the pages that far ahead (keeping the smallest
position per page, which also ends cycles) and raises the jump to 4s.  Rounds
grow with log4 of the page count, and every round is cut from its lineage with a
reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.names import expected_head, name_period, next_name
from tenderflow.session import BROADCAST_ROW_LIMIT, cut_lineage
from tenderflow.sources.pages import next_link


def edges_of(parsed: DataFrame) -> DataFrame:
    """``next_page`` and ``page_state`` of parsed landings (``landing_id``, ``store``,
    ``family``, ``member_name``, ``page_state``, ``page``)."""
    return parsed.select("landing_id", "store", "family", F.col("member_name").alias("page_name"),
                         "page_state", next_name(next_link(F.col("page"))).alias("next_page"))


def choose_heads(copies: DataFrame, expected: Column | None = None, ignore_case: bool = False) -> DataFrame:
    """Start page per (store, family) from current copies.

    The expected head name when present (``fallback`` false), else the copy with
    the smallest (month number of its name, name).  ``expected`` defaults to the
    fixed head name of each family; a conversion of one archive can pass the
    archive's base name instead, compared ignoring case.  A grouped minimum, so a
    source with very many pages still combines map-side.
    """
    wanted = expected if expected is not None else expected_head(F.col("family"))
    name = F.col("member_name")
    is_expected = (F.lower(name) == F.lower(wanted)) if ignore_case else (name == wanted)
    is_expected = F.coalesce(is_expected, F.lit(False))
    rank = F.struct((~is_expected).alias("fallback"), name_period(name).alias("period"),
                    name.alias("head_name"), F.col("landing_id").alias("landing_id"))
    best = copies.groupBy("store", "family").agg(F.min(rank).alias("_best"))
    return best.select("store", "family", "_best.head_name", "_best.landing_id", "_best.fallback")


def resolve_edges(edges: DataFrame) -> DataFrame:
    """Page-to-page links between parseable current copies: ``src``, ``dst`` landing ids."""
    nodes = edges.filter(F.col("page_state") == "feed")
    targets = nodes.select("store", "family", F.col("page_name").alias("next_page"),
                           F.col("landing_id").alias("dst"))
    return (nodes.filter(F.col("next_page").isNotNull())
            .join(targets, ["store", "family", "next_page"])
            .select(F.col("landing_id").alias("src"), "dst"))


def _leads_to(jump: str, node: str) -> Column:
    """Join condition from a jump to the page it leads to.

    Pages near the end of a chain have no jump, in late rounds nearly all of them.  Their
    own id takes its place as join key and never matches, so they don't meet in one task.
    """
    return (F.coalesce(F.col(jump), F.col("node")) == F.col(node)) & F.col(jump).isNotNull()


def walk_chain(starts: DataFrame, links: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """First-hit position of every page reachable from a start page.

    ``starts``: ``node`` (start page ids, position 0); ``links``: ``src``, ``dst``
    with at most one link per ``src``.  Returns ``node``, ``pos``.

    One state table holds, per page, its first-hit position so far (``pos``, NULL
    while unreached) and the page s hops ahead (``jump``).  A round takes two
    doubling steps: joining the table with itself gives the pages 2s and 3s hops
    ahead, and joining that result with itself gives the page 4s hops ahead, the
    jump of the next round.  Every reached page offers ``pos + s``, ``pos + 2s``
    and ``pos + 3s`` to the pages s, 2s and 3s ahead; a grouped minimum keeps the
    first hit, which also ends cycles.  One checkpointed table per round keeps
    lineage flat.
    """
    linked = links.select(F.col("src").alias("node"), F.col("dst").alias("jump"))
    start = starts.select("node", F.lit(0).alias("pos")).distinct()
    state = cut_lineage(linked.join(start, "node", "full").select("node", "pos", "jump"))
    # Before a round with step s every page at distance below s is reached; after it,
    # every page below 4s.  A path makes at most one hop per state row (each row has one
    # outgoing link), so distances stay within the row count n, and ceil(bit_length(n) / 2)
    # rounds reach every page without an action per round to decide whether to stop.
    size = state.count()
    rounds = (size.bit_length() + 1) // 2
    # The looked-up side is one small row per page; below the limit it is broadcast,
    # above it both sides are shuffled on the page id.
    small = size <= broadcast_limit
    node_type = state.schema["jump"].dataType
    step = 1
    for _ in range(rounds):
        ahead = state.select(F.col("node").alias("_n1"), F.col("jump").alias("_j1"))
        two = (state.join(F.broadcast(ahead) if small else ahead, _leads_to("jump", "_n1"), "left")
               .select("node", "pos", "jump", F.col("_j1").alias("jump2")))
        ahead2 = two.select(F.col("node").alias("_n2"), F.col("jump").alias("_j3"), F.col("jump2").alias("_j4"))
        four = (two.join(F.broadcast(ahead2) if small else ahead2, _leads_to("jump2", "_n2"), "left")
                .select("node", "pos", "jump", "jump2", F.col("_j3").alias("jump3"), F.col("_j4").alias("jump4")))
        reached = four.filter(F.col("pos").isNotNull())
        none = F.lit(None).cast(node_type)
        offers = [reached.filter(F.col(col).isNotNull())
                  .select(F.col(col).alias("node"), (F.col("pos") + F.lit(k * step)).alias("pos"), none.alias("jump"))
                  for k, col in ((1, "jump"), (2, "jump2"), (3, "jump3"))]
        merged = four.select("node", "pos", F.col("jump4").alias("jump"))
        for offer in offers:
            merged = merged.unionByName(offer)
        state = cut_lineage(merged.groupBy("node").agg(F.min("pos").alias("pos"), F.max("jump").alias("jump")))
        step *= 4
    return state.filter(F.col("pos").isNotNull()).select("node", F.col("pos").cast("int").alias("pos"))
