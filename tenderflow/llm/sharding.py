"""Even shards that keep equal texts together, by balanced label propagation.

Documents start in shards dealt out evenly.  In each round those that share a text with
documents elsewhere ask to move to the shard where most of their copies are.  Moves are
granted up to quotas: what leaves a shard the other way, plus the room it has.  Groups that
this leaves split are then laid into the room that remains, one after the other.  Documents
without copies do not care where they are and fill the shards up at the end, so counts
differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.llm.common import row_of, running_total, stored


def _requests(cells: DataFrame, room: DataFrame) -> DataFrame:
    """(group, source, target, n): where the copies in each shard would rather be.

    They prefer the shard with the most copies of their text, one with room first, and
    never a shard that has fewer than their own.  A group has one entry per shard at most.
    """
    entry = F.struct(F.col("free").alias("free"), F.col("n").alias("n"), F.xxhash64("group", "shard").alias("tie"), F.col("shard").alias("shard"))
    groups = (cells.join(room.select("shard", (F.col("room") > 0).alias("free")), "shard")
              .groupBy("group").agg(F.collect_list(entry).alias("cells")).filter(F.size("cells") > 1))

    def better(own: Column) -> Column:
        return F.array_max(F.filter("cells", lambda e: F.struct(e["n"], e["tie"]) > F.struct(own["n"], own["tie"])))

    wishes = groups.select("group", F.explode(F.transform("cells", lambda c: F.struct(
        c["shard"].alias("source"), better(c)["shard"].alias("target"), c["n"].alias("n")))).alias("wish"))
    return wishes.select("group", "wish.*").filter("target IS NOT NULL")


def _quotas(requests: DataFrame, room: DataFrame) -> DataFrame:
    """(source, target, quota): moves granted for each pair of shards, at most one row per pair."""
    asked = requests.groupBy("source", "target").agg(F.sum("n").alias("asked"))
    back = asked.select(F.col("source").alias("target"), F.col("target").alias("source"), F.col("asked").alias("back"))
    even = F.least("asked", F.coalesce("back", F.lit(0)))
    into = Window.partitionBy("target").orderBy("source")
    paired = (asked.join(back, ["source", "target"], "left").select("source", "target", even.alias("even"), (F.col("asked") - even).alias("more"))
              .join(room.withColumnRenamed("shard", "target"), "target").withColumn("upto", F.sum("more").over(into)).withColumn("wanted", F.sum("more").over(Window.partitionBy("target"))))
    # Room is shared out in proportion; running totals are rounded, so that none of it is lost.
    share = lambda upto: F.floor(F.least("room", "wanted") * upto / F.greatest("wanted", F.lit(1)))
    extra = share(F.col("upto")) - share(F.col("upto") - F.col("more"))
    return paired.select("source", "target", (F.col("even") + extra).alias("quota"))


def propagate(cells: DataFrame, capacity: DataFrame, rounds: int) -> DataFrame:
    """Move copies between shards until nobody moves, or for ``rounds`` rounds.

    ``cells`` counts the copies ``n`` of each ``group`` in each ``shard``.  Copies of one
    text are interchangeable, so counts move and no single document has to.  Groups larger
    than a shard fill one after the other.
    """
    for _ in range(rounds):
        load = cells.groupBy("shard").agg(F.sum("n").alias("load"))
        room = stored(capacity.join(load, "shard", "left").select("shard", (F.col("capacity") - F.coalesce("load", F.lit(0))).alias("room")), "shard-room")
        requests = stored(_requests(cells, room), "shard-requests")
        turn = running_total(requests, ["source", "target"], F.col("group"), F.col("n"), "before")
        moves = stored(turn.join(_quotas(requests, room), ["source", "target"])
                       .withColumn("moved", F.least("n", F.greatest(F.lit(0), F.col("quota") - F.col("before")))).filter("moved > 0")
                       .select("group", "source", "target", "moved"), "shard-moves")
        if moves.isEmpty():
            break
        cells = stored(cells.unionByName(moves.select("group", F.col("source").alias("shard"), (-F.col("moved")).alias("n")))
                       .unionByName(moves.select("group", F.col("target").alias("shard"), F.col("moved").alias("n")))
                       .groupBy("group", "shard").agg(F.sum("n").alias("n")).filter("n > 0"), "shard-cells")
    return cells


def _laid(groups: DataFrame, room: dict[int, int]) -> DataFrame:
    """(group, shard, n): groups put one after the other into the ``room`` of the shards.

    If there is room to spare, each shard is left so much that the group at its end still fits
    in whole; else a group may be split where one shard ends and the next begins.
    """
    largest, everything = groups.agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    reduced = {s: max(0, r - max(0, largest - 1)) for s, r in room.items()}
    whole = sum(reduced.values()) >= everything
    parts, begin = [], 0
    start, n = F.col("start"), F.col("n")
    for shard, size in sorted((reduced if whole else room).items()):
        end = begin + size
        here = (F.when((start >= begin) & (start < end), n).otherwise(0) if whole
                else F.greatest(F.lit(0), F.least(start + n, F.lit(end)) - F.greatest(start, F.lit(begin))))
        parts.append(F.struct(F.lit(shard).alias("shard"), here.cast("long").alias("n")))
        begin = end
    return running_total(groups, [], F.col("group"), n, "start").select("group", F.inline(F.array(*parts))).filter("n > 0")


def _reunited(cells: DataFrame, capacity: DataFrame) -> DataFrame:
    """Cells in which no more groups are split than the sizes of the shards force.

    Groups that fit in a shard find their place first.  Those larger than a shard are split
    anyway and take what is left.  Only one number for each shard reaches the driver.
    """
    sizes = cells.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("parts"))
    full = {r.shard: r.capacity for r in capacity.collect()}
    split = stored(sizes.filter("parts > 1").select("group", "n", (F.col("n") <= min(full.values())).alias("fits")), "shard-split")
    done = stored(cells.join(split.select("group"), "group", "left_anti").select("group", "shard", "n"), "shard-whole")
    for fits in (True, False):
        load = {r.shard: r.load for r in done.groupBy("shard").agg(F.sum("n").alias("load")).collect()}
        laid = _laid(split.filter(F.col("fits") == fits).select("group", "n"), {s: c - load.get(s, 0) for s, c in full.items()})
        done = stored(done.unionByName(laid), "shard-cells")
    return done


def _place(at: Column, places: Column) -> Column:
    """The shard of the n-th document, where ``places`` lists how many each shard takes and where they begin."""
    return F.get(F.filter(places, lambda p: (at >= p["start"]) & (at < p["start"] + p["n"])), F.lit(0))["shard"]


def _places(counts: DataFrame, keys: list[str]) -> DataFrame:
    begin = Window.partitionBy(*keys).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    started = counts.withColumn("start", F.coalesce(F.sum("n").over(begin), F.lit(0)))
    return started.groupBy(*keys).agg(F.collect_list(F.struct("shard", "start", "n")).alias("places"))


def shard(docs: DataFrame, text: str = "text", shards: int = 8, rounds: int = 8) -> DataFrame:
    """Every row of ``docs`` in ``doc`` with its ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards hold equally many rows, or one more; slots count the rows of a shard from 0.
    ``size`` is the UTF-8 bytes of the text plus 1; a NULL text counts as empty.  Select
    the columns you need first: they are written along.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    measured = stored(docs.select(row_of(docs), F.monotonically_increasing_id().alias("row"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("order"), F.md5(body.cast("binary")).alias("group"),
                                  (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32")), "shard-sizes")
    total = measured.count()
    capacity = docs.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"), (
        F.lit(total // shards) + (F.col("id") < total % shards).cast("long")).alias("capacity"))
    dealt = running_total(measured.select("group", "order"), [], F.col("order"), F.lit(1), "place")
    counted = dealt.groupBy("group", F.pmod("place", F.lit(shards)).cast("int").alias("shard")).agg(F.count("*").alias("n"))
    cells = stored(counted.withColumn("all", F.sum("n").over(Window.partitionBy("group"))).filter("all > 1").drop("all"), "shard-cells")
    cells = _reunited(propagate(cells, capacity, rounds), capacity)

    load = cells.groupBy("shard").agg(F.sum("n").alias("load"))
    free = _places(capacity.join(load, "shard", "left").select("shard", (F.col("capacity") - F.coalesce("load", F.lit(0))).alias("n")), [])
    # Only keys and numbers are shuffled; the rows themselves are met again at the end.
    linked = stored(measured.select("row", "order", "group").join(stored(_places(cells, ["group"]), "shard-places"), "group", "left")
                    .withColumn("group", F.when(F.col("places").isNotNull(), F.col("group"))), "shard-links")
    ranked = running_total(linked, ["group"], F.col("order"), F.lit(1), "at")
    placed = stored(ranked.crossJoin(F.broadcast(free.withColumnRenamed("places", "free")))  # one row
                    .select("row", "order", _place(F.col("at"), F.coalesce("places", "free")).alias("shard")), "sharded")
    slotted = running_total(placed, ["shard"], F.col("order"), F.lit(1), "slot")
    return measured.join(slotted.drop("order"), "row").select("doc", "size", "text_crc32", "shard", "slot")
