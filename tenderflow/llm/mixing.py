"""Mix sources to target weights.

The words of each source are packed into blocks of a fixed length.  Every output shard
draws at random how many blocks it takes from which source; the n-th block taken from a
source is found through a pseudorandom permutation of its block numbers, so a source is
used up once before any block of it comes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.llm.common import SPACES, bind, row_of, running_total, stored

WORD = r"[^\x20\x09-\x0D]+"

# Rounds of the permutation; each swaps about half of all numbers with a partner.
ROUNDS = 8


def permuted(x: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom one-to-one map of 0 .. ``size`` - 1 onto itself.

    In each round a number and its mirror image about a random centre change places or
    not, as a hash of the larger of the two decides.
    """
    def swap(x: Column, r: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(r, *seed), size) - x, size)
        return bind(mirrored, lambda y: F.when(F.xxhash64(F.greatest(x, y), r, *seed).bitwiseAND(1) == 1, y).otherwise(x))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), swap)


def targets(sizes: DataFrame, share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``, one row per source.

    The targets add up to ``share`` of all sizes and follow the weights, but none exceeds
    ``repeats`` times its source; what is cut off goes to the others by weight.  In order of
    size per weight the sources that are cut come first, which gives the level that the
    others share in one pass.
    """
    ratio = repeats * F.col("source_size") / F.col("weight")
    order = Window.orderBy(ratio, "source")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (share * total - F.coalesce(F.sum(repeats * F.col("source_size")).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = sizes.select("*", ratio.alias("_ratio"), level.alias("_level"))
    found = F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(Window.partitionBy())
    cap = repeats * F.col("source_size")
    return levelled.withColumn("_found", found).select(
        *sizes.columns, F.least(cap, F.coalesce(F.col("_found") * F.col("weight"), cap)).cast("double").alias("target"))


def cycled_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Weights dealt to the sources in turn, by code point with NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights)))))


def source_sizes(measured: DataFrame) -> DataFrame:
    return measured.groupBy("source").agg(F.sum("size").alias("source_size"))


def _before(amount: str, *keys: str) -> Column:
    """The sum of ``amount`` over the rows that come before each row by ``keys[-1]``, within the other keys."""
    order = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(order), F.lit(0))


def _owned(numbers: DataFrame, owners: DataFrame, count: str, total: int) -> DataFrame:
    """Join each ``number`` below ``total`` with its owner, as ``nth`` of the owner's numbers.

    In the order of ``of`` each owner has the next ``count`` numbers.  They are found by about
    4,096 equal stretches of numbers, so the table to join with stays small for any total.
    """
    width = max(total // 4096, 1)
    stretch = lambda number: F.floor(number / width)
    ranges = owners.withColumn("first", _before(count, "of")).filter(F.col(count) > 0)
    ranges = ranges.withColumn("stretch", F.explode(F.sequence(stretch(F.col("first")), stretch(F.col("first") + F.col(count) - 1))))
    nth = F.col("number") - F.col("first")
    return (numbers.withColumn("stretch", stretch(F.col("number"))).join(ranges, "stretch")
            .withColumn("nth", nth).filter((F.col("nth") >= 0) & (F.col("nth") < F.col(count))).drop("stretch", "first"))


def shard_slots(takes: DataFrame, shard_blocks: int) -> DataFrame:
    """Which source fills each slot of each output shard: ``shard``, ``slot``, ``of``, ``nth`` and the columns of ``takes``.

    ``takes`` is a stored table of sources ``of`` and how many blocks each ``takes``.  The counts of a
    shard are a multinomial draw with these weights.  Their sums over all shards miss the plan by about
    the square root of it, so the last slots of sources drawn too often go to those drawn too
    rarely: ``nth`` runs from 0 to ``takes`` - 1 for every source.
    """
    total = takes.agg(F.sum("takes")).first()[0] or 0
    ids = takes.sparkSession.range(total)
    drawn = ids.select(F.floor(F.col("id") / shard_blocks).alias("shard"), F.pmod(F.xxhash64("id", F.lit("source")), F.lit(total)).alias("number"))
    counts = stored(_owned(drawn, takes, "takes", total).groupBy("shard", "of").agg(F.count("*").alias("n")), "mix-draws")
    sums = takes.join(counts.groupBy("of").agg(F.sum("n").alias("drawn")), "of", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
    sums = sums.withColumns({"surplus": F.greatest(F.col("drawn") - F.col("takes"), F.lit(0)), "lack": F.greatest(F.col("takes") - F.col("drawn"), F.lit(0))})
    sums = stored(sums.withColumn("moved_before", _before("surplus", "of")), "mix-sums")
    moved = sums.agg(F.sum("surplus")).first()[0] or 0

    placed = running_total(counts, ["of"], F.col("shard"), F.col("n"), "start").withColumns(
        {"before": _before("n", "shard", "of"), "held": F.sum("n").over(Window.partitionBy("shard"))})
    placed = placed.join(sums, "of").withColumn("stay", F.greatest(F.least(F.col("takes") - F.col("start"), F.col("n")), F.lit(0)))
    slot = permuted(F.col("before") + F.col("i"), F.col("held"), F.col("shard")).alias("slot")
    kept = placed.filter("stay > 0").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("stay") - 1)))
    kept = kept.select("shard", slot, (F.col("start") + F.col("i")).alias("nth"), *takes.columns)
    rest = placed.filter("stay < n").withColumn("i", F.explode(F.sequence(F.col("stay"), F.col("n") - 1)))
    rest = rest.select("shard", slot, (F.col("moved_before") + F.col("start") + F.col("i") - F.col("takes")).alias("number"))
    given = _owned(rest, sums, "lack", moved).withColumn("nth", F.col("drawn") + F.col("nth"))
    return kept.unionByName(given.select("shard", "slot", "nth", *takes.columns))


def draw(measured: DataFrame, plan: DataFrame, block_words: int, shard_blocks: int = 1024) -> DataFrame:
    """The pieces of documents that the mix takes: row, shard, slot, first word and words.

    ``measured`` is a stored table of ``row``, ``order``, ``source`` and ``size``; ``plan`` has the
    target of each source.  A source takes as many blocks as come nearest its target; the n-th of
    them is found through a permutation of its block numbers.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    takes = stored(plan.filter("source_size > 0").select(F.xxhash64("source").alias("of"), blocks.alias("blocks"), F.round(
        F.col("target") * blocks / F.col("source_size")).cast("long").alias("takes")), "mix-counts")
    block = permuted(F.pmod("nth", "blocks"), F.col("blocks"), F.col("of"), F.floor(F.col("nth") / F.col("blocks")))
    slots = shard_slots(takes, shard_blocks).select("shard", "slot", "of", block.alias("block"))
    placed = running_total(measured.filter("size > 0").select("row", "order", "source", "size"), ["source"], F.col("order"), F.col("size"), "start")
    end = F.col("start") + F.col("size")
    pieces = (placed.select("row", F.xxhash64("source").alias("of"), "start", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
        .select("row", "of", "block", (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("first"),
                (F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)).alias("words")))
    return slots.join(pieces, ["of", "block"]).select("row", "shard", "slot", "first", "words")


def _numbered(docs: DataFrame, text: str, source: str) -> DataFrame:
    # Rows are joined by their number and packed in an order that depends on their content
    # alone, so that another run over other file splits takes the same words.
    return docs.select(row_of(docs), F.monotonically_increasing_id().alias("row"),
                       F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("order"), F.col(f"`{source}`").alias("source"),
                       F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixture(docs: DataFrame, weights: list[float], text: str = "text", source: str = "source", share: float = 1.5,
            repeats: float = 2.0, block_words: int = 128) -> DataFrame:
    """Every row of ``docs`` in ``doc`` with its size, its source's size and target, and the words taken.

    Sizes count words; NULL texts have none.  NULL is a source like any other.  Select the
    columns you need from ``docs`` first: they are written along.
    """
    measured = stored(_numbered(docs, text, source), "mix-sizes")
    plan = stored(targets(cycled_weights(source_sizes(measured), weights), share, repeats), "mix-targets")
    taken = draw(measured.drop("doc"), plan, block_words).groupBy("row").agg(F.sum("words").alias("taken"))
    return (measured.join(taken, "row", "left")
            .join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_texts(docs: DataFrame, weights: list[float], text: str = "text", source: str = "source", share: float = 1.5,
                repeats: float = 2.0, block_words: int = 1024) -> DataFrame:
    """The mixed corpus: a row per piece of a document that a block takes, as ``shard``, ``slot`` and ``doc``.

    ``doc`` has the columns of the document; its text is that of the piece, with the white
    space inside and after it as it was.  A document that fits in a block stays whole.
    """
    measured = stored(_numbered(docs, text, source), "mix-sizes")
    plan = stored(targets(cycled_weights(source_sizes(measured), weights), share, repeats), "mix-targets")
    pieces = (draw(measured.drop("doc"), plan, block_words)
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("shard", "slot", "first", "words"))).alias("pieces")))
    body = F.col(f"doc.`{text}`")

    def cut(words: Column) -> Column:
        return F.transform("pieces", lambda p: F.struct(p["shard"].alias("shard"), p["slot"].alias("slot"), F.when(
            p["words"] == F.col("size"), body).otherwise(
            F.array_join(F.slice(words, p["first"].cast("int") + 1, p["words"].cast("int")), "")).alias("text")))

    spaced = F.regexp_extract_all(body, F.lit(rf"(?:^{SPACES})?{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    return (measured.join(pieces, "row").select("doc", F.inline(bind(spaced, cut)))
            .select("shard", "slot", F.col("doc").withField(f"`{text}`", F.col("text")).alias("doc")))
