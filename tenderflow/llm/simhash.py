"""Near-duplicate texts by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.common import row_of, stored
from tenderflow.operators.components import components

BITS = 64


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """SimHash of the word shingles of a text: a bit is 1 if it is set in over half the hashes.

    Letters A-Z are lowered and words are what ASCII white space separates.  A text of
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 1 << 16):  # bounds the unpacked bits of very long texts
        block = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return compute(text)


def _long(bits: int) -> Column:
    """An unsigned 64-bit pattern as the signed literal with the same bits."""
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def close_pairs(nodes: DataFrame, distance: int, segments: int) -> DataFrame:
    """(u, v): fingerprints of different ``part`` that differ in at most ``distance`` bits.

    Fingerprints are cut into ``segments``.  Two that differ in ``distance`` bits differ in
    at most ``distance // segments`` bits of some segment, so each looks up the segment
    values in a Hamming ball of that radius and verifies the complete distance of what it
    finds.  Of the two lookups that could find a pair, only the one from the fingerprint
    that lacks the lowest differing bit is made.
    """
    radius = distance // segments
    bounds = [BITS * i // segments for i in range(segments + 1)]
    homes, balls = [], []
    for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
        width = high - low
        value = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))
        homes.append(F.struct(F.lit(k).alias("segment"), value.alias("value")))
        ball = [(sum(1 << b for b in bits), 1 << bits[0]) for r in range(1, radius + 1) for bits in combinations(range(width), r)]
        masks = F.array(*[F.struct(_long(m).alias("mask"), _long(lowest).alias("lowest")) for m, lowest in ball])
        found = F.transform(F.filter(masks, lambda m: value.bitwiseAND(m["lowest"]) == 0), lambda m: value.bitwiseXOR(m["mask"])) if ball else F.array().cast("array<long>")
        balls.append(F.transform(F.concat(F.array(value), found), lambda x: F.struct(F.lit(k).alias("segment"), x.alias("value"))))
    table = nodes.select(F.col("fp").alias("v"), F.col("part").alias("v_part"), F.inline(F.array(*homes)))
    lookups = nodes.select(F.col("fp").alias("u"), F.col("part").alias("u_part"), F.inline(F.concat(*balls)))
    return (lookups.join(table, ["segment", "value"])
            .filter((F.col("u_part") != F.col("v_part")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance))
            .select("u", "v"))


def duplicate_groups(marked: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """(fp, component_id): each distinct fingerprint with the smallest id of its group.

    ``marked`` has ``id`` and ``fp``.  Equal fingerprints are one node.  Neighbours one bit
    apart are merged first, by looking up whole fingerprints: a dense group of near copies
    is then one part already, and the second pass returns links between parts only,
    never all pairs of the group.
    """
    nodes = stored(marked.groupBy("fp").agg(F.min("id").alias("first")), "fingerprints")
    near = components(close_pairs(nodes.select("fp", F.col("fp").alias("part")), min(distance, 1), 1))
    parted = stored(nodes.join(near.withColumnRenamed("node", "fp"), "fp", "left")
                    .select("fp", "first", F.coalesce("root", "fp").alias("part")), "fingerprint-parts")
    wide = close_pairs(parted, distance, segments)
    bridges = wide.unionByName(near.select(F.col("node").alias("u"), F.col("root").alias("v")))
    linked = components(bridges).withColumnRenamed("node", "fp")
    rooted = nodes.join(linked, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return stored(rooted.join(least, "root").select("fp", "component_id"), "fingerprint-groups")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4,
                    segments: int = 3) -> DataFrame:
    """Every row of ``docs`` in ``doc``, with its fingerprint and the smallest id of its group.

    Texts belong together if a chain of fingerprints, each within ``distance`` bits of the
    next, leads from one to the other; texts without words all have fingerprint 0.  Rows
    with a NULL id are grouped too but never name a group, unless all its ids are NULL.
    """
    marked = stored(docs.select(row_of(docs), fingerprints(F.col(f"`{text}`"), shingle).alias("fp")), "fingerprinted")
    groups = duplicate_groups(marked.select(F.col(f"doc.`{id}`").alias("id"), "fp"), distance, segments)
    return marked.join(groups, "fp").select("doc", "fp", "component_id")


def keep_first(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4,
               segments: int = 3) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, columns unchanged."""
    marked = stored(docs.select(row_of(docs), fingerprints(F.col(f"`{text}`"), shingle).alias("fp"),
                                F.monotonically_increasing_id().alias("row")), "fingerprinted")
    narrow = marked.select(F.col(f"doc.`{id}`").alias("id"), "fp", "row")
    groups = duplicate_groups(narrow, distance, segments)
    firsts = (narrow.join(groups, "fp").groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("unnamed"))
              .agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")).select("first.row"))
    return marked.join(firsts, "row", "left_semi").select("doc.*")
