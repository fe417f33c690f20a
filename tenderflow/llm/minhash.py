"""Near-duplicate texts by MinHash signatures, banding, and checks on whole shingle sets.

Texts whose signatures agree in a band of minima meet in a bucket.  Pairs are never listed:
texts that meet are sent to one task, which compares the most central of them with all
others first.  That joins most of a group of copies at once, and only texts that are still
apart are compared further.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.common import row_of, stored
from tenderflow.operators.components import components

# 32 bands of 6 minima: texts with similarity 0.85 meet in no band 3 times in ten million,
# those with 0.8 six times in a hundred thousand.
BANDS, WIDTH = 32, 6
HASHES = BANDS * WIDTH
# Shingles, or sets, that are handled at a time.  What one comparing task holds, on average: shingles, and
# for each text as many as its overhead is worth.
BLOCK, HELD, OVERHEAD = 4096, 1 << 20, 256

_RANDOM = np.random.default_rng(85).integers(0, 1 << 63, (3, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS, SHIFTS, MIXERS = _RANDOM

SIGNATURE = "key binary, n long, buckets array<long>, bits array<long>"


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Hashes of the different word shingles of a text, ascending.

    Letters A-Z are lowered and words are what ASCII white space separates.  A text of fewer
    words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(1, len(words) - shingle + 1)
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(min(shingle, len(words))):
        mixed += hashes[k:k + n] * MIXERS[k]
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function ``(a * x + b) mod 2**64`` over 32-bit keys ``x``, upper half."""
    keys, least = shingles >> np.uint64(32), np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(keys), BLOCK):
        values = np.multiply.outer(FACTORS, keys[at:at + BLOCK])
        values += SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least >> np.uint64(32)


def signatures(text: Column, shingle: int) -> Column:
    """Per text: a digest of its shingle set, the set's size, its bucket in each band, and one bit of every minimum."""
    band = np.arange(BANDS, dtype=np.uint64) * MIXERS[-1]

    @F.arrow_udf(SIGNATURE)
    def compute(texts: pa.Array) -> pa.Array:
        keys, sizes, buckets, bits = [], [], [], []
        for text in texts:
            found = shingle_set(text.as_py(), shingle)
            least = minima(found)
            keys.append(xxhash.xxh3_128_digest(found.tobytes()))
            sizes.append(len(found))
            buckets.append((((least + np.uint64(1)) * MIXERS).reshape(BANDS, WIDTH).sum(axis=1) ^ band).view(np.int64))
            bits.append(np.packbits((least & np.uint64(1)).astype(bool), bitorder="little").view(np.int64))
        kinds = [pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip((keys, sizes, buckets, bits), kinds)], names=["key", "n", "buckets", "bits"])

    return compute(text)


def most_differing_bits(percent: int) -> int:
    """How many signature bits may differ between texts that share ``percent`` in 100 of their shingles.

    Bits of equal minima agree and others do so half of the time.  The limit lies six standard
    deviations above what is expected, so it turns away next to no similar texts.
    """
    p = (1 - percent / 100) / 2
    return math.ceil(HASHES * p + 6 * math.sqrt(HASHES * p * (1 - p)))


def common_shingles(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many members each of the sets ``others`` has in common with ``own``; all are sorted and have members."""
    flat = np.concatenate(others)
    hit = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
    lengths = np.array([len(s) for s in others])
    return np.add.reduceat(hit, np.cumsum(lengths) - lengths, dtype=np.int64)


def links_between(sets: list[np.ndarray], bits: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Links that join all sets which chains of similar sets join; central sets should come first.

    Signatures are verified before whole sets are.  Sets that are joined already are not
    compared any more, so a group of copies costs little more than one pass over it.
    """
    sizes, label, most = np.array([len(s) for s in sets]), np.arange(len(sets)), most_differing_bits(percent)
    left, right = [], []
    for i, own in enumerate(sets):
        rest = slice(i + 1, None)
        differing = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1)
        close = np.minimum(sizes[rest], sizes[i]) * 100 >= np.maximum(sizes[rest], sizes[i]) * percent
        open_ = i + 1 + np.flatnonzero((label[rest] != label[i]) & close & (differing <= most))
        for at in range(0, len(open_), BLOCK):
            others = open_[at:at + BLOCK]
            common = common_shingles(own, [sets[j] for j in others])
            linked = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
            merged, first = np.unique(label[linked], return_index=True)
            left += [i] * len(first)
            right += linked[first].tolist()
            label[np.isin(label, merged)] = label[i]
    return left, right


def _similar(members: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(u, v): links between texts that meet in a bucket, enough of them to join each group.

    ``members`` has the ``bucket`` and ``m`` (``crowd``, ``node``, ``n``) of each text.  The member of a
    bucket that meets most others is its centre, and texts live with the most crowded centre that they
    meet.  Each place holds what one task can; a text also visits the places of others in its
    buckets.  So a text is sent once to each place, and pairs are never listed.
    """
    centres = members.groupBy("bucket").agg(F.max("m").alias("centre"))
    homes = stored(members.join(centres, "bucket").groupBy("m").agg(F.max("centre").getField("node").alias("home"))
                   .select("m.node", "home", (F.col("m.n") + OVERHEAD).alias("weight")), "minhash-homes")
    sizes = stored(homes.groupBy("home").agg(F.sum("weight").alias("all")), "minhash-home-sizes")
    count = (sizes.agg(F.sum("all")).first()[0] or 0) // HELD + 1
    part = F.pmod(F.xxhash64("node"), F.floor(F.col("all") / HELD) + 1)
    places = stored(homes.join(sizes, "home").select("node", F.pmod(F.xxhash64("home", part), F.lit(count)).alias("place")), "minhash-places")
    placed = stored(members.select("bucket", "m.node").join(places, "node"), "minhash-placed")
    others = placed.select("bucket", F.col("place").alias("other")).distinct()
    visits = (placed.join(others, "bucket").filter("place != other")
              .select("node", F.least("place", "other").alias("low"), F.greatest("place", "other").alias("high")).distinct())
    here = places.select("node", F.col("place").alias("low"), F.col("place").alias("high"))
    crowds = members.select("m.node", "m.crowd").distinct()

    def compare(found: pa.Table) -> pa.Table:
        found = found.sort_by([("crowd", "descending"), ("node", "ascending")])
        nodes = found["node"].to_numpy()
        bits = found["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
        left, right = links_between([shingle_set(t.as_py(), shingle) for t in found["text"]], bits, percent)
        return pa.table({"u": nodes[left] if left else nodes[:0], "v": nodes[right] if right else nodes[:0]})

    return (here.unionByName(visits).join(texts.join(crowds, "node"), "node").groupBy("low", "high").applyInArrow(compare, "u long, v long"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` in ``doc``, with ``n_shingles`` and the smallest id of its group as ``component_id``.

    Two texts are linked if their sets of word shingles have at least ``percent`` in 100 of
    their union in common; a group is everything reachable through links.  Texts without words
    have an empty set and are linked with nothing, not even each other.  Repeated rows are
    copies like any others.  Rows with a NULL id are grouped too but never name a group,
    unless all its ids are NULL.
    """
    marked = stored(docs.select(row_of(docs), signatures(F.col(f"`{text}`"), shingle).alias("s"), F.monotonically_increasing_id().alias("row"))
                    .select("doc", "row", "s.*"), "minhashed")
    own = F.col(f"doc.`{id}`")
    # Equal sets are one node, named by one of their rows.
    nodes = stored(marked.filter("n > 0").groupBy("key").agg(F.min("row").alias("node"), F.min(own).alias("first"), F.first("n").alias("n"),
                                                             F.first("buckets").alias("buckets")), "minhash-nodes")
    banded = nodes.select("node", "n", F.explode("buckets").alias("bucket"))
    shared = stored(banded.join(banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"), "bucket"), "minhash-buckets")
    crowds = shared.groupBy("node").agg(F.sum("size").alias("crowd"))
    members = stored(shared.join(crowds, "node").select("bucket", F.struct("crowd", "node", "n").alias("m")), "minhash-members")
    texts = (marked.join(crowds.select(F.col("node").alias("row")), "row", "left_semi")
             .select(F.col("row").alias("node"), F.col(f"doc.`{text}`").alias("text"), "bits"))
    joined = components(stored(_similar(members, texts, shingle, percent), "minhash-links"))

    rooted = nodes.select("key", "node", "first").join(joined, "node", "left").select("key", "first", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(least, "root").select("key", "component_id"), "minhash-groups")
    alone = marked.filter("n = 0").select("doc", F.col("n").alias("n_shingles"), own.alias("component_id"))
    return marked.filter("n > 0").join(groups, "key").select("doc", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)
