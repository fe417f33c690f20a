"""Exact nearest neighbours of 64-bit codes by incremental multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, WIDTH = 4, 16

# Codes that one task indexes and queries that it answers at a time.
INDEX_ROWS, QUERY_ROWS = 16_384, 8_192


def sign_code(vector: Column) -> Column:
    """A 64-bit code of a vector: bit i is 1 if the sum of the elements i, i + 64, ... is positive.

    NULL for a NULL or empty vector; missing elements count as 0.
    """
    folded = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.aggregate(
        F.filter(vector, lambda x, at: at % 64 == i), F.lit(0.0), lambda a, x: a + F.coalesce(x.cast("double"), F.lit(0.0))))
    # A vector of 64 elements or fewer has one element for each bit.
    single = F.transform(vector, lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))
    sums = F.when(F.size(vector) <= 64, single).otherwise(folded)
    bits = F.transform(sums, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(vector) > 0, F.aggregate(bits, F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x)))


class SegmentIndex:
    """Codes listed by the value of each of their four 16-bit segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.orders, self.starts = [], []
        for s in range(SEGMENTS):
            value = self.segment(codes, s)
            self.orders.append(np.argsort(value, kind="stable"))
            self.starts.append(np.concatenate(([0], np.cumsum(np.bincount(value, minlength=1 << WIDTH)))))
        self.masks = {0: np.zeros(1, dtype=np.int64)}

    @staticmethod
    def segment(codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(s * WIDTH)) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def ring(self, radius: int) -> np.ndarray:
        """All segment values with exactly ``radius`` bits set."""
        if radius not in self.masks:
            self.masks[radius] = np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], dtype=np.int64)
        return self.masks[radius]

    def nearest(self, own: int, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest codes, ties by id, without the id ``own``.

        A code within distance d has a segment within d // 4 bits of the query's.  So after
        all values within ``radius`` were looked up, every code nearer than
        4 * (radius + 1) has been seen, and the search ends once that covers the k-th.
        """
        seen = np.zeros(len(self.codes), dtype=bool)
        seen[self.ids == own] = True
        ids, distances = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for radius in range(WIDTH + 1):
            found = []
            for s in range(SEGMENTS):
                values = self.segment(code, s) ^ self.ring(radius)
                first, last = self.starts[s][values], self.starts[s][values + 1]
                sizes = last - first
                at = np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
                rows = self.orders[s][at]
                rows = rows[~seen[rows]]
                seen[rows] = True
                found.append(rows)
            rows = np.concatenate(found)
            ids = np.concatenate((ids, self.ids[rows]))
            distances = np.concatenate((distances, np.bitwise_count(self.codes[rows] ^ code).astype(np.int64)))
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
            if len(ids) == k and distances[-1] < SEGMENTS * (radius + 1) or seen.all():
                break
        return ids, distances


RESULT = "query_id long, id long, distance int"


def nearest_codes(queries: DataFrame, table: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` codes of ``table`` nearest to each of ``queries``.

    Both have ``id`` and ``code``; rows with a NULL in either are left out.  Ties go to the
    smaller id, and a query never finds its own id.  Of rows with the same id one counts, that with the smallest code.  The table is dealt into blocks of
    bounded size by a hash of the id, each block answers the queries for itself, and the
    best of all blocks remain; equal codes are spread over blocks like any others.
    """
    once = lambda rows: rows.dropna(subset=["id", "code"]).groupBy("id").agg(F.min("code").alias("code"))
    table, queries = once(table), once(queries)
    blocks = table.count() // INDEX_ROWS + 1
    groups = queries.count() // QUERY_ROWS + 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = table.select("id", "code", part(blocks).alias("block"), each(groups).alias("group"))
    right = queries.select("id", "code", part(groups).alias("group"), each(blocks).alias("block"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        index = SegmentIndex(rows["id"].to_numpy(), rows["code"].to_numpy().view(np.uint64))
        found: dict[str, list] = {"query_id": [], "id": [], "distance": []}
        for own, code in zip(asked["id"].to_numpy(), asked["code"].to_numpy().view(np.uint64)):
            ids, distances = index.nearest(own, code, k)
            found["query_id"].append(np.full(len(ids), own))
            found["id"].append(ids)
            found["distance"].append(distances.astype(np.int32))
        kinds = {"query_id": np.int64, "id": np.int64, "distance": np.int32}
        return pa.table({c: np.concatenate([np.empty(0, kinds[c]), *v]).astype(kinds[c]) for c, v in found.items()})

    local = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return local.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
