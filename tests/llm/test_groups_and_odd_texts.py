"""Shards that keep copies together, texts without letters, and repeated rows.  All rows are made up for the tests."""

import numpy as np
import pytest

from tenderflow.llm import hamming, language, sharding

PAIRS = [f"pair {i // 2}" for i in range(1000)]


@pytest.mark.parametrize("texts, forced", [
    (PAIRS, 4),  # shards of 125 rows: every second boundary falls inside a pair
    (PAIRS + ["one text"] * 500, 1),
    (PAIRS + ["one text"] * 500 + [f"single {i}" for i in range(77)], 1),
    (PAIRS + [f"single {i}" for i in range(50)], 0),
    ([f"group {i % 40}" for i in range(1000)] + ["x"] * 24, 7),
])
def test_no_more_groups_are_split_than_shards_force(spark, texts, forced):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = sharding.shard(docs).select("doc.text", "shard", "slot").toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == len(texts) and len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert (found.groupby("text").shard.nunique() > 1).sum() <= forced


def test_numbers_and_fractions_are_no_letters():
    classifier = language.Classifier({"en": b"the wind and the house", "de": b"der Wind und das Haus"})
    assert {classifier.classify(t, 0.0)["language"] for t in ("½ ²", "12 _ 3", "", None)} == {"und"}
    assert classifier.classify("½ the", 0.0)["language"] in ("en", "de")


def test_repeated_rows_are_found_once(spark):
    codes = np.random.default_rng(4).integers(-2**63, 2**63, 60)
    rows = [(i, int(c)) for i, c in enumerate(codes)] * 2 + [(None, 1), (99, None)]
    table = spark.createDataFrame(rows, "id long, code long")
    found = {}
    for r in sorted(hamming.nearest_codes(table.filter("id % 7 = 0"), table, k=4).collect()):
        found.setdefault(r.query_id, []).append((r.distance, r.id))
    distance = lambda a, b: bin((int(a) ^ int(b)) & (2**64 - 1)).count("1")
    assert found == {i: sorted((distance(codes[i], codes[j]), j) for j in range(60) if j != i)[:4] for i in range(0, 60, 7)}
    assert hamming.nearest_codes(table.limit(0), table, k=4).count() == 0
