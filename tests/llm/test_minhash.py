"""Near duplicates by shingle sets against a comparison of all pairs.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from tenderflow.llm import minhash

WORDS = [a + b for a in "ka lo mi nu re so ti va".split() for b in "ba de fi go hu jo".split()]


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups_by_all_pairs(rows, size, percent):
    """Smallest id reachable from each id through links."""
    sets = {i: shingles(t, size) for i, t in rows}
    least = {i: i for i in sets}

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                least[y] = x
    return {i: (top(i), len(s)) for i, s in sets.items()}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def made_up_texts():
    rng = random.Random(11)
    texts = []
    for _ in range(25):
        base = [rng.choice(WORDS) for _ in range(rng.randint(30, 200))]
        texts += [edited(rng, base, k) for k in (0, 1, 3, 6, 10)]
    crowd = [rng.choice(WORDS) for _ in range(150)]  # many copies that are often closer to the original than to each other
    texts += [edited(rng, crowd, rng.randint(1, 7)) for _ in range(150)]
    texts += [texts[0]] * 20 + [texts[1].upper(), None, None, "", " \t\n", "one", "one", "ONE two", "one two", "é\x85 日", "go " * 5000, "go go go"]
    return list(enumerate(texts))


def test_groups_equal_those_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for size, percent in ((3, 85), (5, 80)):
        found = minhash.near_duplicates(docs, shingle=size, percent=percent).select("doc.doc_id", "component_id", "n_shingles").collect()
        assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == groups_by_all_pairs(rows, size, percent)


def test_columns_with_clashing_names_ids_without_value_and_empty_tables(spark):
    rows = [(None, "a b c d e f", 1, "x", 2), (None, "a b c d e f", 1, "x", 2), (7, "a b c d e f", 1, "y", 3), (None, "other words stand here now", 1, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, key string, component_id long")
    found = minhash.near_duplicates(docs)
    assert sorted(map(str, found.select("doc.*").collect())) == sorted(map(str, docs.collect()))
    assert sorted(str(r.component_id) for r in found.collect()) == ["7", "7", "7", "None"]
    assert minhash.near_duplicates(docs.filter(F.lit(False))).count() == 0
