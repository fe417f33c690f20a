"""The corpus operators against plain restatements on small tables, odd rows included.

All texts here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderflow.llm import bpe, hamming, language, licenses, mixing, quality, queries, sharding, simhash, urls, warc
from tenderflow.llm.common import running_total

# Columns named like those that operators add must neither clash nor change.
COLUMNS = "doc_id long, text string, lang string, source string, n_words long, kept string, fp long, shard int, size string"


def prose(rng, n):
    return " ".join(rng.choice("the a of wind house river stone moved slowly under over light and fell near".split()) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(12, 150)) for _ in range(60)]
    texts += [texts[0]] * 25 + [texts[1]] * 2 + [None, None, "", "  \n\t ", "word", "a b c", "x" * 5000, "é日 ß\x00\x85 ﬁ ́", "go " * 4000, "MIT License"]
    return [(i if i != 70 else None, t, rng.choice(["en", "fr", None]), rng.choice(["big", "big", "big", "b", None]), i, "k", 0, 1, "s") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def encoder_path():
    return queries.vocabulary()


def operators(path):
    return {
        "licenses": lambda d: licenses.scan(d),
        "mixing": lambda d: mixing.mixture(d, [5, 2, 1], block_words=16),
        "sharding": lambda d: sharding.shard(d),
        "quality": lambda d: quality.quality_rules(d),
        "bpe": lambda d: bpe.encode(d, path),
        "language": lambda d: language.identify(d, language.dictionaries(d)),
        "simhash": lambda d: simhash.near_duplicates(d),
    }


@pytest.mark.parametrize("name", list(operators("")))
def test_every_row_comes_back_once_and_unchanged(docs, encoder_path, name):
    found = operators(encoder_path)[name](docs)
    assert sorted(map(str, found.select("doc.*").collect())) == sorted(map(str, docs.collect()))
    assert operators(encoder_path)[name](docs.limit(0)).count() == 0


def test_running_total_orders_each_key(spark):
    df = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 2).alias("key"), "id", (F.col("id") % 7).alias("n"))
    for key, group in running_total(df, ["key"], F.col("id"), F.col("n"), "before").toPandas().groupby("key", dropna=False):
        ends = sorted(zip(group.before, group.before + group.n))
        assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]) if a[0] != a[1] and b[0] != b[1])


def test_quality_measures_match_a_plain_count(docs, rows):
    found = {str(r.doc): r for r in quality.measure(docs).collect()}
    for r in found.values():
        text = r.doc.text or ""
        words = text.translate(dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ")
        words = [w for w in words if w]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)} if len(words) < 500 else set(range(len(words)))
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_votes_separate_labelled_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01/documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01/labels.parquet")).withColumnRenamed("quality", "label")
    judged = quality.quality_rules(docs.select("doc_id", "text")).select("doc.doc_id", "kept", "base_failed").join(labels, "doc_id")
    good, bad = judged.filter("label = 1 AND NOT base_failed"), judged.filter("label = 0")
    assert good.filter("kept").count() >= 0.99 * good.count()
    assert bad.filter("kept").count() <= 0.05 * bad.count()


def test_good_texts_survive_a_rule_that_does_not_suit_them(spark):
    rng = random.Random(8)
    # Invented prose; one text in twenty is in a script without spaces, which looks like long words.
    texts = [prose(rng, 60) if i % 20 else " ".join("".join(rng.choice("山川河石風家光地空水") for _ in range(24)) + "。" for _ in range(30)) for i in range(1000)]
    noise = [" ".join(rng.choice("abcdefg") * 4 + "###" for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts + noise)), "doc_id long, text string")
    faulted = quality.measure(docs).filter((F.col("doc.doc_id") < 1000) & (quality.votes()["long_words"] == quality.BAD)).count()
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert faulted == 50 and kept == set(range(1000))


def test_license_places_follow_the_markup():
    templates = [licenses.Template("name", "mit", "MIT License"),
                 licenses.Template("grant", "x", 'free <<beginOptional>>and open<<endOptional>> for <<var;name="who";words="1-2">> use')]
    automaton = licenses.Automaton(templates)
    places = lambda text: sorted(automaton.matches(licenses.words_of(text)))
    assert places("The MIT-license, (mit\nLICENSE)!") == [(0, 1, 3), (0, 3, 5)]
    assert places("free for all use. Free and open for you all use") == [(1, 0, 4), (1, 4, 11)]
    assert places("free and for all use; free for use; mit the license; free for one two three use") == []
    with pytest.raises(ValueError):
        licenses.Automaton([licenses.Template("bad", "x", "a <<beginOptional>> b")])


# Openings that several licenses share.
PERL_TERMS = "This module is free software; you can redistribute it and/or modify it under the same terms as Perl itself."
TWO_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
ACKNOWLEDGMENT = " 3. The end-user documentation included with the redistribution, if any, must include the following acknowledgment"
NO_ENDORSEMENT = """ * Neither the name of the made-up institute nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
DISCLAIMED = """ THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
    THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""


def test_licenses_are_told_from_their_relatives(spark):
    library = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."""
    texts = {PERL_TERMS: set(), TWO_CONDITIONS: set(), TWO_CONDITIONS + ACKNOWLEDGMENT + DISCLAIMED: set(), TWO_CONDITIONS + DISCLAIMED: {"bsd"},
             TWO_CONDITIONS.replace("1.", "*").replace("2.", "*") + NO_ENDORSEMENT + DISCLAIMED: {"bsd"}, library: {"gpl"}}
    found = licenses.scan(spark.createDataFrame([(t,) for t in texts], "text string")).select("doc.text", "places", "n_words").collect()
    assert {r.text: {p.label for p in r.places} for r in found} == texts
    assert all(max(p.words for p in r.places) == r.n_words for r in found if r.places)


def test_license_names_equal_a_search_of_every_place(spark, scratch_dir):
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["MIT", "license", "Apache", "general", "public", "é", "K", "x_y"]) + rng.choice(["", ",", "\n", "-"])
                      for _ in range(rng.randrange(60))) for _ in range(200)] + [None, "", "MIT\u00a0license", "mit license" * 3]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    want = {}
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        hits = [(at, label) for at in range(len(words)) for name, label in names.items() if tuple(words[at:at + len(name)]) == name]
        starts = [at for at, _ in hits]
        want[i] = (len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in hits})))
    found = queries.license_scan(spark, scratch_dir).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == want


def test_shard_counts_are_drawn_and_add_up_to_the_plan(spark):
    plan = {11: 3000, 22: 1500, 33: 499, 44: 1, 55: 0}
    takes = spark.createDataFrame(list(plan.items()), "of bigint, takes bigint")
    found = mixing.shard_slots(takes, 50).toPandas()
    for of, n in plan.items():
        assert sorted(found[found["of"] == of].nth) == list(range(n))
    assert len(found) == 5000 and all(sorted(g.slot) == list(range(50)) for _, g in found.groupby("shard"))
    # 100 shards with 50 draws each at a chance of 0.6: the variance of the counts is near 12.
    counts = found[found["of"] == 11].groupby("shard").size()
    assert len(counts) == 100 and 6 < counts.var() < 20
    assert mixing.shard_slots(takes.filter("takes = 0"), 50).count() == 0


def test_mix_meets_its_targets(spark, docs):
    found = mixing.mixture(docs, [5, 2, 1], block_words=16).select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken").toPandas()
    assert (found.taken <= 2 * found["size"]).all()
    for _, g in found.groupby("source", dropna=False):
        assert g["size"].sum() == g.source_size.iloc[0]
        assert abs(g.taken.sum() - g.target.iloc[0]) <= 32
    again = mixing.mixture(docs.repartition(5), [5, 2, 1], block_words=16).select("doc.doc_id", "taken").toPandas()
    assert dict(zip(found.doc_id.dropna(), found.taken[found.doc_id.notna()])) == dict(zip(again.doc_id.dropna(), again.taken[again.doc_id.notna()]))
    texts = mixing.mixed_texts(docs, [5, 2, 1], block_words=16).select(F.regexp_count("doc.text", F.lit(mixing.WORD)).alias("n")).agg(F.sum("n")).first()[0]
    assert texts == found.taken.sum()


def test_targets_reshare_what_is_cut(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 1000, 2.0), ("c", 100, 1.0), (None, 0, 5.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.targets(sizes).collect()}
    assert found == pytest.approx({"a": 20.0, "b": 1445.0, "c": 200.0, None: 0.0})


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 100):
        found = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("s")).alias("x")).toPandas().x
        assert sorted(found) == list(range(n))


@pytest.mark.parametrize("shards", [3, 8])
def test_shards_are_even_and_keep_copies_together(docs, shards):
    found = sharding.shard(docs, shards=shards).select("doc.text", "shard", "slot").toPandas()
    counts = found.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(counts) == shards and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all() and (counts["nunique"] == counts["count"]).all()
    spread = found.fillna("").groupby("text").shard.agg(["count", "nunique"])
    capacity = counts["count"].min()
    assert (spread["nunique"] <= -(-spread["count"] // capacity) + (spread["count"] > capacity)).all()


def test_encoding_equals_the_library(docs, encoder_path):
    reference = Tokenizer.from_file(encoder_path)
    rng = random.Random(1)
    texts = ["".join(rng.choice("aabehrtt'’éßΣİ01!?.<|_$ ́​\xa0\x1c語🙂ﬁ") for _ in range(rng.randint(1, 40))) for _ in range(5000)]
    texts += ["<|endoftext|>a<|startoftext|></w>", "a" * 1000, "ab" * 300, None, ""]
    import pyarrow as pa
    found = pa.concat_arrays(bpe.encode_blocks(bpe.Encoder(encoder_path), pa.array(texts))).to_pylist()
    for text, row in zip(texts, found):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (row["ids"], row["decoded"]) == (ids, reference.decode(ids, skip_special_tokens=False)), text


def test_languages_of_held_out_texts(spark, data_root):
    found = queries.document_languages(spark, os.path.join(data_root, "sf0.01")).filter("held_out")
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01/documents.parquet")).select("doc_id", "lang").dropna()
    judged = found.join(labels, "doc_id")
    assert judged.filter("lang = lang_pred").count() >= 0.95 * judged.count()


def test_texts_in_an_unknown_language_are_not_accepted(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01/documents.parquet")).select("text", "lang").dropna()
    found = language.identify(docs, language.dictionaries(docs.filter("lang <> 'fr'"))).select("doc.lang", "accepted").toPandas()
    accepted = found.accepted.groupby(found.lang == "fr").mean()
    assert accepted[True] < 0.25 and accepted[False] > 0.95


def test_copies_take_one_place_in_a_dictionary(spark):
    texts = spark.range(300).select(F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    first = texts.orderBy(F.xxhash64("text")).limit(1)
    copies = first.crossJoin(spark.range(400)).select("text", "lang")
    lines = language.dictionaries(texts.unionByName(copies))["en"].decode().split("\n")
    assert len(lines) == len(set(lines)) == 256


def test_copies_take_one_place_in_the_url_sample(spark):
    pages = spark.createDataFrame([(f"http://{n}{i}.net/{i}", n == "river") for n in ("pills", "river") for i in range(30)], "url string, allow boolean")
    first = pages.orderBy(F.xxhash64("url")).limit(1)
    copies = first.crossJoin(spark.range(100)).select("url", "allow")
    model = urls.train(pages.unionByName(copies), rows=60)
    found = urls.judge(pages, [], model).select("doc.allow", F.col("allow").alias("found")).toPandas()
    assert (found.iloc[:, 0] == found.iloc[:, 1]).all()


def test_texts_without_letters_have_no_language():
    classifier = language.Classifier({"a": b"some words", "b": b"andere worte"})
    assert [classifier.classify(t, 0.0)["language"] for t in (None, "", " 12 _ !?")] == ["und"] * 3
    assert language.Classifier({}).classify("words", 0.0)["language"] == "und"


def test_archives_give_back_every_payload(spark):
    pages = [(1, "http://a/ b", "é日" * 60000), (2, "http://a/2", "same"), (3, None, "same"), (4, "u", None), (5, "u", ""), (6, "u", "WARC/1.1\r\n\r\n"),
             (7, "u", "y" * 200_000), (7, "u", "y" * 200_000), (None, "u", "same")]
    found = warc.read_pages(spark, warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    assert len(found) == len(pages)
    kinds = {(r.id, r.type, r.refers_to) for r in found}
    assert {(2, "revisit", 3), (3, "response", None), (4, "revisit", 5), (None, "response", None)} <= kinds
    for r in found:
        html = next((h or "" for i, _, h in pages if i == r.id)).encode()
        assert (r.bytes, r.digest) == (len(html), warc.digest(html))
        assert r.type == "revisit" or bytes(r.payload or b"") == html


def test_missing_segments_fail(spark):
    parts = [("response", "o", 1, None, b"ab"), ("continuation", "o", 3, 6, b"ef")]
    found = spark.createDataFrame([(t, o, o, s, n, None, None, None, b) for t, o, s, n, b in parts], warc.RECORD)
    with pytest.raises(Exception, match="segments are missing"):
        warc.reassemble(found).collect()


def test_url_rules_and_model(spark):
    rules = [urls.Rule("com", "/", True), urls.Rule("example.com", "/en/", False), urls.Rule("www.example.com", "/en/", True)]
    pages = spark.createDataFrame([("HTTP://WWW.Example.com/en/1?x",), ("http://a.example.com/en/#f",), ("http://notexample.com/en/",), ("http://x.com",),
                                   ("http://pills-shop.org/a",), ("http://river.org/a",), (None,), ("nothing",)], "url string")
    labelled = spark.createDataFrame([(f"http://{n}{i}.net/{i}", n == "river") for n in ("pills", "river") for i in range(30)], "url string, allow boolean")
    found = {r.doc.url: r for r in urls.judge(pages, rules, urls.train(labelled)).collect()}
    assert [found[u].rule for (u,) in pages.collect()] == ["www.example.com/en/", "example.com/en/", "com/", None, None, None, None, None]
    assert not found["http://pills-shop.org/a"].allow and found["http://river.org/a"].allow
    assert (found[None].host, found[None].path, found["nothing"].host) == ("", "", "")
    assert urls.judge(pages, rules, urls.train(labelled.limit(0))).filter("allow").count() == 7


def test_url_model_knows_names_it_was_not_taught(spark):
    named = urls.examples(spark).withColumn("part", F.pmod(F.xxhash64(F.regexp_replace(urls.host(F.col("url")), r"^(www|m|blog)\.|\.(example|test).*$", "")), F.lit(4)))
    found = urls.judge(named.filter("part = 0"), [], urls.train(named.filter("part > 0"))).select(F.col("doc.allow").alias("label"), "allow").toPandas()
    assert found.allow[found.label].mean() > 0.97 and (~found.allow[~found.label]).mean() > 0.6


def test_ngrams_have_the_given_lengths(spark):
    grams = spark.createDataFrame([("abc", "/")], "host string, path string").select(urls.ngrams(3, 4)).first()[0]
    assert grams == ["h:^ab", "h:abc", "h:bc$", "h:^abc", "h:abc$", "p:^/$"]


def test_nearest_codes_are_exact(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(-2**63, 2**63, 600, dtype=np.int64)
    codes[:80] = codes[0]
    table = spark.createDataFrame([(int(i), int(c)) for i, c in enumerate(codes)] + [(None, 1), (9999, None)], "id long, code long")
    found = hamming.nearest_codes(table.filter("id % 50 = 0"), table, 7).toPandas()
    ids = np.arange(600)
    for q in range(0, 600, 50):
        distance = np.bitwise_count((codes ^ codes[q]).view(np.uint64)).astype(int)
        order = [i for i in np.lexsort((ids, distance)) if i != q][:7]
        assert found[found.query_id == q].sort_values("rank").id.tolist() == order


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicate_groups_match_brute_force(spark, docs):
    marked = [(i, _plain_fingerprint(t)) for i, t in ((r.doc_id, r.text) for r in docs.collect())]
    found = simhash.near_duplicates(docs).select("doc.doc_id", "doc.text", "fp", "component_id").collect()
    assert all(r.fp % (1 << 64) == _plain_fingerprint(r.text) for r in found)
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(30)]
    for b in base[:10]:  # chains and dense groups of neighbours
        base += [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(1, 4))) for _ in range(8)]
        base += [b ^ rng.getrandbits(6) for _ in range(10)]
    rows = [(i, f - (1 << 64) if f >> 63 else f) for i, f in enumerate(base)]
    groups = {r.fp: r.component_id for r in simhash.duplicate_groups(spark.createDataFrame(rows, "id long, fp long")).collect()}
    label = list(range(len(base)))
    for _ in base:
        new = [min(label[j] for j in range(len(base)) if (base[i] ^ base[j]).bit_count() <= 4) for i in range(len(base))]
        if new == label:
            break
        label = new
    assert [groups[f] for _, f in rows] == label
    assert marked


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_first(docs)
    groups = simhash.near_duplicates(docs).select("component_id").distinct().count()
    assert kept.columns == docs.columns and kept.count() == groups
