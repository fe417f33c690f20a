"""Collocations against a plain count of every phrase.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tenderflow.llm import phrases


def counted_plainly(rows, least, top):
    found, words = {}, Counter()
    for text, language in rows:
        language = language or "und"
        counts = found.setdefault(language, Counter())
        for piece in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            run = re.findall(rb"[^ \t]+", piece)
            words[language] += len(run)
            counts.update(tuple(run[i:i + k]) for i in range(len(run)) for k in range(1, 6) if i + k <= len(run))
    out = []
    for language, counts in found.items():
        often = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and often[p[i:j]] == a}
        rows = []
        for p, a in often.items():
            if p not in inner:
                score, cut = min((1000 * a * words[language] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, b" ".join(p), counts[p[:cut]], counts[p[cut:]]))
        out += [(language, i + 1, p.decode(), -a, left, right, words[language], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = "the of wind house river stone moved slowly under light É日 fell near".split()
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rng.randint(0, 60)))
        rows.append((text + rng.choice(["", " New York City hall", " as Far as i know."]), rng.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", None), (" \n ", "fr"), ("go " * 3000, "en"), ("...", "xx"), ("one", "yy")] + [rows[0]] * 30


@pytest.mark.parametrize("run_range", [phrases.RANGE, 500])
def test_collocations_equal_a_plain_count(spark, monkeypatch, run_range):
    """Also with ranges so small that many automata are cut, and common words are dealt over several ranges."""
    monkeypatch.setattr(phrases, "RANGE", run_range)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    for least, top in ((20, 2000), (5, 7)):
        found = phrases.collocations(docs, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == counted_plainly(rows, least, top)


def test_a_table_without_rows_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string, language string, n long")).count() == 0


def test_automata_keep_their_runs_and_add_up():
    rng = np.random.default_rng(1)
    words = pa.array([b"a", b"b", b"c", b"d"], pa.binary())

    def automaton(n):
        runs = rng.integers(1, 5, (phrases.LONGEST, n)).astype(np.int32)
        for column, length in zip(runs.T, rng.integers(1, 6, n)):
            column[length:] = 0
        return phrases.CountAutomaton.build(words, runs, np.ones(n, dtype=np.int64)), runs

    def plain(a):
        names = [""] + [w.decode() for w in a.words.to_pylist()]
        return {"".join(names[i] for i in run): int(n) for run, n in zip(a.runs().T.tolist(), a.weights)}

    (one, first), (two, second) = automaton(300), automaton(50)
    want = Counter("".join(" abcd"[i] for i in run if i) for run in np.concatenate((first, second), axis=1).T.tolist())
    assert plain(phrases.CountAutomaton.union([phrases.CountAutomaton.unpack(one.pack()), two])) == want
