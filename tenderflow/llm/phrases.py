"""Phrase collocations counted with weighted acyclic automata.

A run of up to five words starts at every word.  Each block of text sorts its runs and
builds an automaton of them whose arcs carry counts: the weight on a path is how often its
words stand together, so the runs count all their beginnings too.  Automata are cut by the
beginning of their paths, and those of one range of beginnings are united by adding their
weights.  Frequent paths come out, and the counts of the parts of a phrase are looked up
among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.llm.common import stored

LONGEST = 5
# Bytes of text that one automaton is built of, and runs that one range of beginnings holds, on average.
BLOCK, RANGE = 12_000_000, 2_000_000

# Nothing stands together across these characters.
BREAKS = re.compile(rb"[.,;:!?\n-\r]+")
BREAK = b"."


class CountAutomaton:
    """An acyclic automaton over word numbers, built of sorted runs of words.

    ``words`` are the labels from 1; label 0 ends a run early.  Each run adds states only
    for what follows the beginning it shares with the run before it: ``shared`` is the length of that
    beginning, ``labels`` are the new arcs of all runs one after the other, and ``weights``
    count the runs that end in each last state.
    """

    def __init__(self, words: pa.Array, shared: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        self.words, self.shared, self.labels, self.weights = words, shared, labels, weights

    @classmethod
    def build(cls, words: pa.Array, runs: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """From one column per run, in any order and with repeats."""
        order = _sorted(runs)
        runs, weights = runs[:, order], weights[order]
        new = np.ones((LONGEST, runs.shape[1]), dtype=bool)
        new[:, 1:] = np.logical_or.accumulate(runs[:, 1:] != runs[:, :-1], axis=0)
        starts = np.flatnonzero(new[-1])
        new = new[:, starts]
        return cls(words, (LONGEST - new.sum(axis=0)).astype(np.uint8), runs[:, starts].T[new.T], np.add.reduceat(weights, starts) if len(starts) else weights)

    def runs(self) -> np.ndarray:
        """The runs again, one column each."""
        tails = LONGEST - self.shared.astype(np.int64)
        ends = np.cumsum(tails)
        at = np.arange(len(tails))
        out = np.empty((LONGEST, len(tails)), dtype=np.int32)
        for k in range(LONGEST):
            # The label at depth k is that of the last run that has a state of its own there.
            owner = np.maximum.accumulate(np.where(self.shared <= k, at, 0))
            out[k] = self.labels[ends[owner] - LONGEST + k]
        return out

    def part(self, columns: np.ndarray, runs: np.ndarray) -> CountAutomaton:
        """The automaton of some of its runs, with only the words that they use."""
        chosen = runs[:, columns]
        used, labels = np.unique(np.concatenate(([0], chosen.ravel())), return_inverse=True)
        return CountAutomaton.build(self.words.take(pa.array(used[1:] - 1)), labels[1:].reshape(chosen.shape).astype(np.int32), self.weights[columns])

    @classmethod
    def union(cls, parts: list[CountAutomaton]) -> CountAutomaton:
        """One automaton with the weights of all added up."""
        words = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
        labels = np.concatenate(([0], words.indices.to_numpy().astype(np.int32) + 1))
        first = np.cumsum([0] + [len(p.words) for p in parts])
        runs = [np.where(r := p.runs(), labels[r + at], 0) for p, at in zip(parts, first)]
        return cls.build(words.dictionary, np.concatenate(runs, axis=1), np.concatenate([p.weights for p in parts]))

    def frequent(self, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 2: the paths with at least this weight, and their weights."""
        runs = self.runs()
        for k in range(2, LONGEST + 1):
            starts = np.flatnonzero(self.shared < k)
            if len(starts):
                weights = np.add.reduceat(self.weights, starts)
                good = (weights >= least) & (runs[k - 1, starts] != 0)
                yield runs[:k, starts[good]], weights[good]

    def pack(self) -> bytes:
        sink = pa.BufferOutputStream()
        arrays = [self.words, pa.array(self.shared), pa.array(self.labels.astype(np.int32)), pa.array(self.weights)]
        with pa.ipc.new_stream(sink, pa.schema([("a", pa.list_(a.type)) for a in arrays])) as out:
            out.write_batch(pa.record_batch([pa.ListArray.from_arrays([0, len(a)], a) for a in arrays], names=["a"] * len(arrays)))
        return zstandard.compress(sink.getvalue(), 1)

    @classmethod
    def unpack(cls, data: bytes) -> CountAutomaton:
        batch = pa.ipc.open_stream(zstandard.decompress(data)).read_next_batch()
        words, *numbers = [c.flatten() for c in batch.columns]
        return cls(words, *[n.to_numpy() for n in numbers])


def _sorted(runs: np.ndarray) -> np.ndarray:
    """The order of the columns of ``runs``; several labels share a key while they fit in 63 bits."""
    bits = max(1, int(runs.max(initial=0)).bit_length())
    each = 63 // bits
    keys = []
    for k in range(0, len(runs), each):
        key = np.zeros(runs.shape[1], dtype=np.int64)
        for row in runs[k:k + each]:
            key = (key << bits) | row
        keys.append(key)
    return np.lexsort(keys[::-1])


def word_numbers(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The different words of some texts, and all their words in turn as numbers from 1, with 0 at each break."""
    joined = BREAKS.sub(b" . ", b"\n".join((t or "").encode().lower() for t in texts))
    coded = pa.array(joined.split() + [BREAK], pa.binary()).dictionary_encode()
    at = coded.dictionary.index(pa.scalar(BREAK, pa.binary())).as_py()
    numbers = coded.indices.to_numpy()
    # The break gives way to the last word, so that words count from 1 without a gap.
    renamed = np.arange(1, len(coded.dictionary) + 1, dtype=np.int32)
    renamed[at + 1:] -= 1
    renamed[at] = 0
    keep = np.delete(np.arange(len(coded.dictionary)), at)
    return coded.dictionary.take(pa.array(keep)), renamed[numbers]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str | None]]]:
    """Texts by language, handed on once they fill a block."""
    held: dict[str, list] = {}
    size = 0
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"].to_pylist()):
            held.setdefault(language, []).append(text)
            size += len(text or "")
            if size >= BLOCK:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, texts in _blocks(batches):
        words, numbers = word_numbers(texts)
        counts = np.bincount(numbers, minlength=len(words) + 1)[1:]
        yield pa.record_batch([pa.array([language] * len(words), pa.string()), words.cast(pa.string()), pa.array(counts)], names=["language", "phrase", "n"])


def _automata(ranges: dict[str, int], crowded: dict[str, set[bytes]]):
    """A function from texts to packed automata, one for each range of beginnings.

    A run belongs to the range of its first word, or of its first two where the first is
    so common that its runs would crowd one range.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, texts in _blocks(batches):
            words, numbers = word_numbers(texts)
            padded = np.concatenate((numbers, np.zeros(LONGEST, dtype=np.int32)))
            starts = np.flatnonzero(numbers)
            runs = np.stack([padded[starts + k] for k in range(LONGEST)])
            for k in range(1, LONGEST):
                runs[k][runs[k - 1] == 0] = 0
            whole = CountAutomaton.build(words, runs, np.ones(len(starts), dtype=np.int64))
            names = words.to_pylist()
            hashes = np.array([0] + [xxhash.xxh64_intdigest(w) >> 1 for w in names], dtype=np.int64)
            common = np.zeros(len(names) + 1, dtype=bool)
            common[1:] = [w in crowded.get(language, ()) for w in names]
            runs = whole.runs()
            range_of = (hashes[runs[0]] ^ np.where(common[runs[0]], hashes[runs[1]] >> 7, 0)) % ranges.get(language, 1)
            order = np.argsort(range_of, kind="stable")
            edges = np.flatnonzero(np.diff(range_of[order], prepend=-1, append=-1)) if len(order) else []
            for a, b in zip(edges, edges[1:]):
                part = whole.part(order[a:b], runs)
                yield pa.record_batch([pa.array([language], pa.string()), pa.array([int(range_of[order[a]])], pa.int64()), pa.array([part.pack()], pa.binary())],
                                      names=["language", "range", "automaton"])

    return compute


def phrase_counts(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 100) -> tuple[DataFrame, DataFrame]:
    """(language, phrase, size, n) of every phrase of 1 to 5 words found ``least`` times, and (language, words): all words of each language."""
    source = docs.select(F.coalesce(F.col(f"`{language}`"), F.lit("und")).alias("language"), F.col(f"`{text}`").alias("text"))
    words = stored(source.mapInArrow(_count_words, "language string, phrase string, n long").groupBy("language", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    totals = stored(words.groupBy("language").agg(F.sum("n").alias("words")), "language-words")
    # As many entries as there are ranges, at most: a language or word takes part only if it fills one.
    ranges = {r.language: r.words // RANGE + 1 for r in totals.filter(F.col("words") >= RANGE).collect()}
    crowded: dict[str, set[bytes]] = {}
    for r in words.filter(F.col("n") >= RANGE // 4).collect():
        crowded.setdefault(r.language, set()).add(r.phrase.encode())

    def unite(parts: pa.Table) -> pa.Table:
        whole = CountAutomaton.union([CountAutomaton.unpack(a.as_py()) for a in parts["automaton"]])
        names, found, sizes, counts = whole.words.to_pylist(), [], [], []
        for paths, weights in whole.frequent(least):
            found += [b" ".join([names[i - 1] for i in path]).decode() for path in paths.T.tolist()]
            sizes += [len(paths)] * len(weights)
            counts.append(weights)
        return pa.table({"language": pa.array([parts["language"][0].as_py()] * len(found), pa.string()), "phrase": pa.array(found, pa.string()),
                         "size": pa.array(sizes, pa.int32()), "n": np.concatenate([np.empty(0, np.int64), *counts])})

    automata = source.mapInArrow(_automata(ranges, crowded), "language string, range long, automaton binary")
    phrases = automata.groupBy("language", "range").applyInArrow(unite, "language string, phrase string, size int, n long")
    single = words.filter(F.col("n") >= least).select("language", "phrase", F.lit(1).alias("size"), "n")
    return stored(phrases.unionByName(single), "phrase-counts"), totals


def _words(phrase: Column, first: int | Column, n: int | Column) -> Column:
    as_column = lambda x: F.lit(x) if isinstance(x, int) else x
    return F.array_join(F.slice(F.split(phrase, " "), as_column(first), as_column(n)), " ")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together most beyond chance.

    Phrases have 2 to 5 words and occur at least ``least`` times (``a``).  A cut after the
    first words leaves parts found ``l`` and ``r`` times; with ``n`` words in the language its score is
    ``1000 * a * n / (l * r)``, rounded down, and the cut with the lowest score counts, of equal
    ones the first.  A phrase that only occurs inside one longer phrase is left out.  Ties in
    rank go to the more frequent phrase, then by the bytes of the phrase.  Texts without
    language form the language ``und``; NULL and empty texts add nothing, and repeated rows count
    each time.
    """
    counts, totals = phrase_counts(docs, text, language, least)
    longer = counts.filter("size > 2")
    inner = (longer.select("language", "n", F.explode(F.array(_words(F.col("phrase"), 2, F.col("size") - 1), _words(F.col("phrase"), 1, F.col("size") - 1))).alias("phrase"))
             .distinct())
    # Longer phrases are never more frequent, so a count that is equal at one word more covers all lengths.
    kept = counts.filter("size > 1").join(inner, ["language", "phrase", "n"], "left_anti")
    cuts = kept.select("language", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    parts = cuts.withColumns({"left": _words(F.col("phrase"), 1, F.col("cut")), "right": _words(F.col("phrase"), F.col("cut") + 1, F.col("size") - F.col("cut"))})
    count_of = lambda part, name: counts.select("language", F.col("phrase").alias(part), F.col("n").alias(name))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (parts.join(count_of("left", "l"), ["language", "left"]).join(count_of("right", "r"), ["language", "right"])
              .join(totals.withColumnRenamed("words", "n"), "language")
              .withColumns({"over": exact("a") * 1000 * exact("n"), "under": exact("l") * exact("r")}).withColumn("score", F.expr("over div under")))
    lowest = scored.groupBy("language", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r", "n")).alias("best"))
    best = Window.partitionBy("language").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
            .select("language", "rank", "phrase", "a", "best.l", "best.r", "best.n", "best.score"))
