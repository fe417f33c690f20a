"""Alignment of the tokens that two tokenizers make of the same text.

Tokens are intervals of bytes.  Those of both tokenizers are sorted by where they start; a
group ends where the next start reaches the furthest end so far, so groups are the finest
pieces that both agree on.  Every token of one side is linked with every token of the
other in its group, and a pair of ids counts in how many documents it is linked.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.common import row_of, stored
from tenderflow.session import broadcast_if_small

# Word-like pieces of text whose alignment a worker remembers before it starts afresh, and
# bytes of text that are aligned together.
REMEMBERED, BLOCK = 400_000, 2_000_000

# Both tokenizers cut before a single space between visible characters, whatever stands around it.
CUT = re.compile(r"(?<=\S)(?= \S)")
UNEVEN = re.compile(r"\s\s|\s$")

# How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<int>, times array<int>"


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level vocabulary file; its special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        alphabet, special = byte_alphabet(), {t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if i not in special}
        self.bytes = {i: t for t, i in ranks.items()}
        self.encode = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PieceTokens:
    """A sentence-piece model; it puts a space before the text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        name = self.model.id_to_piece
        self.size = self.model.get_piece_size()
        self.bytes = {i: bytes([int(name(i)[1:-1], 16)]) if self.model.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(self.size)}

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def coalesce(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of each A token and each B token, where both cover the same bytes."""
    lengths = np.concatenate((a_lengths, b_lengths))
    ends = np.concatenate((np.cumsum(a_lengths), np.cumsum(b_lengths)))
    starts = ends - lengths
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), dtype=bool)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), dtype=np.int64)
    groups[order] = np.cumsum(breaks) - 1
    return groups[:len(a_lengths)], groups[len(a_lengths):]


class Aligner:
    """Aligns texts piece by piece and remembers the pieces."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteTokens(a_path), PieceTokens(b_path)
        # Per piece: token and group counts, groups as text, and its linked pairs; None where the bytes differ.
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}

    @staticmethod
    def pieces(text: str) -> list[str]:
        """Pieces of a text that both tokenizers treat alone, without the space that each begins with."""
        if UNEVEN.search(" " + text):
            return [p[1:] for p in CUT.split(" " + text)]
        return text.split(" ")

    def learn(self, pieces: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(pieces.difference(self.known))
        good, a_ids, b_ids = [], [], []
        for piece, b in zip(fresh, self.b.encode_all(fresh)):
            a, body = self.a.encode(" " + piece), (" " + piece).encode()
            if b"".join(map(self.a.bytes.__getitem__, a)) == body == b"".join(map(self.b.bytes.__getitem__, b)):
                good.append(piece)
                a_ids.append(a)
                b_ids.append(b)
            else:
                self.known[piece] = None
        if not good:
            return
        flat_a, flat_b = [x for ids in a_ids for x in ids], [x for ids in b_ids for x in ids]
        size = lambda table, ids: np.array([len(table[i]) for i in ids])
        in_a, in_b = coalesce(size(self.a.bytes, flat_a), size(self.b.bytes, flat_b))
        n = int(in_a[-1]) + 1
        first_a, first_b = (np.searchsorted(g, np.arange(n + 1)) for g in (in_a, in_b))
        # Each A token meets all B tokens of its group.
        met = np.diff(first_b)[in_a]
        partner = np.repeat(first_b[in_a] - np.cumsum(met) + met, met) + np.arange(met.sum())
        pairs = (np.repeat(np.array(flat_a), met) * self.b.size + np.array(flat_b)[partner]).astype(np.int32)
        names = [f"{','.join(map(str, flat_a[a:c]))}|{','.join(map(str, flat_b[b:d]))}" for a, c, b, d in zip(first_a.tolist(), first_a[1:].tolist(), first_b.tolist(), first_b[1:].tolist())]
        a_end = np.cumsum([len(ids) for ids in a_ids])
        group_end = np.append(in_a, n)[a_end].tolist()
        link_end = np.cumsum(met)[a_end - 1].tolist()
        group, link = 0, 0
        for piece, a, b, g, l in zip(good, a_ids, b_ids, group_end, link_end):
            self.known[piece] = len(a), len(b), g - group, ";".join(names[group:g]), pairs[link:l].tobytes()
            group, link = g, l

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """Token counts, group count, digest of the groups, and the linked pairs with how often each occurs."""
        cut = [self.pieces(t) if t else [] for t in texts]
        self.learn(set().union(*cut))
        for pieces in cut:
            found = list(map(self.known.__getitem__, pieces))
            if not found or None in found:
                yield 0, 0, 0, "", [], []
                continue
            n_a, n_b, groups, names, pairs = zip(*found)
            different, times = np.unique(np.frombuffer(b"".join(pairs), dtype=np.int32), return_counts=True)
            yield sum(n_a), sum(n_b), sum(groups), hashlib.sha256(";".join(names).encode()).hexdigest(), different, times.astype(np.int32)


def aligned(text: Column, a_path: str, b_path: str) -> Column:
    @F.arrow_udf(ALIGNED)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(a_path, b_path)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]

        def block(texts: list[str | None]) -> pa.Array:
            columns = zip(*aligner.align(texts)) if texts else [[]] * len(kinds)
            return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])

        for texts in batches:
            held, size, done = [], 0, []
            for text in texts:
                held.append(text.as_py())
                size += len(held[-1] or "")
                if size >= BLOCK:
                    done.append(block(held))
                    held, size = [], 0
            yield pa.concat_arrays([*done, block(held)])

    return compute(text)


def align(docs: DataFrame, a_path: str, b_path: str, text: str = "text") -> DataFrame:
    """Every row of ``docs`` in ``doc``, with what two tokenizers make of its text and how usual its links are.

    ``a_path`` is a byte-level vocabulary, ``b_path`` a sentence-piece model; a space is put
    before each text.  ``n_a`` and ``n_b`` count the tokens, ``n_groups`` their groups, ``groups`` is a
    SHA-256 of all groups, and ``n_links`` counts the linked tokens.  A pair of ids counts the
    rows that link it, repeated rows each: ``count_sum`` adds this up over all links, and ``n_best`` counts the
    links whose pair is the most frequent one of its A id, ties included.  Texts that are NULL or
    empty, or that a tokenizer does not give back unchanged, have zeros and no links.
    """
    size = sentencepiece.SentencePieceProcessor(model_file=b_path).get_piece_size()
    found = stored(docs.select(row_of(docs), F.monotonically_increasing_id().alias("row"), aligned(F.col(f"`{text}`"), a_path, b_path).alias("found"))
                   .select("doc", "row", "found.*"), "aligned")
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy(F.floor(F.col("pair") / size).alias("a")).agg(F.max("count").alias("highest"))
    rated = stored(counts.join(highest, F.floor(F.col("pair") / size) == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-ratings")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("n"))
    sums = (links.join(broadcast_if_small(rated), "pair").groupBy("row")
            .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return found.drop("pairs", "times").join(sums, "row", "left").select("doc", "n_a", "n_b", "n_groups", none("n_links"), none("n_best"), none("count_sum"), "groups")
