"""Byte-pair encoding by speculation, and decoding.

Merging pairs one after the other is the slow part of encoding.  Here every word first gets
the longest vocabulary entries that fit from left to right.  That guess is the right
encoding exactly when no two neighbouring tokens would have been cut differently, which is
tested for all neighbours of many words at once.  Only words that fail are merged pair by
pair.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderflow.llm.common import row_of

# Chunks of text, and words, whose tokens a worker remembers before it starts afresh.
REMEMBERED = 300_000
# Characters beyond which a word is merged with a heap.
LONG_WORD = 200
# Stands for the end of a word while tokens are guessed; byte-level words have no control characters.
END = "\x01"
# Bytes of text that are encoded together.
BLOCK = 2_000_000

ENCODED = "ids array<int>, decoded string"


class Encoder:
    """Encodes words of one vocabulary file; a word ends with the vocabulary's end-of-word suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        tokenizer = Tokenizer.from_file(path)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        # Plain ASCII needs no more than lowering and the split pattern, which is quicker than the full path.
        self.plain = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.names = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        size = self.size = max(self.names) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.born = np.full(size, -1)  # rank of the merge that makes a token; -1 for single characters
        self.merged: dict[tuple[int, int], int] = {}  # rank of the merge of two tokens
        self.made: list[int] = []  # what each merge makes
        keys = np.empty(len(merges), dtype=np.int64)
        for rank, (a, b) in enumerate(merges):
            x, y, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.merged[x, y] = rank
            self.made.append(whole)
            keys[rank] = x * size + y
            if self.born[whole] < 0:
                self.left[whole], self.right[whole], self.born[whole] = x, y, rank
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        made = np.flatnonzero(self.born >= 0)
        sound = np.ones(size, dtype=bool)
        sound[made] = self.compatible(self.left[made], self.right[made], 2 * self.born[made])
        for token in made[np.argsort(self.born[made])]:
            sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        # Only entries that merging really arrives at; a guess made of others could not be verified.
        self.entries = ahocorasick.Automaton()
        self.lengths = np.zeros(size)
        for token, i in self.ids.items():
            if sound[i] and token not in self.special:
                name = token.removesuffix(self.suffix) + END if token.endswith(self.suffix) else token
                self.entries.add_word(name, i)
                self.lengths[i] = len(name)
        self.entries.make_automaton()
        # Words, and chunks of text between white space, that were encoded before.
        self.word_ids: dict[str, bytes] = {}
        self.word_texts: dict[str, str] = {}
        self.chunk_ids: dict[bytes, bytes] = {}
        self.chunk_texts: dict[bytes, str] = {}

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbouring tokens, whether merging leaves the boundary between them.

        The merges next to the boundary are undone from the last to the first.  In between,
        the two pieces that touch the boundary must not form a pair that comes earlier than
        the merge undone last.  Of equal merges the leftmost comes first, hence the odd limit
        for those on the right.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), np.iinfo(np.int64).max) if limit is None else limit.copy()
        good, open_ = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * self.size + y
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            early = (self.keys[at] == key) & (2 * self.ranks[at] < limit[open_])
            good[open_[early]] = False
            on_left = self.born[x] > self.born[y]
            last = np.maximum(self.born[x], self.born[y])
            a[open_] = np.where(on_left, self.right[x], x)
            b[open_] = np.where(on_left, y, self.left[y])
            limit[open_] = 2 * last + ~on_left
            open_ = open_[~early & (last >= 0)]
        return good

    def guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The longest usable entries from left to right in all words: the tokens, and to which word each belongs."""
        text = (END + "\n").join(words) + END
        found = np.fromiter((x for match in self.entries.iter_long(text) for x in match), dtype=np.int64).reshape(-1, 2)
        ends = np.cumsum([len(w) + 2 for w in words])
        return found[:, 1], np.searchsorted(ends, found[:, 0], side="right")

    def merge(self, word: str) -> list[int]:
        """Exact encoding: the earliest merge first, of equal ones the leftmost."""
        ids = [self.ids.get(c) for c in word[:-1]] + [self.ids.get(word[-1] + self.suffix)]
        ids = [i for i in ids if i is not None]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank, never = self.merged.get, len(self.made)
        ranks = [rank(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (first := min(ranks)) < never:
            i = ranks.index(first)
            ids[i:i + 2] = [self.made[first]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, whose time does not grow with the square of the length."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids) and (rank := self.merged.get((ids[i], ids[after[i]]))) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        for i in range(len(ids)):
            offer(i)
        while heap:
            rank, i, x, y = heapq.heappop(heap)
            j = after[i]
            if ids[i] != x or j >= len(ids) or ids[j] != y:
                continue
            ids[i], ids[j] = self.made[rank], -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Guess all words, test all neighbouring tokens, and merge the words that fail."""
        if not words:
            return []
        flat, owner = self.guess(words)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        wrong = ~self.compatible(pairs // self.size, pairs % self.size)[where]
        lengths = np.array([len(w) + 1 for w in words])
        good = np.bincount(owner, weights=self.lengths[flat], minlength=len(words)) == lengths  # nothing left uncovered
        good[owner[inner[wrong]]] = False
        tokens, bounds = flat.tolist(), np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        return [tokens[a:b] if ok else self.merge(word) for word, ok, a, b in zip(words, good.tolist(), bounds, bounds[1:])]

    def words(self, chunk: str) -> list[str]:
        """The words of a piece of text without white space; special tokens stay as they are."""
        if "<" in chunk and self.special_pattern and (pieces := self.special_pattern.split(chunk))[1:]:
            return [w for p in pieces if p for w in ([p] if p in self.special else self.words(p))]
        if chunk.isascii() and chunk.isprintable():
            return self.plain(chunk.lower())
        return [word for word, _ in self.split(self.normalize(chunk))]

    def learn(self, chunks: set[bytes]) -> None:
        """Encode chunks of text and remember their token ids and decoded text."""
        if len(self.chunk_ids) > REMEMBERED:
            self.chunk_ids.clear()
            self.chunk_texts.clear()
        if len(self.word_ids) > REMEMBERED:
            self.word_ids.clear()
            self.word_texts.clear()
        chunks = list(chunks.difference(self.chunk_ids))
        cut = [self.words(c.decode()) for c in chunks]
        for name, i in self.special.items():
            self.word_ids[name], self.word_texts[name] = array("i", [i]).tobytes(), name
        fresh = list(set().union(*cut).difference(self.word_ids))
        for word, ids in zip(fresh, self.encode_words(fresh)):
            self.word_ids[word], self.word_texts[word] = array("i", ids).tobytes(), self.decode(ids)
        ids, texts = self.word_ids.__getitem__, self.word_texts.__getitem__
        for chunk, words in zip(chunks, cut):
            self.chunk_ids[chunk] = b"".join(map(ids, words)) if len(words) != 1 else ids(words[0])
            self.chunk_texts[chunk] = " ".join(map(texts, words)) if len(words) != 1 else texts(words[0])

    def decode(self, ids: list[int]) -> str:
        """Token texts joined by spaces, word ends and special tokens included."""
        return " ".join([self.names[i] for i in ids])


def encode_blocks(encoder: Encoder, texts: pa.Array) -> Iterator[pa.Array]:
    """Encode texts in blocks of bounded size."""
    def block(cut: list[list[bytes]]) -> pa.Array:
        encoder.learn(set().union(*cut))
        ids = [b"".join(map(encoder.chunk_ids.__getitem__, chunks)) for chunks in cut]
        ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype=np.int32)),
             pa.array([" ".join(filter(None, map(encoder.chunk_texts.__getitem__, chunks))) for chunks in cut], pa.string())],
            names=["ids", "decoded"])

    held, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        held.append(data.split())
        size += len(data)
        if size >= BLOCK:
            yield block(held)
            held, size = [], 0
    yield block(held)


def encode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Every row of ``docs`` in ``doc``, with the token ``ids`` of its whole text and their decoding.

    ``path`` is a vocabulary file that every executor can open.  NULL and empty texts have
    no tokens.  The strings of special tokens in a text become those tokens.
    """
    @F.arrow_udf(ENCODED)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(path)
        for texts in batches:
            yield pa.concat_arrays(encode_blocks(encoder, texts))

    return docs.select(row_of(docs), compute(F.col(f"`{text}`")).alias("found")).select("doc", "found.*")
