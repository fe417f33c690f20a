"""Token alignment against a plain walk over both token lists.  All texts are made up for the tests."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenderflow.llm import alignment, queries

ODD = ["a  b", " a", "a ", "\n a b\n", "x▁y", "a \t b", "<s> </s> <|endoftext|>", "é日本 ß\x00\x85 ﬁ ́", " a　 b", "'s 's don't  's",
       "a\x1c b c\x1c", "  ", "日", "a   b    c", None, "", "x" * 3000 + " y", "\U0001d4b3 \U0001f389\U0001f389 a", "a b", "a b"]


def made_up_texts():
    rng = random.Random(2)
    parts = ["tion", "Wind", "house", "ß", "über", "12", "3.5", "don't", "---", "niño", "x"]
    return ODD + ["".join(rng.choice(parts) + rng.choice([" ", " ", "", ".\n", ", "]) for _ in range(rng.randint(1, 80))) for _ in range(60)]


def aligned_plainly(texts, a_path, b_path):
    a_model, b_model = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    a_model.no_truncation()
    a_model.no_padding()
    alphabet, piece = alignment.byte_alphabet(), b_model.id_to_piece
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(piece(i)[3:5], 16)]) if b_model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, [], []))
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            inside = lambda ids, ends: [i for i, e in zip(ids, ends) if start < e <= end]
            groups.append((inside(a, a_ends), inside(b, b_ends)))
            start = end
        rows.append((len(a), len(b), groups, [(x, y) for xs, ys in groups for x in xs for y in ys]))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    join = lambda ids: ",".join(map(str, ids))
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(f"{join(x)}|{join(y)}" for x, y in groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in rows]


def test_alignment_equals_a_plain_walk(spark):
    a_path, b_path = queries.vocabulary(name=queries.BYTE_VOCABULARY), queries.vocabulary(name=queries.PIECE_MODEL)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, groups string, n_a long").repartition(3)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    found = alignment.align(docs, a_path, b_path).select("doc.doc_id", *columns).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == aligned_plainly(texts, a_path, b_path)
    assert alignment.align(docs.limit(0), a_path, b_path).count() == 0
