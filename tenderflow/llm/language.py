"""Language identification by compression.

A text compresses best with a dictionary in its own language.  Each language gets a
zstandard dictionary of raw text; a text belongs to the language whose dictionary gives the
fewest bytes, and is rejected where the runner-up comes close.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.llm.common import row_of

UNKNOWN = "und"

# Texts are compressed in pieces, each starting afresh from the dictionary: in one long
# stream the text itself would soon take the dictionary's place.
PIECE = 2048

# Short matches count: what tells languages apart are endings and small words.
SETTINGS = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "write_content_size": False, "write_dict_id": False}

RESULT = "language string, score double, margin double, accepted boolean"


def dictionaries(labelled: DataFrame, text: str = "text", language: str = "lang", texts: int = 256,
                 characters: int = 400) -> dict[str, bytes]:
    """The dictionary of each language in ``labelled``.

    Each is made of at most ``texts`` different texts, chosen by a hash of their content, and at most
    ``characters`` from the middle of each, so that no long text fills it alone.  These two
    numbers bound what reaches the driver for each language.  Rows without a language or
    without text teach nothing.
    """
    body = F.col(f"`{text}`")
    first = Window.partitionBy("language").orderBy("rank")
    middle = F.greatest(F.lit(1), (F.length(body) - characters) / 2).cast("int")
    sample = (labelled.filter(F.col(f"`{language}`").isNotNull() & body.isNotNull())
              .select(F.col(f"`{language}`").alias("language"), F.xxhash64(body).alias("rank"), body.substr(middle, F.lit(characters)).alias("piece"))
              .dropDuplicates(["language", "rank"])
              .withColumn("n", F.row_number().over(first)).filter(F.col("n") <= texts))
    found: dict[str, list[str]] = {}
    for row in sample.orderBy("language", "n").collect():
        found.setdefault(row["language"], []).append(row["piece"].lower())
    return {k: "\n".join(v).encode() for k, v in found.items()}


class Classifier:
    """Compressors for a set of dictionaries."""

    def __init__(self, contents: dict[str, bytes]):
        self.languages = sorted(contents)
        self.compressors = []
        largest = max(map(len, contents.values()), default=0)
        settings = zstandard.ZstdCompressionParameters.from_level(3, dict_size=largest, source_size=PIECE, **SETTINGS)
        for k in self.languages:
            data = zstandard.ZstdCompressionDict(contents[k] or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=data, compression_params=settings))

    def classify(self, text: str | None, margin: float) -> dict:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return {"language": UNKNOWN, "score": 0.0, "margin": 0.0, "accepted": False}
        data = text.lower().encode(errors="replace")
        pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
        sizes = [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        rest = [s for i, s in enumerate(sizes) if i != best]
        lead = (min(rest) - sizes[best]) / sizes[best] if rest else 1.0
        score = 1 / (1 + sum(math.exp(max(-700.0, sizes[best] - s)) for s in rest))
        return {"language": self.languages[best], "score": score, "margin": lead, "accepted": lead >= margin}


def languages(text: Column, contents: dict[str, bytes], margin: float) -> Column:
    """Language, score, margin and acceptance of each whole text as a struct."""
    @F.arrow_udf(RESULT)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(contents)
        kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("margin", pa.float64()), ("accepted", pa.bool_())])
        for texts in batches:
            yield pa.array([classifier.classify(t.as_py(), margin) for t in texts], type=kind)

    return compute(text)


def identify(docs: DataFrame, contents: dict[str, bytes], text: str = "text", margin: float = 0.03) -> DataFrame:
    """Every row of ``docs`` in ``doc``, with ``language``, ``score``, ``margin`` and ``accepted``.

    ``score`` weighs the best language against the others by their compressed bytes.
    ``margin`` is how much larger the second best is, as a share of the best; below the
    given ``margin`` a text is not accepted.  At 0.03 most texts in a language without a
    dictionary are turned away, and hardly any in one that has its own.  NULL texts and texts without a letter are
    ``und`` and never accepted; so is everything if there are no dictionaries.
    """
    return docs.select(row_of(docs), languages(F.col(f"`{text}`"), contents, margin).alias("found")).select("doc", "found.*")
