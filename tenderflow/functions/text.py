"""Subject cleaning: reduce free text to printable ASCII of at most 4,000 characters.

The steps run in a fixed order, all on the JVM (Unicode normalisation through
ICU4J, which ships with Spark, via ``java_method``):

1. literal entity texts, the ``&amp;``-prefixed forms first;
2. NFC;
3. backslash escapes;
4. URL decoding, skipped for the whole text when any ``%`` escape is malformed;
5. U+0000 to U+001F become spaces;
6. NFD, then combining diacritical marks are dropped;
7. typographic dashes, spaces, quotes, ellipsis and bullets become ASCII;
8. anything else outside printable ASCII is dropped, spaces collapse, ends are trimmed;
9. texts over 4,000 characters keep 3,997 and get ``...``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderflow.functions.values import bind

MAX_LENGTH = 4000

# Step 1: entity texts and their replacements, in the order they are applied.
ENTITY_REPLACEMENTS = [
    ("&amp;#xD;", " "), ("&amp;#xA;", " "), ("&amp;#x9;", " "), ("&amp;#13;", " "),
    ("&amp;#10;", " "), ("&amp;#0;", ""), ("&amp;quot;", "'"), ("&amp;amp;", "&"),
    ("&amp;lt;", "<"), ("&amp;gt;", ">"), ("&amp;apos;", "'"), ("&amp;nbsp;", " "),
    ("&#xD;", " "), ("&#xA;", " "), ("&#x9;", " "), ("&#13;", " "),
    ("&#10;", " "), ("&#0;", ""), ("&quot;", "'"), ("&lt;", "<"),
    ("&gt;", ">"), ("&amp;", "&"), ("&apos;", "'"), ("&nbsp;", " "),
]

# Step 3: backslash escapes and their replacements, in the order they are applied.
ESCAPE_REPLACEMENTS = [
    ("\\\\", " "), ("\\(", "("), ("\\)", ")"), ("\\-", "-"), ("\\_", "_"), ("\\/", "/"),
    ("\\n", " "), ("\\r", " "), ("\\t", " "), ('\\"', '"'), ("\\'", "'"),
]

# Step 7: one-to-one character replacements.
DASHES = "‐‑‒–—―−⁃"          # become -
SPACES = "           "  # become a space
SINGLE_QUOTES = "‘’‚‛‹›"               # become '
DOUBLE_QUOTES = "“”„‟«»"               # become "
BULLETS = "•∙▪●·"                           # become *
TRIANGULAR_BULLET = "‣"                                          # becomes >
ELLIPSIS = "…"                                                   # becomes ...

_ICU = "com.ibm.icu.text.Normalizer"


def _icu(fn: str, c: Column) -> Column:
    return F.when(c.isNotNull(), F.call_function("java_method", F.lit(_ICU), F.lit(fn), c, F.lit(False)))


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def clean_text(text: Column, max_length: int = MAX_LENGTH) -> Column:
    """Cleaned text; NULL stays NULL."""
    src = DASHES + SPACES + SINGLE_QUOTES + DOUBLE_QUOTES + BULLETS + TRIANGULAR_BULLET
    dst = ("-" * len(DASHES) + " " * len(SPACES) + "'" * len(SINGLE_QUOTES)
           + '"' * len(DOUBLE_QUOTES) + "*" * len(BULLETS) + ">")

    def to_ascii(c: Column) -> Column:
        c = F.regexp_replace(c, "\\p{InCombiningDiacriticalMarks}+", "")
        c = F.translate(F.replace(c, F.lit(ELLIPSIS), F.lit("...")), src, dst)
        return F.trim(F.regexp_replace(F.regexp_replace(c, "[^\\x20-\\x7E]", ""), "\\s+", " "))

    # Values that the next step uses more than once are bound, so the plan holds each step once.
    c = bind(_replaced(text, ENTITY_REPLACEMENTS), lambda c: _icu("compose", c))
    c = bind(_replaced(c, ESCAPE_REPLACEMENTS), lambda c: F.coalesce(F.try_url_decode(c), c))
    c = bind(F.regexp_replace(c, "[\\x00-\\x1F]", " "), lambda c: _icu("decompose", c))
    return bind(to_ascii(c), lambda c: F.when(F.length(c) > max_length, F.concat(
        F.substring(c, 1, max_length - 3), F.lit("..."))).otherwise(c))
