"""Archive links on fetched listing pages.

Anchors are read with the standard ``html.parser`` inside an Arrow-batched
pandas UDF (Spark has no HTML reader); everything after that is built-in.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARCHIVE_LINK = r"_(\d{6})\.zip$"


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value or "")
                    break


def _resolved(href: str, base: str) -> str | None:
    try:
        return urljoin(base, href.strip())
    except ValueError:  # not an address, such as http://[bad
        return None


def anchor_hrefs(html: str | None, base: str | None) -> list[str | None] | None:
    """``href`` of every ``a`` element in document order, resolved against ``base``; NULL where that is impossible."""
    if html is None:
        return None
    parser = _Anchors()
    parser.feed(html)
    parser.close()
    return [_resolved(h, base or "") for h in parser.hrefs]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _resolved_anchors(html: pd.Series, url: pd.Series) -> pd.Series:
    return pd.Series([anchor_hrefs(h, u) for h, u in zip(html, url)])


def extract_links(index_pages: DataFrame) -> DataFrame:
    """(page_id, url, pos, href, period) for every anchor that is a monthly archive.

    ``pos`` counts anchors with an href from 0; only absolute links ending in
    ``_YYYYMM.zip`` are kept; duplicates stay.
    """
    anchors = index_pages.select("page_id", "url", _resolved_anchors(F.col("html"), F.col("url")).alias("hrefs"))
    links = anchors.select("page_id", "url", F.posexplode("hrefs").alias("pos", "href"))
    absolute = F.col("href").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:")
    return (links.filter(absolute & F.col("href").rlike(ARCHIVE_LINK))
            .select("page_id", "url", F.col("pos").cast("int").alias("pos"), "href",
                    F.regexp_extract("href", ARCHIVE_LINK, 1).cast("int").alias("period")))
