"""Parse landed ATOM pages into nested rows (JVM ``from_xml`` with an explicit schema)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.schema import PAYLOAD_LEVELS, TOMBSTONE, XML_OPTIONS, entry_schema, page_schema

# A page parses as a feed when its root element is ``feed`` (any prefix) and the
# parser reports no corrupt record.
_FEED_ROOT = (r"^\x{FEFF}?\s*(<\?xml[^>]*\?>)?\s*(<!--[\s\S]*?-->\s*|<\?[^>]*\?>\s*)*"
              r"(<!DOCTYPE[^>]*>\s*)?<([A-Za-z_][\w.-]*:)?feed[\s/>]")

# After the root element only white space, comments and processing instructions may follow.
_FOLLOWED_TAG = r"feed\s*>(?:\s++|<!--[\s\S]*?-->|<\?[\s\S]*?\?>)*+[\s\S]"
_AFTER_ROOT = r"</(?:[A-Za-z_][\w.-]*:)?" + _FOLLOWED_TAG

# Text in which a closing tag closes nothing.
_NO_MARKUP = r"<!--[\s\S]*?-->|<!\[CDATA\[[\s\S]*?\]\]>"

# Tags whose order decides the payload of an entry holding both payload elements.
_PAYLOAD_TOKENS = (r"<(?:[A-Za-z_][\w.-]*:)?(entry|ContractFolderStatus|"
                   r"PreliminaryMarketConsultationStatus)[\s/>]")


def page_state(xml: Column, parsed: Column) -> Column:
    """``empty``, ``malformed`` or ``feed``."""
    # Each test is only made for the few pages that fail the one before.  The first looks for a fixed
    # word, which is found several times faster than a tag with any prefix.
    followed = xml.rlike(_FOLLOWED_TAG) & xml.rlike(_AFTER_ROOT) & F.regexp_replace(xml, _NO_MARKUP, "").rlike(_AFTER_ROOT)
    return (F.when(xml.isNull() | (xml == ""), F.lit("empty"))
            .when(~xml.rlike(_FEED_ROOT) | followed | parsed.isNull() | parsed["_corrupt_record"].isNotNull(),
                  F.lit("malformed"))
            .otherwise(F.lit("feed")))


def parse_pages(df: DataFrame, level: str = "full", xml_col: str = "xml", keep_xml: bool = False) -> DataFrame:
    """Add ``page`` (the parsed feed, NULL unless the page parses) and ``page_state``.

    ``level`` picks how much is parsed (see :func:`tenderflow.schema.page_schema`);
    parsing less is cheaper.  ``xml`` is dropped unless ``keep_xml`` or needed later
    for payload order.

    The columns come out of a one-element array.  Conditions on plain columns would be moved before
    earlier steps, where each mention of a column parses the page again.
    """
    xml = F.col(xml_col)

    def checked(parsed: Column) -> Column:
        return F.struct(page_state(xml, parsed).alias("page_state"), parsed.alias("page"))

    def usable(read: Column) -> Column:
        page = F.when(read["page_state"] == "feed", read["page"])
        columns = [read["page_state"].alias("page_state"), page.alias("page")]
        if level in PAYLOAD_LEVELS:
            both = F.exists(read["page"]["entry"], lambda e: e["ContractFolderStatus"].isNotNull()
                            & e["PreliminaryMarketConsultationStatus"].isNotNull())
            tokens = F.regexp_extract_all(xml, F.lit(_PAYLOAD_TOKENS), 1)
            columns.append(F.when((read["page_state"] == "feed") & both, tokens).alias("_payload_tokens"))
        return F.struct(*columns)

    parsed = F.array(F.from_xml(xml, page_schema(level), XML_OPTIONS))
    out = df.select("*", F.inline_outer(F.transform(F.transform(parsed, checked), usable)))
    return out if keep_xml else out.drop(xml_col)


def feed_links(page: Column) -> Column:
    return page["link"]


def next_link(page: Column) -> Column:
    """The page's last feed-level link when its rel is next (any case), else NULL."""
    last = F.try_element_at(page["link"], F.lit(-1))
    return F.when(F.lower(last["_rel"]) == "next", last["_href"])


def _payload_kind(entry: Column, index: Column, tokens: Column) -> Column:
    folder = entry["ContractFolderStatus"].isNotNull()
    consultation = entry["PreliminaryMarketConsultationStatus"].isNotNull()
    entry_token_pos = F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: F.get(tokens, i) == "entry")
    after = F.get(tokens, F.get(entry_token_pos, index) + 1)
    first_of_both = (F.when(after == "PreliminaryMarketConsultationStatus", F.lit("consultation"))
                     .otherwise(F.lit("folder")))
    return (F.when(folder & consultation, first_of_both)
            .when(folder, F.lit("folder")).when(consultation, F.lit("consultation")))


def change_rows(pages: DataFrame, keep: list[str], level: str) -> DataFrame:
    """Tombstones and entries of parsed pages as one exploded stream.

    Columns: ``keep``, ``is_tomb``, ``item_pos``, ``key`` (entry id or ref),
    ``when``, ``link``, ``updated``, ``payload`` and ``e`` (NULL for tombstones).
    """
    entry_type = entry_schema(level)
    tokens = F.col("_payload_tokens")
    tombs = F.transform(F.coalesce(F.col("page.`deleted-entry`"), F.array().cast(f"array<{TOMBSTONE}>")),
                        lambda t, i: F.struct(F.lit(True).alias("is_tomb"), i.alias("item_pos"),
                                              t["_ref"].alias("key"), t["_when"].alias("when"),
                                              F.lit(None).cast("string").alias("link"),
                                              F.lit(None).cast("string").alias("updated"),
                                              F.lit(None).cast("string").alias("payload"),
                                              F.lit(None).cast(entry_type).alias("e")))
    ents = F.transform(F.coalesce(F.col("page.entry"), F.array().cast(f"array<{entry_type}>")),
                       lambda e, i: F.struct(F.lit(False).alias("is_tomb"), i.alias("item_pos"),
                                             e["id"].alias("key"), F.lit(None).cast("string").alias("when"),
                                             F.get(e["link"], 0)["_href"].alias("link"),
                                             e["updated"].alias("updated"),
                                             _payload_kind(e, i, tokens).alias("payload"), e.alias("e")))
    return (pages.select(*[F.col(c) for c in keep], F.explode(F.concat(tombs, ents)).alias("r"))
            .select(*keep, "r.*"))


def explode_entries(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per entry: ``keep`` columns, ``item_pos`` and ``e`` (the entry struct).

    ``payload`` is ``folder`` or ``consultation`` by the first payload element.
    """
    cols = [F.col(c) for c in keep]
    out = pages.select(*cols, "_payload_tokens", F.posexplode(F.col("page.entry")).alias("item_pos", "e"))
    folder = F.col("e.ContractFolderStatus").isNotNull()
    consultation = F.col("e.PreliminaryMarketConsultationStatus").isNotNull()
    tokens = F.col("_payload_tokens")
    entry_token_pos = F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: F.get(tokens, i) == "entry")
    after = F.get(tokens, F.get(entry_token_pos, F.col("item_pos")) + 1)
    first_of_both = F.when(after == "PreliminaryMarketConsultationStatus", F.lit("consultation")).otherwise(F.lit("folder"))
    payload = (F.when(folder & consultation, first_of_both)
               .when(folder, F.lit("folder")).when(consultation, F.lit("consultation")))
    return out.withColumn("item_pos", F.col("item_pos").cast("int")).withColumn("payload", payload).drop("_payload_tokens")


def explode_tombstones(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per deleted-entry element: ``keep`` columns, ``item_pos``, ``ref``, ``when``."""
    cols = [F.col(c) for c in keep]
    return (pages.select(*cols, F.posexplode(F.col("page.`deleted-entry`")).alias("item_pos", "t"))
            .select(*keep, F.col("item_pos").cast("int").alias("item_pos"),
                    F.col("t._ref").alias("ref"), F.col("t._when").alias("when")))
