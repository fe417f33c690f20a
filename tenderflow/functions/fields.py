"""Renderers of nested payload fields: CPV text, place of execution, party identifiers,
European funding and first publication date.

NULL and empty string mean different things here (a missing part versus a part
with nothing in it), so no blanket ``coalesce`` is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderflow.functions.times import xsd_date

# Funding codes that state whether a contract has European funding.
EU_FLAG_CODES = ("EU", "NO-EU")
# Funding codes naming a European fund.
EU_FUND_CODES = ("REU", "FEDER", "FSE+", "FEADER", "FEMP", "PRTR", "OFE")
# Publication medium counted for assignments and consultations (case ignored).
BUYER_PROFILE_MEDIUM = "perfil del contratante"
# Notice type skipped when looking for the first publication.
PRIOR_INFORMATION_NOTICE = "DOC_PIN"


def _empty(dtype: str) -> Column:
    return F.array().cast(f"array<{dtype}>")


def _prefix_before_null(arr: Column) -> Column:
    """Elements before the first NULL element (all of them when none is NULL)."""
    cut = F.array_position(F.transform(arr, lambda x: x.isNull()), True)
    return F.when(cut == 0, arr).otherwise(F.slice(arr, 1, F.greatest(cut - 1, F.lit(0))))


def cpv_text(project: Column, strict: bool = False) -> Column:
    """Each classification code followed by ``;``.

    No codes gives ``""``; a missing project gives NULL.  An item without a code
    ends the text (``strict`` makes it NULL instead).
    """
    codes = F.transform(F.coalesce(project["RequiredCommodityClassification"],
                                   _empty("struct<ItemClassificationCode:string>")),
                        lambda x: x["ItemClassificationCode"])
    text = F.array_join(F.transform(_prefix_before_null(codes), lambda c: F.concat(c, F.lit(";"))), "")
    if strict:
        text = F.when(~F.exists(codes, lambda c: c.isNull()), text)
    return F.when(project.isNotNull(), text)


def location_label(project: Column) -> Column:
    """``code - name`` of the region; of the country when both region parts are absent."""
    loc = project["RealizedLocation"]
    code, name = loc["CountrySubentityCode"], loc["CountrySubentity"]
    country = loc["Address"]["Country"]
    region = F.concat(F.coalesce(code, F.lit("")), F.lit(" - "), F.coalesce(name, F.lit("")))
    nation = F.concat(F.coalesce(country["IdentificationCode"], F.lit("")), F.lit(" - "),
                      F.coalesce(country["Name"], F.lit("")))
    return (F.when(loc.isNull(), F.lit(" - "))
            .when(code.isNotNull() | name.isNotNull(), region)
            .otherwise(nation))


def _ids(party: Column) -> Column:
    return party["PartyIdentification"]


def _scheme(x: Column) -> Column:
    return x["ID"]["_schemeName"]


def party_id(party: Column, scheme: str) -> Column:
    """ID text of the last identifier with ``scheme``; ``""`` when none matches;
    NULL when the party is missing or any identifier lacks a scheme."""
    ids = _ids(party)
    matches = F.filter(ids, lambda x: _scheme(x) == scheme)
    unschemed = F.coalesce(F.exists(ids, lambda x: _scheme(x).isNull()), F.lit(False))
    last = F.try_element_at(matches, F.lit(-1))["ID"]["_VALUE"]
    return (F.when(party.isNull() | unschemed, F.lit(None).cast("string"))
            .when(F.coalesce(F.size(matches), F.lit(0)) > 0, last)
            .otherwise(F.lit("")))


def platform_id(party: Column) -> Column:
    """Last ``ID_PLATAFORMA`` as is, or last ``ID_OC_PLAT`` prefixed by the agent's first id and ``-``."""
    ids = _ids(party)
    unschemed = F.coalesce(F.exists(ids, lambda x: _scheme(x).isNull()), F.lit(False))
    agent = F.get(party["AgentParty"]["PartyIdentification"], 0)["ID"]["_VALUE"]
    has_oc = F.coalesce(F.exists(ids, lambda x: _scheme(x) == "ID_OC_PLAT"), F.lit(False))
    last = F.try_element_at(F.filter(ids, lambda x: _scheme(x).isin("ID_PLATAFORMA", "ID_OC_PLAT")), F.lit(-1))
    return (F.when(party.isNull() | unschemed | (has_oc & agent.isNull()), F.lit(None).cast("string"))
            .when(last.isNull(), F.lit(""))
            .when(_scheme(last) == "ID_PLATAFORMA", last["ID"]["_VALUE"])
            .otherwise(F.concat(agent, F.lit("-"), last["ID"]["_VALUE"])))


def eu_flag(terms: Column) -> Column:
    """``Sí``/``No`` from the last EU or NO-EU code; ``""`` when neither occurs; NULL without terms."""
    codes = F.coalesce(terms["FundingProgramCode"], _empty("string"))
    last = F.try_element_at(F.filter(codes, lambda c: c.isin(*EU_FLAG_CODES)), F.lit(-1))
    flag = F.when(last == "EU", F.lit("Sí")).when(last == "NO-EU", F.lit("No")).otherwise(F.lit(""))
    return F.when(terms.isNotNull(), flag)


def eu_fund(terms: Column) -> Column:
    """Last European fund code, NULL when none."""
    codes = F.coalesce(terms["FundingProgramCode"], _empty("string"))
    return F.try_element_at(F.filter(codes, lambda c: c.isin(*EU_FUND_CODES)), F.lit(-1))


def eu_funding(flag: Column, fund: Column, fund_label: Column) -> Column:
    """Flag alone without a fund, else flag, `` - `` and the decoded fund."""
    return F.when(fund.isNull(), flag).otherwise(F.concat(flag, F.lit(" - "), fund_label))


def first_publication(notices: Column, buyer_profile_only: Column | bool = False) -> Column:
    """Earliest issue date over notices, skipping notices without type or of type ``DOC_PIN``.

    Inside a notice, statuses and their references are walked in order; a
    reference without a date ends the notice.  With ``buyer_profile_only`` only
    statuses of the buyer-profile medium count and a status without a medium name
    ends the notice.
    """
    only = buyer_profile_only if isinstance(buyer_profile_only, Column) else F.lit(bool(buyer_profile_only))
    ref_type = "struct<IssueDate:string>"

    def status_items(s: Column) -> Column:
        refs = F.transform(F.coalesce(s["AdditionalPublicationDocumentReference"], _empty(ref_type)),
                           lambda r: r["IssueDate"])
        media = s["PublicationMediaName"]
        return (F.when(~only, refs)
                .when(media.isNull(), F.array(F.lit(None).cast("string")))
                .when(F.lower(media) == BUYER_PROFILE_MEDIUM, refs)
                .otherwise(_empty("string")))

    def notice_dates(n: Column) -> Column:
        statuses = F.coalesce(n["AdditionalPublicationStatus"],
                              F.array().cast("array<struct<PublicationMediaName:string, "
                                             "AdditionalPublicationDocumentReference:array<struct<IssueDate:string>>>>"))
        items = _prefix_before_null(F.flatten(F.transform(statuses, status_items)))
        counted = n["NoticeTypeCode"].isNotNull() & (n["NoticeTypeCode"] != PRIOR_INFORMATION_NOTICE)
        return F.when(counted, F.transform(items, xsd_date)).otherwise(F.array().cast("array<date>"))

    valid = F.filter(notices, lambda n: n.isNotNull())
    return F.array_min(F.flatten(F.transform(valid, notice_dates)))
