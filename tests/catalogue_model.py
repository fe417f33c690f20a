"""Sequential model of the payload renderers (codes, parties, places, funding, dates, text).

Used only as a test oracle: each function reads one parsed entry element, the way
a single reader renders one cell.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus

from feed_model import PARIS, child, children, payload, plain_decimal, text, xsd_date


def first_text(node, *path):
    """Text of the first element along ``path`` (each step takes the first match)."""
    return text(node, *path)


def decode(codes: dict, list_name: str, code):
    if code is None:
        return None
    key = (list_name, code)
    return codes[key] if key in codes else code


def folder_of(entry):
    what, node = payload(entry)
    return node if what == "folder" else None


def consultation_of(entry):
    what, node = payload(entry)
    return node if what == "consultation" else None


def cpv(project):
    if project is None:
        return None
    out = []
    for item in children(project, "RequiredCommodityClassification"):
        code = first_text(item, "ItemClassificationCode")
        if code is None:
            break
        out.append(code + ";")
    return "".join(out)


def location(project):
    loc = child(project, "RealizedLocation")
    if loc is None:
        return " - "
    code, name = first_text(loc, "CountrySubentityCode"), first_text(loc, "CountrySubentity")
    if code is None and name is None:
        code = first_text(loc, "Address", "Country", "IdentificationCode")
        name = first_text(loc, "Address", "Country", "Name")
    return (code or "") + " - " + (name or "")


def _ids(party):
    return [child(p, "ID") for p in children(party, "PartyIdentification")]


def _scheme(id_node):
    return None if id_node is None else id_node.get("schemeName")


def _value(id_node):
    return None if id_node is None else (id_node.text or "")


def party_id(party, scheme):
    if party is None:
        return None
    ids = _ids(party)
    if any(_scheme(i) is None for i in ids):
        return None
    matches = [i for i in ids if _scheme(i) == scheme]
    return _value(matches[-1]) if matches else ""


def platform_id(party):
    if party is None:
        return None
    ids = _ids(party)
    if any(_scheme(i) is None for i in ids):
        return None
    agent_ids = _ids(child(party, "AgentParty"))
    agent = _value(agent_ids[0]) if agent_ids else None
    if agent is None and any(_scheme(i) == "ID_OC_PLAT" for i in ids):
        return None
    matches = [i for i in ids if _scheme(i) in ("ID_PLATAFORMA", "ID_OC_PLAT")]
    if not matches:
        return ""
    last = matches[-1]
    return _value(last) if _scheme(last) == "ID_PLATAFORMA" else agent + "-" + _value(last)


def eu_funding(terms, codes):
    if terms is None:
        return None
    values = [c.text or "" for c in children(terms, "FundingProgramCode")]
    flags = [v for v in values if v in ("EU", "NO-EU")]
    flag = "" if not flags else ("Sí" if flags[-1] == "EU" else "No")
    funds = [v for v in values if v in ("REU", "FEDER", "FSE+", "FEADER", "FEMP", "PRTR", "OFE")]
    if not funds:
        return flag
    label = decode(codes, "funding_programme", funds[-1])
    return None if label is None else flag + " - " + label


def yes_no(value):
    if value is None:
        return None
    v = value.strip().lower()
    return "Sí" if v in ("true", "1") else "No" if v in ("false", "0") else None


def deadline(period):
    day, clock = first_text(period, "EndDate"), first_text(period, "EndTime")
    if day is None or clock is None:
        return None
    day, clock = day[:10], clock[:8]
    if not re.match(r"^\d{4}-\d{2}-\d{2}$", day) or not re.match(r"^\d{2}:\d{2}:\d{2}$", clock):
        return None
    try:
        wall = dt.datetime.fromisoformat(f"{day}T{clock}")
    except ValueError:
        return None
    # A wall time inside a spring gap moves forward by the gap.
    return wall.replace(tzinfo=PARIS).astimezone(dt.timezone.utc).astimezone(PARIS).replace(tzinfo=None)


def first_published(entry, buyer_profile_only: bool):
    _, node = payload(entry)
    dates = []
    for notice in children(node, "ValidNoticeInfo"):
        kind = first_text(notice, "NoticeTypeCode")
        if kind is None or kind == "DOC_PIN":
            continue
        done = False
        for status in children(notice, "AdditionalPublicationStatus"):
            if buyer_profile_only:
                media = first_text(status, "PublicationMediaName")
                if media is None:
                    break
                if media.lower() != "perfil del contratante":
                    continue
            for ref in children(status, "AdditionalPublicationDocumentReference"):
                issued = first_text(ref, "IssueDate")
                if issued is None:
                    done = True
                    break
                d = xsd_date(issued)
                if d is not None:
                    dates.append(d)
            if done:
                break
    return min(dates) if dates else None


def resolve_lot(folder, result):
    lot_id = first_text(result, "AwardedTenderedProject", "ProcurementProjectLotID")
    matched, project = False, child(folder, "ProcurementProject")
    if lot_id is not None:
        for lot in children(folder, "ProcurementProjectLot"):
            lid = first_text(lot, "ID")
            if lid is None:
                break
            if lid == lot_id:
                matched, project = True, child(lot, "ProcurementProject")
                break
    return lot_id, matched, project


def project_name(project):
    names = children(project, "Name")
    return (names[0].text or "") if names else None


# -- subject cleaning -------------------------------------------------------------------
ENTITIES = [("&amp;#xD;", " "), ("&amp;#xA;", " "), ("&amp;#x9;", " "), ("&amp;#13;", " "), ("&amp;#10;", " "),
            ("&amp;#0;", ""), ("&amp;quot;", "'"), ("&amp;amp;", "&"), ("&amp;lt;", "<"), ("&amp;gt;", ">"),
            ("&amp;apos;", "'"), ("&amp;nbsp;", " "),
            ("&#xD;", " "), ("&#xA;", " "), ("&#x9;", " "), ("&#13;", " "), ("&#10;", " "), ("&#0;", ""),
            ("&quot;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"), ("&apos;", "'"), ("&nbsp;", " ")]
ESCAPES = [("\\\\", " "), ("\\(", "("), ("\\)", ")"), ("\\-", "-"), ("\\_", "_"), ("\\/", "/"),
           ("\\n", " "), ("\\r", " "), ("\\t", " "), ('\\"', '"'), ("\\'", "'")]


def _step8(ch: str) -> str:
    cp = ord(ch)
    if 0x2010 <= cp <= 0x2015 or cp in (0x2212, 0x2043):
        return "-"
    if cp == 0x00A0 or 0x2002 <= cp <= 0x200A or cp == 0x205F:
        return " "
    if 0x2018 <= cp <= 0x201B or cp in (0x2039, 0x203A):
        return "'"
    if 0x201C <= cp <= 0x201F or cp in (0x00AB, 0x00BB):
        return '"'
    if cp == 0x2026:
        return "..."
    if cp in (0x2022, 0x2219, 0x25AA, 0x25CF, 0x00B7):
        return "*"
    if cp == 0x2023:
        return ">"
    return ch


def _dropped(ch: str) -> bool:
    cp = ord(ch)
    return (unicodedata.category(ch) in ("Cc", "Cf", "Co", "Cs") or 0x2028 <= cp <= 0x202F
            or 0xFFF0 <= cp <= 0xFFFF)


def clean(s):
    if s is None:
        return None
    for old, new in ENTITIES:
        s = s.replace(old, new)
    s = unicodedata.normalize("NFC", s)
    for old, new in ESCAPES:
        s = s.replace(old, new)
    if not re.search(r"%(?![0-9A-Fa-f]{2})", s):
        s = unquote_plus(s, encoding="utf-8", errors="replace")
    s = "".join(" " if ord(ch) < 0x20 else ch for ch in s)
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not 0x300 <= ord(ch) <= 0x36F)
    s = "".join(ch for ch in s if not _dropped(ch))
    s = "".join(_step8(ch) for ch in s)
    s = "".join(ch for ch in s if 0x20 <= ord(ch) <= 0x7E)
    s = re.sub(" +", " ", s).strip()
    return s[:3997] + "..." if len(s) > 4000 else s


# -- export formats ----------------------------------------------------------------------
def money_text(v):
    if v is None:
        return None
    q = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return f"{q:,.2f} €"


def long_date_text(v):
    return None if v is None else v.strftime("%d/%m/%Y %H:%M")


def short_date_text(v):
    return None if v is None else v.strftime("%d/%m/%Y")
