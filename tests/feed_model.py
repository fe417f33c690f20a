"""A small sequential model of the feed rules, used only as a test oracle.

It reads the landing tables with pyarrow, parses every page with the standard
library and walks the chains one page at a time, the way a single reader would.
The Spark jobs must give the same rows on the small test folders.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from decimal import Decimal, InvalidOperation
from html.parser import HTMLParser
from urllib.parse import urljoin
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

FAMILIES = ("PerfilesContratante", "PlataformasAgregadas")
HEADS = {"PerfilesContratante": "licitacionesPerfilesContratanteCompleto3.atom",
         "PlataformasAgregadas": "PlataformasAgregadasSinMenores.atom"}
ARCHIVE_AFTER_MS = 192_369_600_000
MADRID = ZoneInfo("Europe/Madrid")
PARIS = ZoneInfo("Europe/Paris")


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def children(node, name: str) -> list:
    return [] if node is None else [c for c in node if local(c.tag) == name]


def child(node, name: str):
    found = children(node, name)
    return found[0] if found else None


def text(node, *path: str):
    for step in path:
        node = child(node, step)
        if node is None:
            return None
    return node.text if node.text is not None else ""


def family(name: str):
    for fam in FAMILIES:
        if fam in name:
            return fam
    return None


def period(name: str) -> int:
    m = re.search(r"_(\d{6})\.", name)
    return int(m.group(1)) if m else 0


def name_date(name: str):
    m = re.search(r"_(\d{8})_", name)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def last_segment(s):
    return None if s is None else s.rsplit("/", 1)[-1]


def parse_page(xml):
    """('empty' | 'malformed' | 'feed', root)."""
    if xml is None or xml == "":
        return "empty", None
    try:
        root = ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return "malformed", None
    if local(root.tag) != "feed":
        return "malformed", None
    return "feed", root


_STAMP = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def wall(s):
    """Local date-time written in an xsd:dateTime, offset dropped."""
    if s is None:
        return None
    m = _STAMP.match(s.strip())
    if not m:
        return None
    y, mo, d, h, mi, se, frac, _ = m.groups()
    micro = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), micro)
    except ValueError:
        return None


def instant(s, zone=MADRID):
    w = wall(s)
    if w is None:
        return None
    off = _STAMP.match(s.strip()).group(8)
    if off is None:
        return w.replace(tzinfo=zone).astimezone(dt.timezone.utc)
    if off == "Z":
        return w.replace(tzinfo=dt.timezone.utc)
    sign = 1 if off[0] == "+" else -1
    delta = dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return (w - sign * delta).replace(tzinfo=dt.timezone.utc)


def plain_decimal(s):
    if s is None or not re.match(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$", s):
        return None
    try:
        return Decimal(s.strip()).quantize(Decimal("0.0001"))
    except InvalidOperation:
        return None


def xsd_date(s):
    if s is None:
        return None
    try:
        return dt.date.fromisoformat(s[:10]) if re.match(r"^\d{4}-\d{2}-\d{2}$", s[:10]) else None
    except ValueError:
        return None


class Feed:
    """Landing tables of one folder, parsed and walked in order."""

    def __init__(self, folder: str, pages: list[dict] | None = None):
        self.rows = pages if pages is not None else read(folder, "feed_pages")
        self.parsed = {r["landing_id"]: parse_page(r["xml"]) for r in self.rows}

    # -- landing ------------------------------------------------------------------
    def with_family(self):
        return [dict(r, family=family(r["member_name"])) for r in self.rows if family(r["member_name"])]

    def current_copies(self) -> dict:
        best = {}
        for r in self.with_family():
            key = (r["store"], r["family"], r["member_name"])
            order = (r.get("period", period(r["archive"])), r["load_seq"], r["member_pos"], r["landing_id"])
            if key not in best or order > best[key][0]:
                best[key] = (order, r)
        return {k: v[1] for k, v in best.items()}

    def heads(self) -> dict:
        by_source = {}
        for (store, fam, name), r in self.current_copies().items():
            by_source.setdefault((store, fam), []).append(r)
        out = {}
        for key, rows in by_source.items():
            expected = [r for r in rows if r["member_name"] == HEADS[key[1]]]
            if expected:
                out[key] = (expected[0], False)
            else:
                out[key] = (min(rows, key=lambda r: (period(r["member_name"]), r["member_name"])), True)
        return out

    def next_page(self, landing_id):
        state, root = self.parsed[landing_id]
        if state != "feed":
            return None
        links = children(root, "link")
        if not links:
            return None
        last = links[-1]
        if (last.get("rel") or "").lower() != "next" or last.get("href") is None:
            return None
        return last_segment(re.sub(r"/+$", "", last.get("href")))

    def chains(self) -> dict:
        """(store, family) -> list of reached current copies in visiting order."""
        copies = self.current_copies()
        out = {}
        for (store, fam), (head, _) in self.heads().items():
            seen, pages, page = set(), [], head
            while page is not None and page["member_name"] not in seen:
                if self.parsed[page["landing_id"]][0] != "feed":
                    break
                seen.add(page["member_name"])
                pages.append(page)
                nxt = self.next_page(page["landing_id"])
                page = copies.get((store, fam, nxt)) if nxt is not None else None
            out[(store, fam)] = pages
        return out

    def source_ord(self) -> dict:
        out = {}
        for fam in FAMILIES:
            stores = sorted(s for (s, f) in self.heads() if f == fam)
            out.update({(s, fam): i for i, s in enumerate(stores)})
        return out

    # -- change log ---------------------------------------------------------------
    def visited_items(self):
        """Tombstones then entries of every visited page, in entry order."""
        ords = self.source_ord()
        items = []
        for (store, fam), pages in self.chains().items():
            for page_pos, page in enumerate(pages):
                root = self.parsed[page["landing_id"]][1]
                base = dict(family=fam, store=store, source_ord=ords[(store, fam)], page_pos=page_pos,
                            landing_id=page["landing_id"])
                for i, t in enumerate(children(root, "deleted-entry")):
                    items.append(dict(base, is_tomb=True, item_pos=i, key=t.get("ref"), when=t.get("when")))
                for i, e in enumerate(children(root, "entry")):
                    items.append(dict(base, is_tomb=False, item_pos=i, key=text(e, "id"), entry=e,
                                      updated=text(e, "updated"),
                                      link=(child(e, "link").get("href") if child(e, "link") is not None else None)))
        items.sort(key=lambda r: (r["family"], r["source_ord"], r["page_pos"], not r["is_tomb"], r["item_pos"]))
        return items

    def first_versions(self) -> dict:
        firsts, tombs = {}, {}
        for it in self.visited_items():
            target = tombs if it["is_tomb"] else firsts
            target.setdefault((it["family"], it["key"]), it)
        out = {}
        for key, v in firsts.items():
            t = tombs.get(key)
            applies = t is not None and (t["source_ord"], t["page_pos"]) <= (v["source_ord"], v["page_pos"])
            out[key] = dict(v, tomb_when=t["when"] if applies else None, first_tomb=t)
        return out

    def first_tombstones(self) -> dict:
        tombs = {}
        for it in self.visited_items():
            if it["is_tomb"]:
                tombs.setdefault((it["family"], it["key"]), it)
        return tombs

    def snapshot(self) -> dict:
        out = {}
        for key, v in self.first_versions().items():
            upd, gone = instant(v["updated"]), instant(v["tomb_when"])
            deleted = upd is not None and gone is not None and gone >= upd
            if deleted:
                gap_ms = (gone - upd) // dt.timedelta(milliseconds=1)
                status = "ARCHIVADA" if gap_ms >= ARCHIVE_AFTER_MS else "ANULADA"
                effective = wall(v["tomb_when"])
            else:
                status, effective = "VIGENTE", wall(v["updated"])
            out[key] = dict(v, status=status, effective_at=effective, kind=kind(v["entry"]),
                            record_id=last_segment(v["key"]))
        return out


def payload(entry):
    for c in entry:
        if local(c.tag) == "ContractFolderStatus":
            return "folder", c
        if local(c.tag) == "PreliminaryMarketConsultationStatus":
            return "consultation", c
    return None, None


def kind(entry) -> str:
    what, node = payload(entry)
    if what == "consultation":
        return "consultation"
    if what == "folder":
        results = children(node, "TenderResult")
        if results and text(results[0], "ResultCode") == "11":
            return "assignment"
    return "tender"


def tender_snapshot_row(v: dict) -> dict:
    _, folder = payload(v["entry"])
    project = child(folder, "ProcurementProject")
    names = children(project, "Name")
    return dict(family=v["family"], entry_id=v["key"], record_id=v["record_id"], link=v["link"],
                effective_at=v["effective_at"], status=v["status"],
                file_number=text(folder, "ContractFolderID"),
                subject=(names[0].text or "") if names else None,
                budget_net=plain_decimal(text(project, "BudgetAmount", "TaxExclusiveAmount")))


# -- code lists ------------------------------------------------------------------------
def code_lists(folder: str) -> dict:
    out = {}
    for f in read(folder, "code_list_files"):
        root = ET.fromstring(f["xml"].encode("utf-8"))
        for row in root.iter():
            if local(row.tag) != "Row":
                continue
            values = {}
            for v in children(row, "Value"):
                ref = v.get("ColumnRef")
                if ref not in values:
                    values[ref] = text(v, "SimpleValue")
            if values.get("code") is not None:
                out[(f["list_name"], values["code"])] = values.get("nombre")
    return out


# -- listing pages -----------------------------------------------------------------------
class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            found = [v for k, v in attrs if k == "href" and v is not None]
            if found:
                self.hrefs.append(found[0])


def archive_links(folder: str) -> list[dict]:
    out = []
    for p in read(folder, "index_pages"):
        parser = _Anchors()
        parser.feed(p["html"])
        parser.close()
        for pos, h in enumerate(parser.hrefs):
            href = urljoin(p["url"], h.strip())
            m = re.search(r"_(\d{6})\.zip$", href)
            if m and re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", href):
                out.append(dict(page_id=p["page_id"], url=p["url"], pos=pos, href=href, period=int(m.group(1))))
    return out


# -- archives ------------------------------------------------------------------------------
def archive_members(folder: str, table: str = "feed_archives") -> list[dict]:
    out = []
    for a in read(folder, table):
        base = dict(archive_id=a["archive_id"], path=a["path"], period=period(a["path"]), load_seq=a["load_seq"])
        try:
            with zipfile.ZipFile(io.BytesIO(a["content"])) as z:
                names = [i.filename for i in z.infolist()]
                pages = [(pos, n, z.read(n).decode("utf-8", errors="replace"))
                         for pos, n in enumerate(names) if n.lower().endswith(".atom")]
        except Exception as exc:  # any unreadable archive gives one error row
            out.append(dict(base, member_pos=None, member_name=None, xml=None, error=str(exc) or "unreadable"))
            continue
        for pos, n, xml in pages:
            out.append(dict(base, member_pos=pos, member_name=n, xml=xml, error=None))
    return out
