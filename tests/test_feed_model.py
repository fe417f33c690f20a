"""The feed jobs against the sequential model, on the small folder and the odd folder.

The odd folder repeats rows and keys and holds nulls, empty and cut-short pages.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import feed_model as M
from tenderflow.plans import jobs


def collect(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def same_rows(got: list[dict], want: list[dict], key: list[str]):
    """Equal as multisets of rows; on failure show the first differing keys."""
    assert got or not want, "no rows"
    cols = sorted(want[0]) if want else sorted(got[0]) if got else []
    if got:
        assert sorted(got[0]) == cols, f"columns {sorted(got[0])} != {cols}"
    g = Counter(tuple(r[c] for c in cols) for r in got)
    w = Counter(tuple(r[c] for c in cols) for r in want)
    if g != w:
        extra, missing = list((g - w).elements())[:5], list((w - g).elements())[:5]
        pytest.fail(f"{len(got)} rows vs {len(want)} expected\ncolumns {cols}\n"
                    f"unexpected {extra}\nmissing {missing}")


@pytest.fixture(scope="module")
def model(folder):
    return M.Feed(folder)


def test_feed_entries(spark, folder, model):
    want = []
    for r in model.rows:
        state, root = model.parsed[r["landing_id"]]
        if state != "feed":
            continue
        for i, e in enumerate(M.children(root, "entry")):
            link = M.child(e, "link")
            what, _ = M.payload(e)
            want.append(dict(landing_id=r["landing_id"], item_pos=i, entry_id=M.text(e, "id"),
                             link=link.get("href") if link is not None else None,
                             updated=M.text(e, "updated"), payload=what))
    same_rows(collect(jobs.feed_entries(spark, folder)), want, ["landing_id", "item_pos"])


def test_feed_tombstones(spark, folder, model):
    want = []
    for r in model.rows:
        state, root = model.parsed[r["landing_id"]]
        if state == "feed":
            for i, t in enumerate(M.children(root, "deleted-entry")):
                want.append(dict(landing_id=r["landing_id"], item_pos=i, ref=t.get("ref"), when=t.get("when")))
    same_rows(collect(jobs.feed_tombstones(spark, folder)), want, ["landing_id", "item_pos"])


def test_page_edges(spark, folder, model):
    want = [dict(landing_id=r["landing_id"], store=r["store"], family=r["family"], page_name=r["member_name"],
                 next_page=model.next_page(r["landing_id"]))
            for r in model.with_family() if model.parsed[r["landing_id"]][0] == "feed"]
    same_rows(collect(jobs.page_edges(spark, folder)), want, ["landing_id"])


def test_member_families_and_name_dates(spark, folder, model):
    want = [dict(landing_id=r["landing_id"], store=r["store"], member_name=r["member_name"], family=r["family"])
            for r in model.with_family()]
    same_rows(collect(jobs.member_families(spark, folder)), want, ["landing_id"])
    want = [dict(landing_id=r["landing_id"], member_name=r["member_name"], name_period=M.period(r["member_name"]),
                 name_date=M.name_date(r["member_name"]), archive_period=M.period(r["archive"]))
            for r in model.rows]
    same_rows(collect(jobs.page_name_dates(spark, folder)), want, ["landing_id"])


def test_current_page_copies(spark, folder, model):
    counts = Counter((r["store"], r["family"], r["member_name"]) for r in model.with_family())
    want = [dict(store=k[0], family=k[1], member_name=k[2], landing_id=r["landing_id"],
                 period=M.period(r["archive"]), load_seq=r["load_seq"], copies=counts[k])
            for k, r in model.current_copies().items()]
    same_rows(collect(jobs.current_page_copies(spark, folder)), want, ["store", "family", "member_name"])


def test_duplicate_landings(spark, folder, model):
    groups = defaultdict(list)
    for r in model.with_family():
        groups[(r["store"], r["member_name"])].append(r)
    want = [dict(store=k[0], member_name=k[1], copies=len(rs), distinct_contents=len({r["xml"] for r in rs}),
                 first_landed=min(r["landed_at"] for r in rs).replace(tzinfo=None),
                 last_landed=max(r["landed_at"] for r in rs).replace(tzinfo=None))
            for k, rs in groups.items() if len(rs) >= 2]
    got = collect(jobs.duplicate_landings_report(spark, folder))
    same_rows(got, want, ["store", "member_name"])


def test_page_retention(spark, folder, model):
    cutoff = dt.date(2024, 2, 29)
    want = [dict(landing_id=r["landing_id"], member_name=r["member_name"], page_date=M.name_date(r["member_name"]))
            for r in model.with_family()
            if M.name_date(r["member_name"]) is None or M.name_date(r["member_name"]) >= cutoff]
    same_rows(collect(jobs.page_retention(spark, folder)), want, ["landing_id"])


def test_chain_heads_and_walk(spark, folder, model):
    want = [dict(store=k[0], family=k[1], head_name=r["member_name"], landing_id=r["landing_id"], fallback=fb)
            for k, (r, fb) in model.heads().items()]
    same_rows(collect(jobs.chain_heads(spark, folder)), want, ["store", "family"])
    want = [dict(store=k[0], family=k[1], page_pos=i, page_name=p["member_name"], landing_id=p["landing_id"])
            for k, pages in model.chains().items() for i, p in enumerate(pages)]
    same_rows(collect(jobs.chain_walk(spark, folder)), want, ["store", "family", "page_pos"])


def test_visited_entries(spark, folder, model):
    want = [dict(family=it["family"], source_ord=it["source_ord"], page_pos=it["page_pos"], item_pos=it["item_pos"],
                 store=it["store"], entry_id=it["key"], updated=it["updated"])
            for it in model.visited_items() if not it["is_tomb"]]
    same_rows(collect(jobs.visited_entries(spark, folder)), want, ["family", "source_ord", "page_pos", "item_pos"])


def test_first_versions_and_tombstones(spark, folder, model):
    fv = model.first_versions()
    want = [dict(family=k[0], entry_id=k[1], record_id=M.last_segment(k[1]), store=v["store"],
                 page_pos=v["page_pos"], item_pos=v["item_pos"], updated_at=M.wall(v["updated"]))
            for k, v in fv.items()]
    same_rows(collect(jobs.first_versions(spark, folder)), want, ["family", "entry_id"])
    want = [dict(family=k[0], ref=k[1], store=t["store"], page_pos=t["page_pos"], item_pos=t["item_pos"],
                 when_at=M.wall(t["when"])) for k, t in model.first_tombstones().items()]
    same_rows(collect(jobs.first_tombstones(spark, folder)), want, ["family", "ref"])
    want = [dict(family=k[0], entry_id=k[1], tomb_when_at=M.wall(v["tomb_when"])) for k, v in fv.items()]
    same_rows(collect(jobs.attached_tombstones(spark, folder)), want, ["family", "entry_id"])


def test_lifecycle_and_kinds(spark, folder, model):
    snap = model.snapshot()
    want = [dict(family=k[0], entry_id=k[1], record_id=v["record_id"], status=v["status"],
                 effective_at=v["effective_at"]) for k, v in snap.items()]
    same_rows(collect(jobs.record_lifecycle(spark, folder)), want, ["family", "entry_id"])
    want = [dict(family=k[0], entry_id=k[1], kind=v["kind"]) for k, v in snap.items()]
    same_rows(collect(jobs.entry_kinds(spark, folder)), want, ["family", "entry_id"])
    statuses = Counter(v["status"] for v in snap.values())
    assert statuses["VIGENTE"] > 0


def test_current_tender_snapshot(spark, folder, model):
    want = [M.tender_snapshot_row(v) for v in model.snapshot().values() if v["kind"] == "tender"]
    same_rows(collect(jobs.current_tender_snapshot(spark, folder)), want, ["family", "entry_id"])


def test_deleted_records_report(spark, folder, model):
    groups = defaultdict(list)
    for v in model.snapshot().values():
        groups[(v["family"], v["kind"], v["status"])].append(v)
    want = []
    for (fam, kind, status), vs in groups.items():
        eff = [v["effective_at"] for v in vs if v["effective_at"] is not None]
        want.append(dict(family=fam, kind=kind, status=status, records=len(vs),
                         distinct_record_ids=len({v["record_id"] for v in vs if v["record_id"] is not None}),
                         latest_effective_at=max(eff) if eff else None))
    same_rows(collect(jobs.deleted_records_report(spark, folder)), want, ["family", "kind", "status"])


def test_record_id_segments(spark, folder, model):
    want = []
    for r in model.rows:
        state, root = model.parsed[r["landing_id"]]
        if state == "feed":
            for i, e in enumerate(M.children(root, "entry")):
                want.append(dict(landing_id=r["landing_id"], item_pos=i, record_id=M.last_segment(M.text(e, "id")),
                                 archive_name=M.last_segment(r["archive"])))
    same_rows(collect(jobs.record_id_segments(spark, folder)), want, ["landing_id", "item_pos"])


def test_chain_gaps_and_statistics(spark, folder, model):
    copies = model.current_copies()
    chains = model.chains()
    reached = {p["landing_id"] for pages in chains.values() for p in pages}
    want = [dict(store=k[0], family=k[1], page_name=k[2], problem="unreachable", target=None)
            for k, r in copies.items() if r["landing_id"] not in reached]
    dangling = {}
    for (store, fam), pages in chains.items():
        for p in pages:
            nxt = model.next_page(p["landing_id"])
            if nxt is not None and (store, fam, nxt) not in copies:
                want.append(dict(store=store, family=fam, page_name=p["member_name"], problem="dangling", target=nxt))
                dangling.setdefault((store, fam), []).append(nxt)
    same_rows(collect(jobs.chain_gap_report(spark, folder)), want, ["store", "family", "page_name", "problem"])

    stats = []
    for (store, fam), pages in chains.items():
        roots = [model.parsed[p["landing_id"]][1] for p in pages]
        ids = [M.text(e, "id") for root in roots for e in M.children(root, "entry")]
        unreachable = sum(1 for k, r in copies.items() if k[:2] == (store, fam) and r["landing_id"] not in reached)
        stats.append(dict(store=store, family=fam, pages_visited=len(pages), entries_seen=len(ids),
                          distinct_ids=len({i for i in ids if i is not None}),
                          tombstones=sum(len(M.children(root, "deleted-entry")) for root in roots),
                          dangling_next=min(dangling[(store, fam)]) if (store, fam) in dangling else None,
                          unreachable_pages=unreachable))
    same_rows(collect(jobs.feed_statistics(spark, folder)), stats, ["store", "family"])


def test_bad_input_quarantine(spark, folder, model):
    want = [dict(landing_id=r["landing_id"], entry_id=None, reason=model.parsed[r["landing_id"]][0] + "_page")
            for r in model.with_family() if model.parsed[r["landing_id"]][0] != "feed"]
    for k, v in model.first_versions().items():
        what, _ = M.payload(v["entry"])
        reason = "no_payload" if what is None else "no_link" if v["link"] is None else None
        if reason:
            want.append(dict(landing_id=v["landing_id"], entry_id=k[1], reason=reason))
    same_rows(collect(jobs.bad_input_quarantine(spark, folder)), want, ["landing_id", "entry_id"])


def test_code_lists(spark, folder):
    want = [dict(list=k[0], code=k[1], label=v) for k, v in M.code_lists(folder).items()]
    same_rows(collect(jobs.code_lists(spark, folder)), want, ["list", "code"])


def test_archive_links(spark, folder):
    links = M.archive_links(folder)
    same_rows(collect(jobs.archive_links(spark, folder)), links, ["page_id", "pos"])
    firsts = {}
    for link in sorted(links, key=lambda r: r["pos"]):
        firsts.setdefault((link["page_id"], link["period"]), link)
    want = [dict(page_id=k[0], period=k[1], pos=v["pos"], href=v["href"]) for k, v in firsts.items()]
    same_rows(collect(jobs.first_link_per_period(spark, folder)), want, ["page_id", "period"])
    by_page = defaultdict(list)
    for r in want:
        by_page[r["page_id"]].append(r)
    latest = []
    for page_id, rs in by_page.items():
        chosen = sorted(rs, key=lambda r: r["period"])[-5:]
        latest += [dict(page_id=page_id, period=r["period"], rank=i + 1, href=r["href"]) for i, r in enumerate(chosen)]
    same_rows(collect(jobs.latest_archive_periods(spark, folder)), latest, ["page_id", "period"])


def test_archive_members_and_validation(spark, folder):
    want = M.archive_members(folder)
    got = collect(jobs.archive_members(spark, folder))
    # The wording of an error is free; compare whether there is one.
    for rows in (want, got):
        for r in rows:
            r["error"] = r["error"] is not None
    by_archive = defaultdict(list)
    for r in want:
        by_archive[r["archive_id"]].append(r)
    same_rows(got, want, ["archive_id", "member_pos"])
    reasons = {r["archive_id"]: r for r in collect(jobs.archive_validation(spark, folder))}
    for a in M.read(folder, "feed_archives"):
        r = reasons[a["archive_id"]]
        if a["length"] == 0:
            assert r["reason"] == "empty"
        elif a["expected_length"] is not None and a["length"] < a["expected_length"]:
            assert r["reason"] == "truncated"
        elif any(m["error"] for m in by_archive[a["archive_id"]]):
            assert r["reason"] == "corrupt"
        elif not by_archive[a["archive_id"]]:
            assert r["reason"] == "no_pages" and r["page_members"] == 0
        else:
            assert r["accepted"] and r["page_members"] == len(by_archive[a["archive_id"]])
