"""Payload renderers of the output tables against the sequential model."""

from __future__ import annotations

import pytest

import catalogue_model as C
import feed_model as M
from test_feed_model import collect, same_rows
from tenderflow.plans import jobs


@pytest.fixture(scope="module")
def snap(folder):
    return M.Feed(folder).snapshot()


@pytest.fixture(scope="module")
def codes(folder):
    return M.code_lists(folder)


def tenders(snap):
    return [v for v in snap.values() if v["kind"] == "tender"]


def keyed(v, **cols):
    return dict(family=v["family"], entry_id=v["key"], **cols)


def test_code_decoding(spark, folder, snap, codes):
    want = []
    for v in tenders(snap):
        f = C.folder_of(v["entry"])
        want.append(keyed(v, state=C.decode(codes, "folder_status", M.text(f, "ContractFolderStatusCode")),
                          contract_type=C.decode(codes, "contract_type", M.text(f, "ProcurementProject", "TypeCode"))))
    same_rows(collect(jobs.code_decoding(spark, folder)), want, [])


def test_project_renderers(spark, folder, snap):
    rows = [(v, M.child(C.folder_of(v["entry"]), "ProcurementProject")) for v in tenders(snap)]
    same_rows(collect(jobs.cpv_text(spark, folder)), [keyed(v, cpv=C.cpv(p)) for v, p in rows], [])
    same_rows(collect(jobs.location_labels(spark, folder)), [keyed(v, location=C.location(p)) for v, p in rows], [])


def test_party_identifiers(spark, folder, snap):
    want = []
    for v in snap.values():
        what, node = M.payload(v["entry"])
        if what is None:
            continue
        party = M.child(M.child(node, "LocatedContractingParty"), "Party")
        want.append(keyed(v, buyer_tax_id=C.party_id(party, "NIF"), buyer_dir3=C.party_id(party, "DIR3"),
                          buyer_platform_id=C.party_id(party, "ID_PLATAFORMA")))
    same_rows(collect(jobs.party_identifiers(spark, folder)), want, [])
    want = [keyed(v, buyer_platform_id=C.platform_id(
        M.child(M.child(C.folder_of(v["entry"]), "LocatedContractingParty"), "Party"))) for v in tenders(snap)]
    same_rows(collect(jobs.buyer_platform_ids(spark, folder)), want, [])


def test_funding_flags_and_deadlines(spark, folder, snap, codes):
    want = [keyed(v, eu_funding=C.eu_funding(M.child(C.folder_of(v["entry"]), "TenderingTerms"), codes))
            for v in tenders(snap)]
    same_rows(collect(jobs.eu_funding_labels(spark, folder)), want, [])
    want = []
    for v in tenders(snap):
        f = C.folder_of(v["entry"])
        want.append(keyed(v, mixed_contract=C.yes_no(M.text(f, "ProcurementProject", "MixContractIndicator")),
                          over_threshold=C.yes_no(M.text(f, "TenderingProcess", "OverThresholdIndicator")),
                          e_auction=C.yes_no(M.text(f, "TenderingProcess", "AuctionTerms",
                                                    "AuctionConstraintIndicator"))))
    same_rows(collect(jobs.yes_no_flags(spark, folder)), want, [])
    want = []
    for v in tenders(snap):
        tp = M.child(C.folder_of(v["entry"]), "TenderingProcess")
        want.append(keyed(v, bid_deadline=C.deadline(M.child(tp, "TenderSubmissionDeadlinePeriod")),
                          request_deadline=C.deadline(M.child(tp, "ParticipationRequestReceptionPeriod"))))
    same_rows(collect(jobs.submission_deadlines(spark, folder)), want, [])


def test_first_publication_dates(spark, folder, snap):
    want = [keyed(v, kind=v["kind"], first_published=C.first_published(v["entry"], v["kind"] != "tender"))
            for v in snap.values() if M.payload(v["entry"])[0] is not None]
    same_rows(collect(jobs.first_publication_dates(spark, folder)), want, [])


def test_award_rows_and_lots(spark, folder, snap):
    awards, lots = [], []
    for v in tenders(snap):
        f = C.folder_of(v["entry"])
        for pos, r in enumerate(M.children(f, "TenderResult")):
            winner = M.child(r, "WinningParty")
            wid = M.child(M.child(winner, "PartyIdentification"), "ID")
            lot_id, matched, project = C.resolve_lot(f, r)
            awards.append(keyed(v, result_pos=pos, record_id=v["record_id"], file_number=M.text(f, "ContractFolderID"),
                                lot=lot_id if lot_id is not None else "Sin lotes",
                                outcome_code=M.text(r, "ResultCode"), award_date=M.xsd_date(M.text(r, "AwardDate")),
                                winner_name=M.text(winner, "PartyName", "Name"),
                                winner_id_scheme=None if wid is None else wid.get("schemeName"),
                                winner_id=None if wid is None else (wid.text or ""),
                                awarded_net=M.plain_decimal(M.text(r, "AwardedTenderedProject", "LegalMonetaryTotal",
                                                                   "TaxExclusiveAmount"))))
            lots.append(keyed(v, result_pos=pos, lot=lot_id if lot_id is not None else "Sin lotes", matched_lot=matched,
                              lot_subject=C.project_name(project),
                              lot_budget_net=M.plain_decimal(M.text(project, "BudgetAmount", "TaxExclusiveAmount"))))
    same_rows(collect(jobs.award_rows(spark, folder)), awards, [])
    same_rows(collect(jobs.lot_resolution(spark, folder)), lots, [])


def test_assignments_consultations_and_cleaning(spark, folder, snap):
    want = []
    for v in snap.values():
        if v["kind"] != "assignment":
            continue
        f = C.folder_of(v["entry"])
        r0 = M.child(f, "TenderResult")
        winner = M.child(r0, "WinningParty")
        want.append(keyed(v, record_id=v["record_id"], status=v["status"], effective_at=v["effective_at"],
                          subject=C.clean(C.project_name(M.child(f, "ProcurementProject"))),
                          award_date=M.xsd_date(M.text(r0, "AwardDate")),
                          provider_name=M.text(winner, "PartyName", "Name"),
                          provider_tax_id=C.party_id(winner, "NIF")))
    same_rows(collect(jobs.assignment_providers(spark, folder)), want, [])
    want = []
    for v in snap.values():
        if v["kind"] != "consultation":
            continue
        c = C.consultation_of(v["entry"])
        name = C.project_name(M.child(c, "ProcurementProject"))
        want.append(keyed(v, record_id=v["record_id"], status=v["status"], effective_at=v["effective_at"],
                          consultation_number=M.text(c, "PreliminaryMarketConsultationID"),
                          start_date=M.xsd_date(M.text(c, "PlannedDate")),
                          reply_deadline=M.xsd_date(M.text(c, "LimitDate")),
                          subject=C.clean(name), future_subject=name,
                          submission_url=M.text(c, "Attachment", "ExternalReference", "URI")))
    same_rows(collect(jobs.consultation_summary(spark, folder)), want, [])
    want = []
    for v in snap.values():
        if v["kind"] in ("assignment", "consultation"):
            _, node = M.payload(v["entry"])
            raw = C.project_name(M.child(node, "ProcurementProject"))
            want.append(keyed(v, kind=v["kind"], raw=raw, clean=C.clean(raw)))
    got = collect(jobs.subject_cleaning(spark, folder))
    same_rows(got, want, [])
    for r in got:
        assert r["clean"] is None or (r["clean"].isascii() and len(r["clean"]) <= 4000)


def test_entry_timestamps(spark, folder, snap):
    want = []
    for v in snap.values():
        w = M.wall(v["updated"])
        inst = M.instant(v["updated"])
        want.append(keyed(v, updated_raw=v["updated"], updated_wall=w,
                          updated_instant=None if inst is None else inst.replace(tzinfo=None),
                          updated_date=None if w is None else w.date()))
    same_rows(collect(jobs.entry_timestamps(spark, folder)), want, [])


def test_export_formatting(spark, folder, snap):
    want = []
    for v in tenders(snap):
        row = M.tender_snapshot_row(v)
        want.append(keyed(v, budget_net_text=C.money_text(row["budget_net"]),
                          effective_at_text=C.long_date_text(v["effective_at"]),
                          first_published_text=C.short_date_text(C.first_published(v["entry"], False))))
    same_rows(collect(jobs.export_formatting(spark, folder)), want, [])


def test_feed_order_export(spark, folder, snap):
    rows = []
    for v in tenders(snap):
        results = M.children(C.folder_of(v["entry"]), "TenderResult")
        for pos in (range(len(results)) if results else [None]):
            rows.append((v["family"], v["source_ord"], v["page_pos"], v["item_pos"], -1 if pos is None else pos,
                         v["key"], v["record_id"], pos))
    rows.sort()
    want, counters = [], {}
    for fam, *_, key, rid, pos in rows:
        n = counters.get(fam, 0)
        counters[fam] = n + 1
        want.append(dict(family=fam, export_pos=n, entry_id=key, record_id=rid, result_pos=pos))
    got = collect(jobs.feed_order_export(spark, folder))
    same_rows(got, want, [])
    for fam in counters:
        positions = [r["export_pos"] for r in got if r["family"] == fam]
        assert positions == sorted(positions)
