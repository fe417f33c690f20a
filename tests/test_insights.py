"""History, spending, companies, repeated calls and forecasts against plain restatements."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import statistics
import unicodedata
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

import feed_model as M
from test_feed_model import collect, same_rows
from tenderflow.plans import insights, jobs


def test_tender_history(spark, folder):
    versions, markers = defaultdict(dict), defaultdict(set)
    for r in sorted((r for t in ("feed_pages", "source_pages") for r in M.read(folder, t)), key=lambda r: r["landing_id"]):
        family, (state, root) = M.family(r["member_name"]), M.parse_page(r["xml"])
        if not family or state != "feed":
            continue
        for t in M.children(root, "deleted-entry"):
            if M.instant(t.get("when")):
                markers[family, t.get("ref")].add(M.instant(t.get("when")))
        for e in reversed(M.children(root, "entry")):  # the first on a page wins
            what, body = M.payload(e)
            start = M.instant(M.text(e, "updated"))
            if what == "folder" and start:
                versions[family, M.text(e, "id")][start] = (M.text(body, "ContractFolderStatusCode"),
                                                            M.plain_decimal(M.text(body, "ProcurementProject", "BudgetAmount", "TaxExclusiveAmount")))
    want = []
    for key, states in versions.items():
        periods = []
        for start in sorted(states):
            ends = [t for t in states if t > start] + [t for t in markers[key] if t >= start]
            end = min(ends, default=None)
            if end == start:
                continue
            if periods and periods[-1][1] == start and periods[-1][2] == states[start]:
                periods[-1] = (periods[-1][0], end, states[start])
            else:
                periods.append((start, end, states[start]))
        want += [(*key, start, end, *state) for start, end, state in periods]
    plain = lambda t: t and (t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t)
    got = [(r.family, r.entry_id, plain(r.valid_from.astimezone()), r.valid_to and plain(r.valid_to.astimezone()), r.state_code, r.budget_net)
           for r in insights.tender_history(spark, folder).collect()]
    assert sorted(map(str, got)) == sorted(str((f, i, plain(a), plain(b), s, n)) for f, i, a, b, s, n in want)


@pytest.fixture(scope="module")
def awards(spark, folder):
    """Awards with the project that each belongs to."""
    return insights._awards(spark, folder).toPandas()


def test_spending_totals(spark, folder, awards):
    groups = defaultdict(list)
    for a in awards[awards.awarded_net.notna()].itertuples():
        codes = (a.project and a.project.RequiredCommodityClassification) or []
        code = (codes[0].ItemClassificationCode if codes else None) or ""
        place = (a.project and a.project.RealizedLocation and a.project.RealizedLocation.CountrySubentityCode) or ""
        own = (a.award_date.strftime("%Y-%m") if isinstance(a.award_date, dt.date) else "none", code[:2] if re.match("[0-9]{2}", code) else "none", place.strip().upper() or "none")
        for key in product(*[(value, "all") for value in own]):
            groups[key].append(((a.winner_id or "").strip().upper(), a.awarded_net))
    want = [dict(month=m, division=d, region=r, awards=len(g), suppliers=len({s for s, _ in g} - {""}), awarded_net=sum(n for _, n in g)) for (m, d, r), g in groups.items()]
    same_rows(collect(insights.spending_totals(spark, folder)), want, [])


def test_supplier_companies(spark, folder, awards):
    plain = lambda s: "".join(c for c in unicodedata.normalize("NFD", (s or "").upper()) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
    pairs = defaultdict(list)
    for a in awards.itertuples():
        pairs[(a.winner_id or "").strip().upper(), plain(a.winner_name)].append(a.awarded_net if isinstance(a.awarded_net, Decimal) else Decimal(0))
    pairs.pop(("", ""), None)
    companies = [{p} for p in pairs]
    for at in (0, 1):
        for value in {p[at] for p in pairs} - {""}:
            together = [c for c in companies if any(p[at] == value for p in c)]
            companies = [c for c in companies if c not in together] + [set().union(*together)]
    least = lambda c, at: min((p[at] for p in c if p[at]), default="")
    want = [dict(supplier_id=p[0], supplier_name=p[1], company_id=least(c, 0), company_name=least(c, 1), awards=len(pairs[p]), awarded_net=sum(pairs[p]),
                 company_net=sum(sum(pairs[q]) for q in c)) for c in companies for p in c]
    same_rows(collect(insights.supplier_companies(spark, folder)), want, [])


@pytest.mark.parametrize("name, after, top", [("odd", dt.datetime(2024, 7, 1), 10), ("sf0.001", dt.datetime(2023, 1, 1), 3)])
def test_call_suppliers(spark, data_root, name, after, top):
    folder = os.path.join(data_root, name)
    kinds = lambda project: {c[:3] for c in (M.text(n, "ItemClassificationCode") or "" for n in M.children(project, "RequiredCommodityClassification")) if re.match("[0-9]{3}", c)}
    deadlines = {(r.family, r.entry_id): r.bid_deadline for r in jobs.submission_deadlines(spark, folder).collect()}
    amounts = {(r.family, r.entry_id, r.result_pos): r for r in jobs.award_rows(spark, folder).collect()}
    calls, awards = {}, []
    for v in M.Feed(folder).snapshot().values():
        key = v["family"], v["key"]
        if v["kind"] != "tender" or key not in deadlines:
            continue
        body = M.payload(v["entry"])[1]
        if v["status"] == "VIGENTE" and M.text(body, "ContractFolderStatusCode") == "PUB" and deadlines[key] and deadlines[key] > after:
            calls[key] = kinds(M.child(body, "ProcurementProject"))
        for i, _ in enumerate(M.children(body, "TenderResult")):
            award = amounts[*key, i]
            lots = [x for x in M.children(body, "ProcurementProjectLot") if M.text(x, "ID") in (None, award.lot)][:1]
            whole = not lots or M.text(lots[0], "ID") is None
            if (award.winner_id or "").strip():
                awards.append((key, award.winner_id.strip().upper(), kinds(M.child(body if whole else lots[0], "ProcurementProject")), award.awarded_net or 0))
    want = []
    for key, wanted in calls.items():
        found = defaultdict(list)
        for other, supplier, own, net in awards:
            if other != key and own & wanted:
                found[supplier].append(net)
        best = sorted((-len(n), -sum(n), s) for s, n in found.items())[:top]
        want += [dict(family=key[0], entry_id=key[1], rank=i + 1, supplier_id=s, awards=-n, awarded_net=-net) for i, (n, net, s) in enumerate(best)]
    assert want
    same_rows(collect(insights.call_suppliers(spark, folder, after, top)), want, [])


def test_similar_tenders(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    subjects = {(r.family, r.entry_id): r for r in jobs.current_tender_snapshot(spark, folder).select("family", "entry_id", insights.clean_text("subject").alias("subject")).collect()}
    buyers = defaultdict(list)
    for r in jobs.party_identifiers(spark, folder).collect():
        key = r.family, r.entry_id
        words = set(re.findall("[a-z0-9]+", (subjects[key].subject or "").lower())) if key in subjects else None
        if words and (r.buyer_tax_id or "").strip():
            buyers[r.buyer_tax_id.strip().upper()].append((r.entry_id, r.family, words))
    for tenths in (8, 4):
        want = {(f, i, g, j, buyer): len(v & w) / len(v | w) for buyer, all_ in buyers.items() for i, f, v in all_ for j, g, w in all_
                if (i, f) < (j, g) and 10 * len(v & w) >= tenths * len(v | w)}
        assert {tuple(r)[:5]: r.similarity for r in insights.similar_tenders(spark, folder, tenths).collect()} == want
    assert want


def test_forecasts_do_about_as_well_as_the_median_at_least(spark, data_root):
    folder, since = os.path.join(data_root, "sf0.01"), dt.date(2024, 6, 1)
    amounts = {(r.family, r.entry_id, r.result_pos): r for r in jobs.award_rows(spark, folder).filter("award_date IS NOT NULL").collect()}
    forecasts = {tuple(r)[:3]: r.forecast_net for r in insights.award_forecast(spark, folder).collect()}
    assert set(forecasts) == {k for k, r in amounts.items() if r.award_date >= since} and min(forecasts.values()) > 0
    usual = statistics.median(r.awarded_net for r in amounts.values() if r.award_date < since and r.awarded_net)
    error = lambda of: statistics.mean(abs(math.log(of(k)) - math.log(amounts[k].awarded_net)) for k in forecasts if (amounts[k].awarded_net or 0) > 0)
    assert error(forecasts.get) <= 1.2 * error(lambda _: usual)


def test_calls_do_not_meet_every_supplier_of_their_kinds(spark):
    award = lambda n, supplier, *kinds: ("f", f"t{n}", supplier, list(kinds), Decimal(n % 7))
    rows = [award(n, f"S{n:03}", "450" if n % 2 else "331") for n in range(300)]
    # Ahead only when both kinds are added up.
    rows += [award(n, f"BOTH{n % 3}", *kinds) for n, kinds in enumerate([["450"], ["450", "331"], ["331"]] * 3, 300)]
    awards = spark.createDataFrame(rows, "family string, entry_id string, supplier_id string, kinds array<string>, net decimal(30,4)")
    wants = {"c1": ["331", "450"], "t301": ["450"], "c2": ["331"]}
    calls = spark.createDataFrame([("f", c, w) for c, w in wants.items()], "family string, entry_id string, wanted array<string>")
    want = []
    for call, kinds in wants.items():
        nets = defaultdict(list)
        for _, tender, supplier, has, net in rows:
            if tender != call and set(has) & set(kinds):
                nets[supplier].append(net)
        first = sorted(nets, key=lambda s: (-len(nets[s]), -sum(nets[s]), s))[:4]
        want += [("f", call, i, s, len(nets[s]), sum(nets[s])) for i, s in enumerate(first, 1)]
    assert sorted(map(tuple, insights._ranked_suppliers(calls, awards, 4).collect())) == sorted(want)
    won = awards.groupBy("supplier_id", "kinds").agg(F.count("*").alias("awards"), F.sum("net").alias("net"))
    assert insights._contenders(calls.selectExpr("wanted", "4 AS places"), won).groupBy("wanted").count().agg(F.max("count")).first()[0] <= 4 * 2 + 3
