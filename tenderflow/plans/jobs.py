"""Named jobs over a folder of landing tables.

Each job takes ``(spark, folder)`` where ``folder`` holds ``feed_pages.parquet``
and the other landing tables, and returns a DataFrame.  Parameters that a
deployment sets (as-of date, retention months, layout) are keyword arguments
with the defaults of the scheduled job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderflow.functions import fields
from tenderflow.functions.names import family_of, last_segment, name_date, name_period, next_name
from tenderflow.functions.text import clean_text
from tenderflow.functions.times import deadline, instant, wall_time, xsd_date
from tenderflow.functions.values import plain_decimal, yes_no
from tenderflow.operators import catalog as cat_ops
from tenderflow.operators.codes import decode
from tenderflow.operators.landing import current_copies, duplicate_landings, retain, with_family
from tenderflow.plans import tables
from tenderflow.plans.feed import Feed
from tenderflow.session import cut_lineage, keep, spread, stored
from tenderflow.sources.archives import unpack_archives, validate_archives
from tenderflow.sources.codelists import read_code_lists
from tenderflow.sources.links import extract_links
from tenderflow.sources.pages import explode_entries, explode_tombstones, next_link, parse_pages
from tenderflow.sources.tables import read_table

AS_OF = dt.date(2024, 7, 31)
MONTHS = 5


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")


def _spread_pages(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Selected columns of every landed page, ``landing_id`` among them, spread over all cores for parsing."""
    pages = _pages(spark, folder)
    return spread(pages.select(*cols), "landing_id", scan=pages)


def _feed(spark: SparkSession, folder: str) -> Feed:
    return Feed(_pages(spark, folder))


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    return keep(read_code_lists(read_table(spark, folder, "code_list_files")))


# -- parsing every landing -------------------------------------------------------------
def feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of every parseable landed page with positions, ids, links, times and payload kind."""
    parsed = parse_pages(_spread_pages(spark, folder, "landing_id", "xml"), level="entries")
    ent = explode_entries(parsed.filter(F.col("page_state") == "feed"), ["landing_id"])
    return ent.select("landing_id", "item_pos", F.col("e.id").alias("entry_id"),
                      F.get(F.col("e.link"), 0)["_href"].alias("link"), F.col("e.updated").alias("updated"),
                      "payload")


def feed_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion markers of every parseable landed page with positions."""
    parsed = parse_pages(_spread_pages(spark, folder, "landing_id", "xml"), level="tombstones")
    return explode_tombstones(parsed.filter(F.col("page_state") == "feed"), ["landing_id"])


def page_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Next page of every parseable landing with a family (NULL when its last link is not next)."""
    landed = with_family(_spread_pages(spark, folder, "landing_id", "store", "member_name", "xml"))
    parsed = parse_pages(landed, level="links").filter(F.col("page_state") == "feed")
    return parsed.select("landing_id", "store", "family", F.col("member_name").alias("page_name"),
                         next_name(next_link(F.col("page"))).alias("next_page"))


def record_id_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Last path segment of entry ids and archive names, per entry of every parseable page."""
    parsed = parse_pages(_spread_pages(spark, folder, "landing_id", "archive", "xml"), level="ids")
    ent = parsed.filter(F.col("page_state") == "feed").select("landing_id", "archive", F.posexplode("page.entry").alias("item_pos", "e"))
    return ent.select("landing_id", "item_pos", last_segment(F.col("e.id")).alias("record_id"),
                      last_segment(F.col("archive")).alias("archive_name"))


# -- landing metadata --------------------------------------------------------------------
def member_families(spark: SparkSession, folder: str) -> DataFrame:
    """Family of every landed page by name; pages of no family are dropped."""
    return with_family(_pages(spark, folder).select("landing_id", "store", "member_name"))


def page_name_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Month and date written in each landed page name and archive name."""
    p = _pages(spark, folder)
    return p.select("landing_id", "member_name", name_period(F.col("member_name")).alias("name_period"),
                    name_date(F.col("member_name")).alias("name_date"),
                    name_period(F.col("archive")).alias("archive_period"))


def current_page_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Newest landing of each page name per store and family, with the number of landings."""
    landed = with_family(_pages(spark, folder).select("landing_id", "store", "archive", "load_seq",
                                                      "member_pos", "member_name"))
    return current_copies(landed).select("store", "family", "member_name", "landing_id", "period",
                                         "load_seq", "copies")


def duplicate_landings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Page names landed more than once per store and whether the copies differ."""
    landed = with_family(_pages(spark, folder).select("store", "member_name", "landed_at", "xml"))
    return duplicate_landings(landed)


def page_retention(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """Landed pages inside the retention window (undated pages stay)."""
    landed = with_family(_pages(spark, folder).select("landing_id", "member_name"))
    return retain(landed, as_of, months).select("landing_id", "member_name", "page_date")


# -- chain -------------------------------------------------------------------------------
def chain_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Start page of each store and family, flagged when the expected head name is absent."""
    return _feed(spark, folder).heads.select("store", "family", "head_name", "landing_id", "fallback")


def chain_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Visiting position of every page reachable from its head."""
    return _feed(spark, folder).chain.select("store", "family", "page_pos", "page_name", "landing_id")


def chain_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current copies never reached, and reached pages whose next link names a page never landed."""
    feed = _feed(spark, folder)
    chain = feed.chain
    copies = feed.copies.select("store", "family", F.col("member_name").alias("page_name"), "landing_id")
    unreachable = (copies.join(chain.select("landing_id"), "landing_id", "left_anti")
                   .select("store", "family", "page_name", F.lit("unreachable").alias("problem"),
                           F.lit(None).cast("string").alias("target")))
    targets = copies.select("store", "family", F.col("page_name").alias("next_page"), F.lit(True).alias("_known"))
    dangling = (chain.filter(F.col("next_page").isNotNull())
                .join(targets, ["store", "family", "next_page"], "left")
                .filter(F.col("_known").isNull())
                .select("store", "family", "page_name", F.lit("dangling").alias("problem"),
                        F.col("next_page").alias("target")))
    return unreachable.unionByName(dangling)


def feed_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Pages visited, entries seen, distinct ids and tombstones per store and family, with chain gaps."""
    feed = _feed(spark, folder)
    # One parse of the visited pages, reduced to counts and ids, feeds both aggregations.
    per_page = keep(feed.visited_pages("entries").select(
        "store", "family", "landing_id",
        F.coalesce(F.size("page.entry"), F.lit(0)).alias("n_entries"),
        F.coalesce(F.size("page.`deleted-entry`"), F.lit(0)).alias("n_tombs"),
        F.transform(F.coalesce(F.col("page.entry"), F.array()), lambda e: e["id"]).alias("ids")))
    ids = per_page.select("store", "family", F.explode("ids").alias("entry_id"))
    distinct_ids = ids.groupBy("store", "family").agg(F.count_distinct("entry_id").alias("distinct_ids"))
    counts = per_page.groupBy("store", "family").agg(
        F.count(F.lit(1)).alias("pages_visited"), F.sum("n_entries").cast("bigint").alias("entries_seen"),
        F.sum("n_tombs").cast("bigint").alias("tombstones"))
    copies = feed.copies.select("store", "family", F.col("member_name").alias("page_name"), "landing_id")
    unreachable = (copies.join(feed.chain.select("landing_id"), "landing_id", "left_anti")
                   .groupBy("store", "family").agg(F.count(F.lit(1)).alias("unreachable_pages")))
    known = copies.select("store", "family", F.col("page_name").alias("next_page"), F.lit(True).alias("_known"))
    dangling = (feed.chain.filter(F.col("next_page").isNotNull())
                .join(known, ["store", "family", "next_page"], "left").filter(F.col("_known").isNull())
                .groupBy("store", "family").agg(F.min("next_page").alias("dangling_next")))
    heads = feed.heads.select("store", "family")
    out = (heads.join(counts, ["store", "family"], "left").join(distinct_ids, ["store", "family"], "left")
           .join(dangling, ["store", "family"], "left").join(unreachable, ["store", "family"], "left"))
    return out.select("store", "family",
                      F.coalesce("pages_visited", F.lit(0)).cast("bigint").alias("pages_visited"),
                      F.coalesce("entries_seen", F.lit(0)).cast("bigint").alias("entries_seen"),
                      F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
                      F.coalesce("tombstones", F.lit(0)).cast("bigint").alias("tombstones"),
                      "dangling_next",
                      F.coalesce("unreachable_pages", F.lit(0)).cast("bigint").alias("unreachable_pages"))


# -- change log -------------------------------------------------------------------------
def visited_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry on a visited page, in visiting order."""
    pages = _feed(spark, folder).visited_pages("ids")
    ent = pages.select("family", "source_ord", "page_pos", "store", F.posexplode("page.entry").alias("item_pos", "e"))
    return ent.select("family", "source_ord", "page_pos", "item_pos", "store", F.col("e.id").alias("entry_id"), F.col("e.updated").alias("updated"))


def first_versions(spark: SparkSession, folder: str) -> DataFrame:
    """First version of each record in visiting order."""
    return _feed(spark, folder).first_versions("entries").select(
        "family", "entry_id", "record_id", "store", "page_pos", "item_pos", "updated_at")


def first_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """First deletion marker per referenced id in visiting order."""
    return _feed(spark, folder).first_tombstones().select(
        "family", "ref", "store", "page_pos", "item_pos", wall_time(F.col("when")).alias("when_at"))


def attached_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Each first version with the wall time of the first tombstone of its id, when it applies."""
    return _feed(spark, folder).first_versions("entries").select(
        "family", "entry_id", wall_time(F.col("tomb_when")).alias("tomb_when_at"))


def record_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle status and effective time of each current record."""
    return _feed(spark, folder).snapshot("entries").select("family", "entry_id", "record_id", "status", "effective_at")


def entry_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of each current record: tender, assignment or consultation."""
    return _feed(spark, folder).snapshot("entries").select("family", "entry_id", "kind")


def entry_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Update time of each current record as written, as wall time, as instant and as date."""
    fv = _feed(spark, folder).first_versions("entries")
    wall = wall_time(F.col("updated"))
    return fv.select("family", "entry_id", F.col("updated").alias("updated_raw"),
                     wall.alias("updated_wall"), instant(F.col("updated")).alias("updated_instant"),
                     F.when(wall.isNotNull(), xsd_date(F.col("updated"))).alias("updated_date"))


def deleted_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current records per family, kind and status."""
    snap = _feed(spark, folder).snapshot("entries")
    return snap.groupBy("family", "kind", "status").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("record_id").alias("distinct_record_ids"),
        F.max("effective_at").alias("latest_effective_at"))


def bad_input_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages that cannot be parsed, and current entries without payload or link, with a reason.

    The rows are written below the shared work folder, where they stay after the job.
    """
    pages = with_family(_spread_pages(spark, folder, "landing_id", "member_name", "xml"))
    states = parse_pages(pages, level="links").filter(F.col("page_state") != "feed")
    bad_pages = states.select("landing_id", F.lit(None).cast("string").alias("entry_id"),
                              F.concat(F.col("page_state"), F.lit("_page")).alias("reason"))
    fv = _feed(spark, folder).first_versions("entries")
    reason = (F.when(F.col("payload").isNull(), F.lit("no_payload"))
              .when(F.col("link").isNull(), F.lit("no_link")))
    bad_entries = fv.select("landing_id", "entry_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return stored(bad_pages.unionByName(bad_entries), "quarantine")


# -- snapshot slices ----------------------------------------------------------------------
def _tender_snapshot(feed: Feed, level: str = "full") -> DataFrame:
    return feed.snapshot(level).filter(F.col("kind") == "tender")


def current_tender_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current state and budget of every tender."""
    return snapshot_columns(_tender_snapshot(_feed(spark, folder), "tender_snapshot"))


def snapshot_columns(snap: DataFrame) -> DataFrame:
    folder = F.col("e.ContractFolderStatus")
    project = folder["ProcurementProject"]
    return snap.select("family", "entry_id", "record_id", "link", "effective_at", "status",
                       folder["ContractFolderID"].alias("file_number"),
                       F.get(project["Name"], 0).alias("subject"),
                       plain_decimal(project["BudgetAmount"]["TaxExclusiveAmount"]).alias("budget_net"))


def code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """(list, code, label) rows of the code-list files."""
    return read_code_lists(read_table(spark, folder, "code_list_files"))


def code_decoding(spark: SparkSession, folder: str) -> DataFrame:
    """Folder status and contract type of current tenders decoded to labels."""
    snap = _tender_snapshot(_feed(spark, folder))
    codes = _codes(spark, folder)
    f = F.col("e.ContractFolderStatus")
    out = snap.select("family", "entry_id", f["ContractFolderStatusCode"].alias("state"),
                      f["ProcurementProject"]["TypeCode"].alias("contract_type"))
    out = decode(out, "state", codes, "folder_status")
    return decode(out, "contract_type", codes, "contract_type")


def _payload(kind_col="kind"):
    return F.when(F.col(kind_col) == "consultation", F.col("e.PreliminaryMarketConsultationStatus.ValidNoticeInfo")) \
        .otherwise(F.col("e.ContractFolderStatus.ValidNoticeInfo"))


def first_publication_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest publication date of each current record with a payload."""
    snap = _feed(spark, folder).snapshot("full").filter(F.col("payload").isNotNull())
    return snap.select("family", "entry_id", "kind",
                       fields.first_publication(_payload(), F.col("kind") != "tender").alias("first_published"))


def cpv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Classification codes of each current tender as semicolon-terminated text."""
    snap = _tender_snapshot(_feed(spark, folder))
    return snap.select("family", "entry_id", fields.cpv_text(F.col("e.ContractFolderStatus.ProcurementProject")).alias("cpv"))


def location_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Place of execution of each current tender as ``code - name``."""
    snap = _tender_snapshot(_feed(spark, folder))
    return snap.select("family", "entry_id",
                       fields.location_label(F.col("e.ContractFolderStatus.ProcurementProject")).alias("location"))


def _buyer_party():
    return F.when(F.col("payload") == "consultation",
                  F.col("e.PreliminaryMarketConsultationStatus.LocatedContractingParty.Party")) \
        .otherwise(F.col("e.ContractFolderStatus.LocatedContractingParty.Party"))


def party_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer's tax, DIR3 and platform identifiers by scheme."""
    snap = _feed(spark, folder).snapshot("full").filter(F.col("payload").isNotNull())
    party = _buyer_party()
    return snap.select("family", "entry_id", fields.party_id(party, "NIF").alias("buyer_tax_id"),
                       fields.party_id(party, "DIR3").alias("buyer_dir3"),
                       fields.party_id(party, "ID_PLATAFORMA").alias("buyer_platform_id"))


def buyer_platform_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tender buyer's platform id."""
    snap = _tender_snapshot(_feed(spark, folder))
    return snap.select("family", "entry_id",
                       fields.platform_id(F.col("e.ContractFolderStatus.LocatedContractingParty.Party"))
                       .alias("buyer_platform_id"))


def eu_funding_labels(spark: SparkSession, folder: str) -> DataFrame:
    """European funding of each current tender: flag, then the decoded fund."""
    snap = _tender_snapshot(_feed(spark, folder))
    terms = F.col("e.ContractFolderStatus.TenderingTerms")
    rows = snap.select("family", "entry_id", fields.eu_flag(terms).alias("flag"), fields.eu_fund(terms).alias("fund"))
    rows = decode(rows, "fund", _codes(spark, folder), "funding_programme", "fund_label")
    return rows.select("family", "entry_id",
                       fields.eu_funding(F.col("flag"), F.col("fund"), F.col("fund_label")).alias("eu_funding"))


def yes_no_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed-contract, over-threshold and e-auction indicators as Sí, No or NULL."""
    snap = _tender_snapshot(_feed(spark, folder))
    f = F.col("e.ContractFolderStatus")
    tp = f["TenderingProcess"]
    return snap.select("family", "entry_id", yes_no(f["ProcurementProject"]["MixContractIndicator"]).alias("mixed_contract"),
                       yes_no(tp["OverThresholdIndicator"]).alias("over_threshold"),
                       yes_no(tp["AuctionTerms"]["AuctionConstraintIndicator"]).alias("e_auction"))


def submission_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Bid and participation-request deadlines as local wall times."""
    snap = _tender_snapshot(_feed(spark, folder))
    tp = F.col("e.ContractFolderStatus.TenderingProcess")
    bid, req = tp["TenderSubmissionDeadlinePeriod"], tp["ParticipationRequestReceptionPeriod"]
    return snap.select("family", "entry_id", deadline(bid["EndDate"], bid["EndTime"]).alias("bid_deadline"),
                       deadline(req["EndDate"], req["EndTime"]).alias("request_deadline"))


def award_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lot, outcome, award date, winner and awarded amount per result of each current tender."""
    rows = tables.with_results(_tender_snapshot(_feed(spark, folder)), "family", "entry_id", "record_id",
                               F.col("e.ContractFolderStatus.ContractFolderID").alias("file_number"))
    r = F.col("r")
    winner = r["WinningParty"]
    wid = F.get(winner["PartyIdentification"], 0)["ID"]
    return rows.select("family", "entry_id", "result_pos", "record_id", "file_number",
                       F.coalesce(F.col("lot_id"), F.lit("Sin lotes")).alias("lot"),
                       r["ResultCode"].alias("outcome_code"), xsd_date(r["AwardDate"]).alias("award_date"),
                       F.get(winner["PartyName"], 0)["Name"].alias("winner_name"),
                       wid["_schemeName"].alias("winner_id_scheme"), wid["_VALUE"].alias("winner_id"),
                       plain_decimal(r["AwardedTenderedProject"]["LegalMonetaryTotal"]["TaxExclusiveAmount"])
                       .alias("awarded_net"))


def buyer_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """How each buyer's awarded money is spread over its suppliers.

    Parties are told apart by their identifiers, whatever their case and outer spaces;
    awards without an amount or without either identifier are left out.
    """
    clean = lambda party: F.upper(F.regexp_replace(party, r"^\s+|\s+$", ""))
    r = F.col("r")
    awards = tables.with_results(_tender_snapshot(_feed(spark, folder)), clean(fields.party_id(_buyer_party(), "NIF")).alias("buyer_tax_id")).select(
        "buyer_tax_id",
        clean(F.get(r["WinningParty"]["PartyIdentification"], 0)["ID"]["_VALUE"]).alias("winner_id"),
        plain_decimal(r["AwardedTenderedProject"]["LegalMonetaryTotal"]["TaxExclusiveAmount"]).alias("net"))
    pairs = (awards.filter("buyer_tax_id != '' AND winner_id != '' AND net IS NOT NULL").groupBy("buyer_tax_id", "winner_id")
             .agg(F.count("*").alias("awards"), F.sum("net").cast("decimal(30,4)").alias("awarded_net")))
    buyer = Window.partitionBy("buyer_tax_id")
    total = F.sum("awarded_net").over(buyer).cast("double")
    return pairs.select("*", F.when(total != 0, F.col("awarded_net").cast("double") / total).alias("share"),
                        F.rank().over(buyer.orderBy(F.desc("awarded_net"))).alias("rank"))


def lot_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Lot of each award result, falling back to the whole project."""
    rows = tables.with_results(_tender_snapshot(_feed(spark, folder)), "family", "entry_id")
    p = F.col("lot_project")
    return rows.select("family", "entry_id", "result_pos", F.coalesce(F.col("lot_id"), F.lit("Sin lotes")).alias("lot"),
                       "matched_lot", F.get(p["Name"], 0).alias("lot_subject"),
                       plain_decimal(p["BudgetAmount"]["TaxExclusiveAmount"]).alias("lot_budget_net"))


def assignment_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned subject, award date and in-house provider of each current assignment."""
    snap = _feed(spark, folder).snapshot("full").filter(F.col("kind") == "assignment")
    f = F.col("e.ContractFolderStatus")
    r0 = F.get(f["TenderResult"], 0)
    return snap.select("family", "entry_id", "record_id", "status", "effective_at",
                       clean_text(F.get(f["ProcurementProject"]["Name"], 0)).alias("subject"),
                       xsd_date(r0["AwardDate"]).alias("award_date"),
                       F.get(r0["WinningParty"]["PartyName"], 0)["Name"].alias("provider_name"),
                       fields.party_id(r0["WinningParty"], "NIF").alias("provider_tax_id"))


def consultation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number, dates, cleaned subject and submission address of each current consultation."""
    snap = _feed(spark, folder).snapshot("full").filter(F.col("kind") == "consultation")
    c = F.col("e.PreliminaryMarketConsultationStatus")
    name = F.get(c["ProcurementProject"]["Name"], 0)
    return snap.select("family", "entry_id", "record_id", "status", "effective_at",
                       c["PreliminaryMarketConsultationID"].alias("consultation_number"),
                       xsd_date(c["PlannedDate"]).alias("start_date"), xsd_date(c["LimitDate"]).alias("reply_deadline"),
                       clean_text(name).alias("subject"), name.alias("future_subject"),
                       c["Attachment"]["ExternalReference"]["URI"].alias("submission_url"))


def subject_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and cleaned subject of each current assignment and consultation."""
    snap = _feed(spark, folder).snapshot("full").filter(F.col("kind").isin("assignment", "consultation"))
    project = F.when(F.col("kind") == "consultation", F.col("e.PreliminaryMarketConsultationStatus.ProcurementProject")) \
        .otherwise(F.col("e.ContractFolderStatus.ProcurementProject"))
    raw = F.get(project["Name"], 0)
    return snap.select("family", "entry_id", "kind", raw.alias("raw"), clean_text(raw).alias("clean"))


def export_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Money and dates of the current tender snapshot rendered as export text."""
    from tenderflow.plans.export import money_text, long_date_text, short_date_text
    snap = _tender_snapshot(_feed(spark, folder))
    f = F.col("e.ContractFolderStatus")
    budget = plain_decimal(f["ProcurementProject"]["BudgetAmount"]["TaxExclusiveAmount"])
    return snap.select("family", "entry_id", money_text(budget).alias("budget_net_text"),
                       long_date_text(F.col("effective_at")).alias("effective_at_text"),
                       short_date_text(fields.first_publication(f["ValidNoticeInfo"])).alias("first_published_text"))


def feed_order_export(spark: SparkSession, folder: str) -> DataFrame:
    """Current tenders and their results in visiting order, numbered per family."""
    from tenderflow.plans.export import in_feed_order
    snap = _tender_snapshot(_feed(spark, folder), "tender_snapshot")
    rows = snap.select("family", "store", "source_ord", "page_pos", "item_pos", "entry_id", "record_id",
                       F.posexplode_outer("e.ContractFolderStatus.TenderResult").alias("result_pos", "_r"))
    return in_feed_order(rows.withColumn("result_pos", F.col("result_pos").cast("int")).drop("_r"))


# -- tables -----------------------------------------------------------------------------
def _tables(spark: SparkSession, folder: str, **kw) -> dict[str, DataFrame]:
    snap = stored(_feed(spark, folder).snapshot("full"), "snapshot")
    return tables.build_tables(snap, _codes(spark, folder), **kw)


def tenders_table(spark: SparkSession, folder: str) -> DataFrame:
    """Tenders table: 4 leading and 32 tender columns."""
    return tables.tenders(_feed(spark, folder).snapshot("full"), _codes(spark, folder))


def award_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results table: one row per award result, 3 leading and 23 result columns."""
    return tables.results(_feed(spark, folder).snapshot("full"), _codes(spark, folder))


def tenders_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Wide layout: tender columns repeated per result."""
    return tables.tenders_wide(_feed(spark, folder).snapshot("full"), _codes(spark, folder))


def in_house_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments table: 4 leading and 20 columns."""
    return tables.assignments(_feed(spark, folder).snapshot("full"), _codes(spark, folder))


def market_consultations(spark: SparkSession, folder: str) -> DataFrame:
    """Consultations table: 4 leading and 20 columns."""
    return tables.consultations(_feed(spark, folder).snapshot("full"), _codes(spark, folder))


def layout_selection(spark: SparkSession, folder: str, split: bool = True,
                     kinds: tuple[str, ...] = ("tender",)) -> DataFrame:
    """Row counts of the tables one layout emits (default: split layout, tenders and results only)."""
    built = _tables(spark, folder, split=split, kinds=kinds)
    parts = [df.groupBy("family").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "family", "rows")
             for name, df in built.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_projection(spark: SparkSession, folder: str, specs=None) -> DataFrame:
    """Project a user-chosen ordered list of extractors over the snapshot (default: a small tender view)."""
    from tenderflow.plans.catalog import leading, tender_columns
    level = "full"
    if specs is None:
        level = "tender"
        chosen = {"file_number", "budget_net", "contract_type", "buyer_tax_id"}
        specs = leading("Link licitación") + [s for s in tender_columns() if s.name in chosen]
    snap = _tender_snapshot(_feed(spark, folder), level)
    return tables.project(snap, specs, _codes(spark, folder))


# -- discovery and archives -------------------------------------------------------------
def archive_links(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly archive links on the listing pages, made absolute, with their month."""
    return extract_links(read_table(spark, folder, "index_pages"))


def first_link_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """First archive link per month on each listing page."""
    return cat_ops.first_link_per_period(archive_links(spark, folder))


def latest_archive_periods(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Newest ``n`` months of archive links per listing page, oldest first."""
    return cat_ops.latest_periods(first_link_per_period(spark, folder), n)


def load_plan(spark: SparkSession, folder: str, months: int = MONTHS) -> DataFrame:
    """Archives to fetch: newest ``months`` on an empty store, else only the newest."""
    landed = with_family(_pages(spark, folder).select("member_name"))
    return cat_ops.plan_load(first_link_per_period(spark, folder), landed, months)


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Page members of every downloaded archive; one error row per unreadable archive."""
    return unpack_archives(read_table(spark, folder, "feed_archives")).drop("store")


def archive_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or rejected archives with the reason."""
    return validate_archives(read_table(spark, folder, "feed_archives"))
