"""Jobs that read more out of the feed than the output tables show: history, spending, suppliers, repeated calls, forecasts."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderflow.functions import fields
from tenderflow.functions.text import clean_text
from tenderflow.functions.times import deadline, instant, xsd_date
from tenderflow.functions.values import plain_decimal
from tenderflow.operators.components import components
from tenderflow.operators.landing import with_family
from tenderflow.plans import tables
from tenderflow.plans.jobs import _feed, _pages, _tender_snapshot
from tenderflow.session import keep, spread, stored
from tenderflow.sources.pages import change_rows, parse_pages
from tenderflow.sources.tables import read_table

MONEY = "decimal(30,4)"


def _party_key(text: Column) -> Column:
    """An identifier without outer spaces, in upper case."""
    return F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))


def _awards(spark: SparkSession, folder: str) -> DataFrame:
    """Every award of the current tenders, with its project: that of its lot, else the whole one."""
    rows = tables.with_results(_tender_snapshot(_feed(spark, folder), "awards"), "family", "entry_id")
    r = F.col("r")
    return rows.select("family", "entry_id", "result_pos", xsd_date(r["AwardDate"]).alias("award_date"),
                       F.get(r["WinningParty"]["PartyName"], 0)["Name"].alias("winner_name"),
                       F.get(r["WinningParty"]["PartyIdentification"], 0)["ID"]["_VALUE"].alias("winner_id"),
                       plain_decimal(r["AwardedTenderedProject"]["LegalMonetaryTotal"]["TaxExclusiveAmount"]).alias("awarded_net"),
                       F.col("lot_project").alias("project"))


def tender_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state and budget that a tender has had, with the time in which it was valid.

    All landed pages count, superseded and unreachable ones too.  A version is valid from its
    update time to the next version or the first deletion marker that does not come before it.
    """
    pages = with_family(_pages(spark, folder).unionByName(read_table(spark, folder, "source_pages")).select("landing_id", "member_name", "xml"))
    log = change_rows(parse_pages(spread(pages, "landing_id"), level="history").filter("page_state = 'feed'"), ["family", "landing_id"], "history")
    status = F.col("e.ContractFolderStatus")
    events = (log.filter("is_tomb OR payload = 'folder'")
              .select("family", F.col("key").alias("entry_id"), "is_tomb", instant(F.coalesce(F.when(F.col("is_tomb"), F.col("when")), "updated")).alias("at"),
                      F.struct("landing_id", (-F.col("item_pos")).alias("place")).alias("copy"),
                      F.struct(status["ContractFolderStatusCode"].alias("state_code"),
                               plain_decimal(status["ProcurementProject"]["BudgetAmount"]["TaxExclusiveAmount"]).alias("budget_net")).alias("state"))
              .filter("at IS NOT NULL").groupBy("family", "entry_id", "is_tomb", "at").agg(F.max_by("state", "copy").alias("state")))
    later = Window.partitionBy("family", "entry_id").orderBy("at")
    marker = F.min(F.when(F.col("is_tomb"), F.col("at"))).over(later.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    version = F.min(F.when(~F.col("is_tomb"), F.col("at"))).over(later.rowsBetween(1, Window.unboundedFollowing))
    # There is one version at most for each time, so the next one is later; a marker at the same time ends a version at once.
    ended = events.select("*", F.least(marker, version).alias("until")).filter("NOT is_tomb AND (until IS NULL OR until > at)")
    goes_on = (F.lag("until").over(later) == F.col("at")) & F.lag("state").over(later).eqNullSafe(F.col("state"))
    period = F.sum(F.when(goes_on, 0).otherwise(1)).over(later)
    return (ended.withColumn("period", period).groupBy("family", "entry_id", "period")
            .agg(F.min("at").alias("valid_from"), F.max_by("until", "at").alias("valid_to"), F.first("state").alias("state"))
            .select("family", "entry_id", "valid_from", "valid_to", "state.state_code", F.col("state.budget_net").cast("decimal(20,4)").alias("budget_net")))


def spending_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Awarded money by month, kind of goods and region, with every subtotal (``all``); missing values count as ``none``."""
    project = F.col("project")
    code = F.get(project["RequiredCommodityClassification"], 0)["ItemClassificationCode"]
    region = _party_key(project["RealizedLocation"]["CountrySubentityCode"])
    detail = _awards(spark, folder).filter("awarded_net IS NOT NULL").select(
        F.coalesce(F.date_format("award_date", "yyyy-MM"), F.lit("none")).alias("month"),
        F.when(code.rlike("^[0-9]{2}"), code.substr(1, 2)).otherwise("none").alias("division"),
        F.when(region != "", region).otherwise("none").alias("region"), F.nullif(_party_key(F.col("winner_id")), F.lit("")).alias("supplier"), "awarded_net")
    keys = ["month", "division", "region"]
    totals = detail.cube(*keys).agg(F.count("*").alias("awards"), F.count_distinct("supplier").alias("suppliers"), F.sum("awarded_net").cast(MONEY).alias("awarded_net"))
    return totals.select(*[F.coalesce(k, F.lit("all")).alias(k) for k in keys], "awards", "suppliers", "awarded_net")


@F.pandas_udf(T.StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    """Letters and digits of a name in upper case, accents removed."""
    def plain(name: str | None) -> str:
        marked = unicodedata.normalize("NFD", (name or "").upper())
        return "".join(c for c in marked if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")

    return names.map(plain)


def supplier_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The ids and name spellings under which suppliers win awards, and the company that each belongs to.

    Awards with the same id or the same name belong to one company, also through others.
    """
    empty = lambda c: F.coalesce(c, F.lit(""))
    awards = _awards(spark, folder).select(empty(_party_key(F.col("winner_id"))).alias("supplier_id"), _plain_name("winner_name").alias("supplier_name"), "awarded_net")
    pairs = stored(awards.filter("supplier_id != '' OR supplier_name != ''").groupBy("supplier_id", "supplier_name")
                   .agg(F.count("*").alias("awards"), F.coalesce(F.sum("awarded_net"), F.lit(0)).cast(MONEY).alias("awarded_net")), "supplier-pairs")
    id_node, name_node = F.concat(F.lit("id "), "supplier_id"), F.concat(F.lit("name "), "supplier_name")
    joined = components(pairs.filter("supplier_id != '' AND supplier_name != ''").select(id_node.alias("u"), name_node.alias("v")))
    own = F.when(F.col("supplier_id") != "", id_node).otherwise(name_node)
    rooted = pairs.withColumn("node", own).join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = lambda c: F.coalesce(F.min(F.nullif(F.col(c), F.lit(""))), F.lit(""))
    companies = rooted.groupBy("root").agg(least("supplier_id").alias("company_id"), least("supplier_name").alias("company_name"), F.sum("awarded_net").cast(MONEY).alias("company_net"))
    return rooted.join(companies, "root").select("supplier_id", "supplier_name", "company_id", "company_name", "awards", "awarded_net", "company_net")


def _kinds(project: Column) -> Column:
    """Kinds of goods of a project, sorted: the first three digits of its classification codes."""
    codes = F.transform(project["RequiredCommodityClassification"], lambda c: c["ItemClassificationCode"].substr(1, 3))
    return F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.rlike("^[0-9]{3}$"))))


def _best(*keys: str) -> Column:
    """Place of a supplier in the ranking of each key: by awards, then their sum, then its id."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("awards"), F.desc("net"), "supplier_id")).cast("int")


def _contenders(wanted: DataFrame, won: DataFrame) -> DataFrame:
    """(wanted, supplier_id): suppliers that may be among the first ``places`` for each set of ``wanted`` kinds.

    None of those is missing.  A supplier whose fitting awards all have one kind in common is as far
    ahead among the suppliers of that kind.  Any other has awards of two wanted kinds, and no fewer
    in all than the last of those first suppliers.  So sets don't meet every supplier of their kinds.
    """
    sought = wanted.withColumn("kind", F.explode("wanted"))
    ranked = (won.withColumn("kind", F.explode("kinds")).groupBy("kind", "supplier_id").agg(F.sum("awards").alias("awards"), F.sum("net").alias("net"))
              .withColumn("place", _best("kind")).join(sought.groupBy("kind").agg(F.max("places").alias("most")), "kind").filter("place <= most"))
    leading = keep(sought.join(ranked, "kind").filter("place <= places").select("wanted", "supplier_id", F.when(F.col("place") == F.col("places"), F.col("awards")).alias("last")))
    least = leading.groupBy("wanted").agg(F.coalesce(F.max("last"), F.lit(0)).alias("least"))
    pairs = lambda kinds: F.explode(F.flatten(F.transform(kinds, lambda k, i: F.transform(F.slice(kinds, i + 2, F.size(kinds)), lambda other: F.concat(k, other)))))
    several = (won.groupBy("supplier_id").agg(F.sum("awards").alias("all_awards"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds"))
               .filter("all_awards > 1").select("supplier_id", "all_awards", pairs(F.col("kinds")).alias("pair")))
    versatile = (wanted.join(least, "wanted").select("wanted", "least", pairs(F.col("wanted")).alias("pair")).join(several, "pair")
                 .filter("all_awards >= least").select("wanted", "supplier_id"))
    return leading.select("wanted", "supplier_id").unionByName(versatile).distinct()


def call_suppliers(spark: SparkSession, folder: str, after: dt.datetime = dt.datetime(2024, 7, 1), top: int = 10) -> DataFrame:
    """The suppliers that have won most awards of the same kinds, for every call whose deadline comes after ``after``.

    Awards are added up by supplier and kinds before they meet the calls, and calls of the same
    kinds share one ranking.  A call's own awards do not count: they are taken off the ranking,
    which is read that much further down.
    """
    status = F.col("e.ContractFolderStatus")
    period = status["TenderingProcess"]["TenderSubmissionDeadlinePeriod"]
    snapshot = stored(_tender_snapshot(_feed(spark, folder)), "snapshot")
    calls = keep(snapshot.filter((F.col("status") == "VIGENTE") & (status["ContractFolderStatusCode"] == "PUB")
                                 & (deadline(period["EndDate"], period["EndTime"]) > F.lit(after.isoformat()).cast("timestamp_ntz")))
                 .select("family", "entry_id", _kinds(status["ProcurementProject"]).alias("wanted")).filter("size(wanted) > 0"))
    r = F.col("r")
    awards = keep(tables.with_results(snapshot, "family", "entry_id")
                  .select("family", "entry_id", _party_key(F.get(r["WinningParty"]["PartyIdentification"], 0)["ID"]["_VALUE"]).alias("supplier_id"), _kinds(F.col("lot_project")).alias("kinds"),
                          F.coalesce(plain_decimal(r["AwardedTenderedProject"]["LegalMonetaryTotal"]["TaxExclusiveAmount"]), F.lit(0)).alias("net"))
                  .filter("supplier_id != '' AND size(kinds) > 0"))
    return _ranked_suppliers(calls, awards, top)


def _ranked_suppliers(calls: DataFrame, awards: DataFrame, top: int) -> DataFrame:
    """The first ``top`` suppliers for each of ``calls``, by their awards of a kind that it wants."""
    won = keep(awards.groupBy("supplier_id", "kinds").agg(F.count("*").alias("awards"), F.sum("net").cast(MONEY).alias("net")))
    own = (awards.join(calls, ["family", "entry_id"]).filter(F.arrays_overlap("wanted", "kinds"))
           .groupBy("family", "entry_id", "supplier_id").agg(F.count("*").alias("own_awards"), F.sum("net").alias("own_net")))
    further = own.groupBy("family", "entry_id").agg(F.count("*").alias("further"))
    reading = keep(calls.join(further, ["family", "entry_id"], "left").withColumn("places", top + F.coalesce("further", F.lit(0))))
    wanted = reading.groupBy("wanted").agg(F.max("places").alias("places"))
    fitting = (_contenders(wanted, won).join(won, "supplier_id").filter(F.arrays_overlap("wanted", "kinds"))
               .groupBy("wanted", "supplier_id").agg(F.sum("awards").alias("awards"), F.sum("net").cast(MONEY).alias("net")))
    listed = (reading.join(fitting.withColumn("place", _best("wanted")), "wanted").filter("place <= places")
              .join(own, ["family", "entry_id", "supplier_id"], "left")
              .select("family", "entry_id", "supplier_id", (F.col("awards") - F.coalesce("own_awards", F.lit(0))).alias("awards"), (F.col("net") - F.coalesce("own_net", F.lit(0))).cast(MONEY).alias("net")))
    return (listed.filter("awards > 0").withColumn("rank", _best("family", "entry_id")).filter(F.col("rank") <= top)
            .select("family", "entry_id", "rank", "supplier_id", "awards", F.col("net").alias("awarded_net")))


def similar_tenders(spark: SparkSession, folder: str, tenths: int = 8) -> DataFrame:
    """Pairs of one buyer's tenders whose subjects share at least ``tenths`` tenths of their words.

    Sets that are so similar also share one of their first words in any fixed order, if enough of
    them are taken.  Long words are rare, so they come first and few tenders meet.
    """
    subject = F.lower(clean_text(F.get(F.col("e.ContractFolderStatus.ProcurementProject.Name"), 0)))
    words = F.array_distinct(F.regexp_extract_all(subject, F.lit("[a-z0-9]+"), 0))
    by_length = F.transform(F.array_sort(F.transform(words, lambda w: F.struct((-F.length(w)).alias("n"), w.alias("w")))), lambda s: s["w"])
    buyer = F.col("e.ContractFolderStatus.LocatedContractingParty.Party")
    tenders = keep(_tender_snapshot(_feed(spark, folder), "buyer").select("family", "entry_id", _party_key(fields.party_id(buyer, "NIF")).alias("buyer_tax_id"), by_length.alias("words"))
                   .filter("buyer_tax_id != '' AND size(words) > 0"))
    first = F.slice("words", 1, F.size("words") - F.ceil(F.size("words") * tenths / 10).cast("int") + 1)
    met = tenders.select("buyer_tax_id", F.explode(first).alias("word"), F.struct("entry_id", "family", "words").alias("t"))
    a, b = met.withColumnRenamed("t", "a"), met.withColumnRenamed("t", "b")
    common = F.size(F.array_intersect("a.words", "b.words"))
    union = F.size("a.words") + F.size("b.words") - common
    shorter, longer = F.least(F.size("a.words"), F.size("b.words")), F.greatest(F.size("a.words"), F.size("b.words"))
    return (a.join(b, ["buyer_tax_id", "word"])
            .filter((F.struct("a.entry_id", "a.family") < F.struct("b.entry_id", "b.family")) & (shorter * 10 >= longer * tenths) & (common * 10 >= union * tenths))
            .select(F.col("a.family").alias("family_a"), F.col("a.entry_id").alias("entry_id_a"), F.col("b.family").alias("family_b"), F.col("b.entry_id").alias("entry_id_b"),
                    "buyer_tax_id", (common / union).alias("similarity")).distinct())


def award_forecast(spark: SparkSession, folder: str, since: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Forecast the amount of every award dated ``since`` or later from earlier awards and the budget.

    How far amounts follow the budget of their lot or tender is the slope of a line through the
    logarithms of both.  The line is then moved so that half of the earlier awards lie above
    it.  Without a budget the forecast is the median amount.
    """
    budget = plain_decimal(F.col("project.BudgetAmount.TaxExclusiveAmount")).cast("double")
    awards = keep(_awards(spark, folder).select("family", "entry_id", "result_pos", "award_date", F.ln(F.col("awarded_net").cast("double")).alias("net"),
                                                F.ln(F.when(budget > 0, budget)).alias("budget")))
    past = awards.filter((F.col("award_date") < F.lit(since)) & F.col("net").isNotNull())
    sloped = past.crossJoin(F.broadcast(past.agg(F.coalesce(F.regr_slope("net", "budget"), F.lit(0.0)).alias("slope"))))  # one row
    learned = sloped.agg(F.median("net").alias("usual"), F.first("slope").alias("slope"), F.median(F.col("net") - F.col("slope") * F.col("budget")).alias("level"))
    return (awards.filter(F.col("award_date") >= F.lit(since)).crossJoin(F.broadcast(learned))  # one row
            .select("family", "entry_id", "result_pos", F.exp(F.coalesce(F.col("level") + F.col("slope") * F.col("budget"), "usual")).alias("forecast_net")))
