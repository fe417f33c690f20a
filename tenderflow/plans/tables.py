"""Output tables of the conversion: tenders, results, wide, assignments and consultations.

All tables come from one snapshot (first versions with status and kind).  The
kind filter is applied after deduplication, so an older version of another kind
never reappears.  Everything after the snapshot is a narrow projection plus
broadcast code-list lookups; results explode the result array in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions import fields
from tenderflow.operators.codes import decode, fits_broadcast
from tenderflow.plans import catalog
from tenderflow.plans.catalog import ColumnSpec

KEYS = ["family", "entry_id"]
KINDS = ("tender", "assignment", "consultation")

# Where a record stands in the feed: its source, page and place on the page.
FEED_ORDER = ["source_ord", "page_pos", "item_pos"]


def project(df: DataFrame, specs: list[ColumnSpec], codes: DataFrame | None = None,
            keys: list[str] = KEYS) -> DataFrame:
    """Project an ordered list of null-safe extractors; decode the coded ones.

    ``codes`` holds (list, code, label) rows; without it codes pass through.
    Each output field carries its header and display format as metadata.
    """
    out = df.select(*keys, *[s.expr.alias(s.name) for s in specs])
    if codes is not None and any(s.code_list for s in specs):
        small = fits_broadcast(codes)
        for s in specs:
            if s.code_list:
                out = decode(out, s.name, codes, s.code_list, small=small)
    return out.select(*keys, *[F.col(s.name).alias(s.name, metadata={"header": s.header, "format": s.fmt})
                               for s in specs])


def resolve_lot(folder: Column, result: Column):
    """(lot_id, matched, project) of a result.

    Lots are scanned in order up to the first whose id equals the result's lot id
    or that has no id.  A match by id gives that lot's project (possibly missing);
    otherwise the folder's whole project is used.
    """
    lot_id = result["AwardedTenderedProject"]["ProcurementProjectLotID"]
    pick = F.try_element_at(
        F.filter(folder["ProcurementProjectLot"], lambda l: l["ID"].isNull() | (l["ID"] == lot_id)), F.lit(1))
    matched = F.coalesce(pick["ID"].isNotNull() & (pick["ID"] == lot_id), F.lit(False))
    return lot_id, matched, F.when(matched, pick["ProcurementProject"]).otherwise(folder["ProcurementProject"])


def resolved_results(folder: Column) -> Column:
    """The results of a folder as structs of ``result_pos``, ``r``, ``lot_id``, ``matched_lot`` and ``lot_project``."""
    def resolved(r: Column, i: Column) -> Column:
        lot_id, matched, lot_project = resolve_lot(folder, r)
        return F.struct(i.cast("int").alias("result_pos"), r.alias("r"), lot_id.alias("lot_id"), matched.alias("matched_lot"),
                        lot_project.alias("lot_project"))

    return F.transform(folder["TenderResult"], resolved)


def with_results(snapshot: DataFrame, *carried: str | Column) -> DataFrame:
    """One row per result: the ``carried`` columns of the snapshot and those of :func:`resolved_results`.

    Lots are resolved before the results are spread over rows, so the entry with all its lots
    and results is not copied to each of them.
    """
    narrow = snapshot.select(*carried, resolved_results(F.col("e.ContractFolderStatus")).alias("_results"))
    return narrow.select(*[c for c in narrow.columns if c != "_results"], F.inline("_results"))


def _with_eu_funding(df: DataFrame, codes: DataFrame | None) -> DataFrame:
    terms = F.col("e.ContractFolderStatus.TenderingTerms")
    df = df.withColumn("_eu_flag", fields.eu_flag(terms)).withColumn("_eu_fund", fields.eu_fund(terms))
    if codes is not None:
        df = decode(df, "_eu_fund", codes, "funding_programme", "_eu_fund_label")
    else:
        df = df.withColumn("_eu_fund_label", F.col("_eu_fund"))
    return df.withColumn("_eu_funding", fields.eu_funding(F.col("_eu_flag"), F.col("_eu_fund"), F.col("_eu_fund_label")))


def tender_specs() -> list[ColumnSpec]:
    return catalog.leading("Link licitación") + catalog.tender_columns()


def result_specs() -> list[ColumnSpec]:
    return catalog.leading("Link licitación", with_status=False) + catalog.result_columns()


def assignment_specs() -> list[ColumnSpec]:
    return catalog.leading("Link Encargo") + catalog.assignment_columns()


def consultation_specs() -> list[ColumnSpec]:
    return catalog.leading("Link Consulta") + catalog.consultation_columns()


def tenders(snapshot: DataFrame, codes: DataFrame | None = None, keys: list[str] = KEYS) -> DataFrame:
    """One row per current tender: 4 leading and 32 tender columns."""
    rows = _with_eu_funding(snapshot.filter(F.col("kind") == "tender"), codes)
    return project(rows, tender_specs(), codes, keys)


def results(snapshot: DataFrame, codes: DataFrame | None = None, keys: list[str] = KEYS) -> DataFrame:
    """One row per award result of each current tender: 3 leading and 23 result columns."""
    rows = with_results(snapshot.filter(F.col("kind") == "tender"), *keys, "record_id", "link", "effective_at",
                        F.col("e.ContractFolderStatus.ContractFolderID").alias("file_number"))
    return project(rows, result_specs(), codes, [*keys, "result_pos"])


def tenders_wide(snapshot: DataFrame, codes: DataFrame | None = None, keys: list[str] = KEYS) -> DataFrame:
    """Tender columns repeated per result; a tender without results keeps one row."""
    rows = _with_eu_funding(snapshot.filter(F.col("kind") == "tender"), codes)
    rows = rows.withColumn("_results", resolved_results(F.col("e.ContractFolderStatus")))
    once = project(rows, tender_specs(), codes, [*keys, "_results"])
    tender = [s.name for s in tender_specs()]
    spread = once.select(*keys, *tender, F.inline_outer("_results"))
    guarded = [ColumnSpec(s.name, s.header, s.fmt, F.when(F.col("result_pos").isNotNull(), s.expr), s.code_list)
               for s in catalog.result_columns()]
    return project(spread, guarded, codes, [*keys, "result_pos", *tender])


def assignments(snapshot: DataFrame, codes: DataFrame | None = None, keys: list[str] = KEYS) -> DataFrame:
    """One row per current in-house assignment: 4 leading and 20 columns from the first result."""
    return project(snapshot.filter(F.col("kind") == "assignment"), assignment_specs(), codes, keys)


def consultations(snapshot: DataFrame, codes: DataFrame | None = None, keys: list[str] = KEYS) -> DataFrame:
    """One row per current preliminary market consultation: 4 leading and 20 columns."""
    return project(snapshot.filter(F.col("kind") == "consultation"), consultation_specs(), codes, keys)


def build_tables(snapshot: DataFrame, codes: DataFrame | None = None, split: bool = True,
                 kinds: tuple[str, ...] = KINDS, with_results_table: bool = True, ordered: bool = False) -> dict[str, DataFrame]:
    """Tables of one layout.

    ``split`` gives tenders and results; otherwise one wide table.  Kinds not in
    ``kinds`` are dropped, never moved to tenders.  With ``ordered`` the tables also have the columns of
    ``FEED_ORDER``, by which :func:`tenderflow.plans.export.write_tables` arranges their files.
    """
    keys = KEYS + FEED_ORDER if ordered else KEYS
    out: dict[str, DataFrame] = {}
    if "tender" in kinds:
        if split:
            out["tenders"] = tenders(snapshot, codes, keys)
            if with_results_table:
                out["results"] = results(snapshot, codes, keys)
        else:
            out["wide"] = tenders_wide(snapshot, codes, keys)
    if "assignment" in kinds:
        out["assignments"] = assignments(snapshot, codes, keys)
    if "consultation" in kinds:
        out["consultations"] = consultations(snapshot, codes, keys)
    return out
