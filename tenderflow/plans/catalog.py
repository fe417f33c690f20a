"""Column catalogue of the output tables.

A column is a :class:`ColumnSpec`: output name, export header, display format and
a null-safe extractor over the snapshot row (``e`` is the entry) or the results row
(``r`` is the result, ``lot_project`` its resolved project).  Columns with ``code_list`` are
decoded after extraction.  Headers are the published sheet headers, used only for
labelled export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderflow.functions import fields
from tenderflow.functions.text import clean_text
from tenderflow.functions.times import deadline, xsd_date
from tenderflow.functions.values import plain_count, plain_decimal, xsd_boolean, yes_no

TEXT, NUMBER, MONEY, SHORT_DATE, LONG_DATE, FLAG = "text", "number", "money", "date", "datetime", "boolean"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    header: str
    fmt: str
    expr: Column
    code_list: str | None = None


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _folder() -> Column:
    return F.col("e.ContractFolderStatus")


def _consultation() -> Column:
    return F.col("e.PreliminaryMarketConsultationStatus")


def _buyer(payload: Column):
    return payload["LocatedContractingParty"]


def leading(link_header: str, with_status: bool = True) -> list[ColumnSpec]:
    cols = [
        ColumnSpec("record_id", "Identificador", TEXT, F.col("record_id")),
        ColumnSpec("link", link_header, TEXT, F.col("link")),
        ColumnSpec("effective_at", "Fecha actualización", LONG_DATE, F.col("effective_at")),
    ]
    if with_status:
        cols.append(ColumnSpec("status", "Vigente/Anulada/Archivada", TEXT, F.col("status")))
    return cols


def _buyer_columns(payload: Column, tender: bool) -> list[ColumnSpec]:
    buyer = _buyer(payload)
    party = buyer["Party"]
    platform = fields.platform_id(party) if tender else fields.party_id(party, "ID_PLATAFORMA")
    return [
        ColumnSpec("buyer_name", "Órgano de Contratación", TEXT, _first(party["PartyName"])["Name"]),
        ColumnSpec("buyer_platform_id", "ID OC en PLACSP", TEXT, platform),
        ColumnSpec("buyer_tax_id", "NIF OC", TEXT, fields.party_id(party, "NIF")),
        ColumnSpec("buyer_dir3", "DIR3", TEXT, fields.party_id(party, "DIR3")),
        ColumnSpec("buyer_profile_url", "Enlace al Perfil de Contratante del OC", TEXT, buyer["BuyerProfileURIID"]),
        ColumnSpec("authority_type", "Tipo de Administración", TEXT, buyer["ContractingPartyTypeCode"], "authority_type"),
        ColumnSpec("postal_code", "Código Postal", TEXT, party["PostalAddress"]["PostalZone"]),
    ]


def tender_columns() -> list[ColumnSpec]:
    f = _folder()
    pp, tp, tt = f["ProcurementProject"], f["TenderingProcess"], f["TenderingTerms"]
    ba = pp["BudgetAmount"]
    sub = _first(tt["AllowedSubcontractTerms"])
    bid, req = tp["TenderSubmissionDeadlinePeriod"], tp["ParticipationRequestReceptionPeriod"]
    buyer = _buyer_columns(f, tender=True)
    return [
        ColumnSpec("first_published", "Primera publicación", SHORT_DATE, fields.first_publication(f["ValidNoticeInfo"])),
        ColumnSpec("state", "Estado", TEXT, f["ContractFolderStatusCode"], "folder_status"),
        ColumnSpec("file_number", "Número de expediente", TEXT, f["ContractFolderID"]),
        ColumnSpec("subject", "Objeto del Contrato", TEXT, _first(pp["Name"])),
        ColumnSpec("ted_id", "Identificador único TED", TEXT, _first(f["UUID"])),
        ColumnSpec("estimated_value", "Valor estimado del contrato", MONEY, plain_decimal(ba["EstimatedOverallContractAmount"])),
        ColumnSpec("budget_net", "Presupuesto base sin impuestos", MONEY, plain_decimal(ba["TaxExclusiveAmount"])),
        ColumnSpec("budget_gross", "Presupuesto base con impuestos", MONEY, plain_decimal(ba["TotalAmount"])),
        ColumnSpec("cpv", "CPV", TEXT, fields.cpv_text(pp)),
        ColumnSpec("contract_type", "Tipo de contrato", TEXT, pp["TypeCode"], "contract_type"),
        ColumnSpec("mixed_contract", "Contrato mixto", TEXT, yes_no(pp["MixContractIndicator"])),
        ColumnSpec("location", "Lugar de ejecución", TEXT, fields.location_label(pp)),
        *buyer[:7],
        ColumnSpec("procedure", "Tipo de procedimiento", TEXT, tp["ProcedureCode"], "procedure"),
        ColumnSpec("contracting_system", "Sistema de contratación", TEXT, tp["ContractingSystemCode"], "contracting_system"),
        ColumnSpec("urgency", "Tramitación", TEXT, tp["UrgencyCode"], "urgency"),
        ColumnSpec("submission_method", "Forma de presentación de la oferta", TEXT, tp["SubmissionMethodCode"], "submission_method"),
        ColumnSpec("bid_deadline", "Fecha de presentación de ofertas", LONG_DATE, deadline(bid["EndDate"], bid["EndTime"])),
        ColumnSpec("request_deadline", "Fecha de presentación de solicitudes de participación", LONG_DATE,
                   deadline(req["EndDate"], req["EndTime"])),
        ColumnSpec("directive", "Directiva de aplicación", TEXT, tt["ProcurementLegislationDocumentReference"]["ID"]),
        ColumnSpec("over_threshold", "Contrato SARA/Umbral", TEXT, yes_no(tp["OverThresholdIndicator"])),
        ColumnSpec("eu_funding", "Financiación Europea y fuente", TEXT, F.col("_eu_funding")),
        ColumnSpec("eu_funding_text", "Descripción de la financiación europea", TEXT, _first(tt["FundingProgram"])),
        ColumnSpec("e_auction", "Subasta electrónica", TEXT, yes_no(tp["AuctionTerms"]["AuctionConstraintIndicator"])),
        ColumnSpec("subcontracting", "Subcontratación permitida", TEXT, _first(sub["Description"])),
        ColumnSpec("subcontracting_rate", "Subcontratación permitida porcentaje", NUMBER, plain_decimal(sub["Rate"])),
    ]


def result_columns() -> list[ColumnSpec]:
    r, p = F.col("r"), F.col("lot_project")
    ba = p["BudgetAmount"]
    winner = r["WinningParty"]
    winner_id = _first(winner["PartyIdentification"])["ID"]
    total = r["AwardedTenderedProject"]["LegalMonetaryTotal"]
    return [
        ColumnSpec("result_file_number", "Número de expediente", TEXT, F.col("file_number")),
        ColumnSpec("lot", "Lote", TEXT, F.coalesce(F.col("lot_id"), F.lit("Sin lotes"))),
        ColumnSpec("lot_subject", "Objeto licitación/lote", TEXT, _first(p["Name"])),
        ColumnSpec("lot_estimated_value", "Valor estimado licitación/lote", MONEY, plain_decimal(ba["EstimatedOverallContractAmount"])),
        ColumnSpec("lot_budget_gross", "Presupuesto base con impuestos licitación/lote", MONEY, plain_decimal(ba["TotalAmount"])),
        ColumnSpec("lot_budget_net", "Presupuesto base sin impuestos licitación/lote", MONEY, plain_decimal(ba["TaxExclusiveAmount"])),
        ColumnSpec("lot_cpv", "CPV licitación/lote", TEXT, fields.cpv_text(p, strict=True)),
        ColumnSpec("lot_location", "Lugar ejecución licitación/lote", TEXT, fields.location_label(p)),
        ColumnSpec("outcome", "Resultado licitación/lote", TEXT, r["ResultCode"], "result"),
        ColumnSpec("award_date", "Fecha del acuerdo licitación/lote", SHORT_DATE, xsd_date(r["AwardDate"])),
        ColumnSpec("bids_received", "Número de ofertas recibidas por licitación/lote", NUMBER, plain_count(r["ReceivedTenderQuantity"])),
        ColumnSpec("lowest_bid", "Precio de la oferta más baja por licitación/lote", MONEY, plain_decimal(r["LowerTenderAmount"])),
        ColumnSpec("highest_bid", "Precio de la oferta más alta por licitación/lote", MONEY, plain_decimal(r["HigherTenderAmount"])),
        ColumnSpec("low_bids_excluded", "Se han excluído ofertas por ser anormalmente bajas por licitación/lote", FLAG,
                   xsd_boolean(r["AbnormallyLowTendersIndicator"])),
        ColumnSpec("contract_number", "Número del contrato licitación/lote", TEXT, r["Contract"]["ID"]),
        ColumnSpec("contract_date", "Fecha formalización del contrato licitación/lote", SHORT_DATE, xsd_date(r["Contract"]["IssueDate"])),
        ColumnSpec("start_date", "Fecha entrada en vigor del contrato de licitación/lote", SHORT_DATE, xsd_date(r["StartDate"])),
        ColumnSpec("winner_name", "Adjudicatario licitación/lote", TEXT, _first(winner["PartyName"])["Name"]),
        ColumnSpec("winner_id_scheme", "Tipo de identificador de adjudicatario por licitación/lote", TEXT, winner_id["_schemeName"]),
        ColumnSpec("winner_id", "Identificador Adjudicatario de la licitación/lote", TEXT, winner_id["_VALUE"]),
        ColumnSpec("winner_is_sme", "El adjudicatario es o no PYME de la licitación/lote", FLAG, xsd_boolean(r["SMEAwardedIndicator"])),
        ColumnSpec("awarded_net", "Importe adjudicación sin impuestos licitación/lote", MONEY, plain_decimal(total["TaxExclusiveAmount"])),
        ColumnSpec("awarded_gross", "Importe adjudicación con impuestos licitación/lote", MONEY, plain_decimal(total["PayableAmount"])),
    ]


def assignment_columns() -> list[ColumnSpec]:
    f = _folder()
    pp = f["ProcurementProject"]
    ba = pp["BudgetAmount"]
    r0 = _first(f["TenderResult"])
    winner = r0["WinningParty"]
    return [
        ColumnSpec("first_published", "Primera publicación", SHORT_DATE, fields.first_publication(f["ValidNoticeInfo"], True)),
        ColumnSpec("state", "Estado", TEXT, f["ContractFolderStatusCode"], "folder_status"),
        ColumnSpec("file_number", "Número de expediente", TEXT, f["ContractFolderID"]),
        ColumnSpec("subject", "Objeto del Encargo", TEXT, clean_text(_first(pp["Name"]))),
        ColumnSpec("budget_net", "Presupuesto base sin impuestos", MONEY, plain_decimal(ba["TaxExclusiveAmount"])),
        ColumnSpec("budget_gross", "Presupuesto base con impuestos", MONEY, plain_decimal(ba["TotalAmount"])),
        ColumnSpec("cpv", "CPV", TEXT, fields.cpv_text(pp)),
        ColumnSpec("contract_type", "Tipo de encargo", TEXT, pp["TypeCode"], "contract_type"),
        ColumnSpec("location", "Lugar de ejecución", TEXT, fields.location_label(pp)),
        *_buyer_columns(f, tender=False),
        ColumnSpec("award_date", "Fecha del acuerdo del encargo", SHORT_DATE, xsd_date(r0["AwardDate"])),
        ColumnSpec("provider_name", "Medio propio personificado", TEXT, _first(winner["PartyName"])["Name"]),
        ColumnSpec("provider_tax_id", "NIF Medio propio personificado", TEXT, fields.party_id(winner, "NIF")),
        ColumnSpec("provider_platform_id", "ID_PLATAFORMA Medio propio personificado", TEXT,
                   fields.party_id(winner, "ID_PLATAFORMA")),
    ]


def consultation_columns() -> list[ColumnSpec]:
    c = _consultation()
    pp, tp = c["ProcurementProject"], c["TenderingProcess"]
    return [
        ColumnSpec("first_published", "Primera publicación", SHORT_DATE, fields.first_publication(c["ValidNoticeInfo"], True)),
        ColumnSpec("state", "Estado", TEXT, c["PreliminaryMarketConsultationStatusCode"], "consultation_status"),
        ColumnSpec("consultation_number", "Número de consulta preliminar", TEXT, c["PreliminaryMarketConsultationID"]),
        ColumnSpec("subject", "Objeto de la consulta", TEXT, clean_text(_first(pp["Name"]))),
        ColumnSpec("start_date", "Fecha de incio de la consulta", SHORT_DATE, xsd_date(c["PlannedDate"])),
        ColumnSpec("reply_deadline", "Fecha límite de respuesta", SHORT_DATE, xsd_date(c["LimitDate"])),
        ColumnSpec("submission_url", "Dirección para presentación", TEXT, c["Attachment"]["ExternalReference"]["URI"]),
        ColumnSpec("consultation_type", "Tipo de consulta", TEXT, c["ConditionTypeCode"], "consultation_type"),
        ColumnSpec("conditions", "Condiciones o términos de envío de la consulta", TEXT, c["ConditionsText"]),
        ColumnSpec("future_contract_type", "Futura licitación. Tipo de contrato", TEXT, pp["TypeCode"], "contract_type"),
        ColumnSpec("future_subject", "Futura licitación. Objeto", TEXT, _first(pp["Name"])),
        ColumnSpec("future_procedure", "Futura licitación. Procedimiento", TEXT, tp["ProcedureCode"], "procedure"),
        ColumnSpec("cpv", "CPV", TEXT, fields.cpv_text(pp)),
        *[s for s in _buyer_columns(c, tender=False)],
    ]
