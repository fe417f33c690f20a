"""XML read schemas for feed pages and code-list files.

Every leaf is read as a string and cast later, so one bad value nulls one cell.
A leading ``_`` marks an attribute; ``_VALUE`` is the text of an element that
also carries attributes.
"""

from __future__ import annotations

LINK = "struct<_rel:string, _href:string>"
PARTY_ID = "struct<ID:struct<_VALUE:string, _schemeName:string>>"
PARTY = (f"struct<PartyName:array<struct<Name:string>>, PartyIdentification:array<{PARTY_ID}>, "
         f"PostalAddress:struct<PostalZone:string>, AgentParty:struct<PartyIdentification:array<{PARTY_ID}>>>")
BUYER = f"struct<ContractingPartyTypeCode:string, BuyerProfileURIID:string, Party:{PARTY}>"
LOCATION = ("struct<CountrySubentityCode:string, CountrySubentity:string, "
            "Address:struct<Country:struct<IdentificationCode:string, Name:string>>>")
PROJECT = ("struct<Name:array<string>, TypeCode:string, MixContractIndicator:string, "
           "BudgetAmount:struct<EstimatedOverallContractAmount:string, TotalAmount:string, TaxExclusiveAmount:string>, "
           f"RequiredCommodityClassification:array<struct<ItemClassificationCode:string>>, RealizedLocation:{LOCATION}>")
PERIOD = "struct<EndDate:string, EndTime:string>"
PROCESS = ("struct<ProcedureCode:string, ContractingSystemCode:string, UrgencyCode:string, "
           "SubmissionMethodCode:string, OverThresholdIndicator:string, "
           f"TenderSubmissionDeadlinePeriod:{PERIOD}, ParticipationRequestReceptionPeriod:{PERIOD}, "
           "AuctionTerms:struct<AuctionConstraintIndicator:string>>")
TERMS = ("struct<FundingProgramCode:array<string>, FundingProgram:array<string>, "
         "ProcurementLegislationDocumentReference:struct<ID:string>, "
         "AllowedSubcontractTerms:array<struct<Rate:string, Description:array<string>>>>")
NOTICE = ("struct<NoticeTypeCode:string, AdditionalPublicationStatus:array<struct<PublicationMediaName:string, "
          "AdditionalPublicationDocumentReference:array<struct<IssueDate:string>>>>>")
RESULT = ("struct<ResultCode:string, AwardDate:string, ReceivedTenderQuantity:string, LowerTenderAmount:string, "
          "HigherTenderAmount:string, AbnormallyLowTendersIndicator:string, SMEAwardedIndicator:string, "
          f"StartDate:string, Contract:struct<ID:string, IssueDate:string>, WinningParty:{PARTY}, "
          "AwardedTenderedProject:struct<ProcurementProjectLotID:string, "
          "LegalMonetaryTotal:struct<TaxExclusiveAmount:string, PayableAmount:string>>>")
FOLDER = ("struct<ContractFolderID:string, ContractFolderStatusCode:string, UUID:array<string>, "
          f"LocatedContractingParty:{BUYER}, ProcurementProject:{PROJECT}, "
          f"ProcurementProjectLot:array<struct<ID:string, ProcurementProject:{PROJECT}>>, "
          f"TenderResult:array<{RESULT}>, TenderingTerms:{TERMS}, TenderingProcess:{PROCESS}, "
          f"ValidNoticeInfo:array<{NOTICE}>>")
CONSULTATION = ("struct<PreliminaryMarketConsultationID:string, PreliminaryMarketConsultationStatusCode:string, "
                "PlannedDate:string, LimitDate:string, ConditionTypeCode:string, ConditionsText:string, "
                f"Attachment:struct<ExternalReference:struct<URI:string>>, LocatedContractingParty:{BUYER}, "
                f"ProcurementProject:{PROJECT}, TenderingProcess:{PROCESS}, ValidNoticeInfo:array<{NOTICE}>>")

# Payload presence only: an element that is present gives a non-NULL struct, even
# when none of the listed children occur in it.
FOLDER_MARK = "struct<ContractFolderID:string, TenderResult:array<struct<ResultCode:string>>>"
CONSULTATION_MARK = "struct<PreliminaryMarketConsultationID:string>"

# The few payload fields of the current tender snapshot (identity, subject, net budget and
# the first result code that decides the kind).
FOLDER_SNAPSHOT = ("struct<ContractFolderID:string, ProcurementProject:struct<Name:array<string>, "
                   "BudgetAmount:struct<TaxExclusiveAmount:string>>, TenderResult:array<struct<ResultCode:string>>>")

# The same of a consultation, for snapshots of every kind.
CONSULTATION_SNAPSHOT = "struct<ProcurementProject:struct<Name:array<string>, BudgetAmount:struct<TaxExclusiveAmount:string>>>"

# State and net budget, for the history of tenders.
FOLDER_HISTORY = ("struct<ContractFolderStatusCode:string, "
                  "ProcurementProject:struct<BudgetAmount:struct<TaxExclusiveAmount:string>>>")

# Identifiers of the buyer and the subject, to compare the tenders of one buyer.
FOLDER_BUYER = (f"struct<LocatedContractingParty:struct<Party:struct<PartyIdentification:array<{PARTY_ID}>>>, "
                "ProcurementProject:struct<Name:array<string>>, TenderResult:array<struct<ResultCode:string>>>")

# All that the columns of the tenders table read: neither lots nor awards.
FOLDER_TENDER = ("struct<ContractFolderID:string, ContractFolderStatusCode:string, UUID:array<string>, "
                 f"LocatedContractingParty:{BUYER}, ProcurementProject:{PROJECT}, TenderResult:array<struct<ResultCode:string>>, "
                 f"TenderingTerms:{TERMS}, TenderingProcess:{PROCESS}, ValidNoticeInfo:array<{NOTICE}>>")

# Winners and amounts of awards, with the budget, goods and region of their lots.
_AWARDED_PROJECT = ("struct<BudgetAmount:struct<TaxExclusiveAmount:string>, "
                    "RequiredCommodityClassification:array<struct<ItemClassificationCode:string>>, "
                    "RealizedLocation:struct<CountrySubentityCode:string>>")
FOLDER_AWARDS = (f"struct<ProcurementProject:{_AWARDED_PROJECT}, "
                 f"ProcurementProjectLot:array<struct<ID:string, ProcurementProject:{_AWARDED_PROJECT}>>, "
                 "TenderResult:array<struct<ResultCode:string, AwardDate:string, "
                 f"WinningParty:struct<PartyName:array<struct<Name:string>>, PartyIdentification:array<{PARTY_ID}>>, "
                 "AwardedTenderedProject:struct<ProcurementProjectLotID:string, "
                 "LegalMonetaryTotal:struct<TaxExclusiveAmount:string>>>>>")

TOMBSTONE = "struct<_ref:string, _when:string>"

# Parse levels: which payload schemas (folder, consultation) are read.  ``links``
# reads feed-level links only, ``tombstones`` and ``ids`` little more.
PAYLOAD_LEVELS = {
    "entries": (FOLDER_MARK, CONSULTATION_MARK),
    "tender_snapshot": (FOLDER_SNAPSHOT, CONSULTATION_MARK),
    "snapshot": (FOLDER_SNAPSHOT, CONSULTATION_SNAPSHOT),
    "history": (FOLDER_HISTORY, CONSULTATION_MARK),
    "buyer": (FOLDER_BUYER, CONSULTATION_MARK),
    "tender": (FOLDER_TENDER, CONSULTATION_MARK),
    "awards": (FOLDER_AWARDS, CONSULTATION_MARK),
    "full": (FOLDER, CONSULTATION),
}


def entry_schema(level: str) -> str:
    folder, consultation = PAYLOAD_LEVELS[level]
    return (f"struct<id:string, link:array<struct<_href:string>>, updated:string, "
            f"ContractFolderStatus:{folder}, PreliminaryMarketConsultationStatus:{consultation}>")


def page_schema(level: str) -> str:
    """Schema of one ATOM page.

    ``links``            feed-level links only (chain walking);
    ``tombstones``       links and tombstones;
    ``ids``              links, and the ids and update times of entries;
    ``entries``          links, tombstones and entry heads with payload presence;
    ``tender_snapshot``  as ``entries`` plus the fields of the tender snapshot;
    ``snapshot``         the same fields of every kind of record;
    ``history``          as ``entries`` plus the state and net budget of folders;
    ``buyer``            as ``entries`` plus the buyer's identifiers and the subject of folders;
    ``tender``           as ``entries`` plus all of folders but lots and awards;
    ``awards``           as ``entries`` plus winners, amounts and lots of folders;
    ``full``             links, tombstones and entries with their whole payload.
    """
    parts = [f"link array<{LINK}>"]
    if level in PAYLOAD_LEVELS:
        parts.append(f"`deleted-entry` array<{TOMBSTONE}>")
        parts.append(f"entry array<{entry_schema(level)}>")
    elif level == "tombstones":
        parts.append(f"`deleted-entry` array<{TOMBSTONE}>")
    elif level == "ids":
        parts.append("entry array<struct<id:string, updated:string>>")
    elif level != "links":
        raise ValueError(f"unknown page schema level {level!r}")
    parts.append("_corrupt_record string")
    return ", ".join(parts)


CODE_LIST = ("SimpleCodeList struct<Row:array<struct<Value:array<struct<_ColumnRef:string, "
             "SimpleValue:string>>>>>, _corrupt_record string")

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
