"""Names of landed files: feed family, months and dates written in names, last path segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed families, tested in this order against a file name (case matters).
FAMILIES = ("PerfilesContratante", "PlataformasAgregadas")

# Expected start page of each family.
HEAD_NAMES = {
    "PerfilesContratante": "licitacionesPerfilesContratanteCompleto3.atom",
    "PlataformasAgregadas": "PlataformasAgregadasSinMenores.atom",
}

PERIOD_PATTERN = r"_(\d{6})\."
DATE_PATTERN = r"_(\d{8})_"


def family_of(name: Column) -> Column:
    """Family of a file name, NULL when the name belongs to none."""
    out = None
    for fam in FAMILIES:
        out = (F.when(name.contains(fam), F.lit(fam)) if out is None
               else out.when(name.contains(fam), F.lit(fam)))
    return out


def expected_head(family: Column) -> Column:
    out = None
    for fam, head in HEAD_NAMES.items():
        out = (F.when(family == fam, F.lit(head)) if out is None
               else out.when(family == fam, F.lit(head)))
    return out


def name_period(name: Column) -> Column:
    """First ``_(6 digits).`` of a name as an integer, 0 when absent."""
    digits = F.regexp_extract(name, PERIOD_PATTERN, 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def name_date(name: Column) -> Column:
    """First ``_(8 digits)_`` of a name read as yyyyMMdd; NULL when absent or impossible."""
    digits = F.regexp_extract(name, DATE_PATTERN, 1)
    parsed = F.try_to_timestamp(digits, F.lit("yyyyMMdd"))
    return F.when(digits != "", parsed.cast("date"))


def last_segment(text: Column) -> Column:
    """Text after the last ``/``; the whole text without one, empty after a trailing slash."""
    return F.substring_index(text, "/", -1)


def next_name(href: Column) -> Column:
    """Page name a next link points to: last segment once trailing slashes are removed."""
    return last_segment(F.regexp_replace(href, "/+$", ""))
