"""Payload leaves are text; these read them strictly."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,4)"

_PLAIN_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
_PLAIN_INTEGER = r"^\s*[+-]?\d+\s*$"


def plain_decimal(text: Column, dtype: str = MONEY) -> Column:
    """Plain decimal with a dot; empty text or ``1.234,56`` gives NULL."""
    return F.when(text.rlike(_PLAIN_DECIMAL), F.trim(text).try_cast(dtype))


def plain_count(text: Column) -> Column:
    return F.when(text.rlike(_PLAIN_INTEGER), F.trim(text).try_cast("bigint"))


def xsd_boolean(text: Column) -> Column:
    """``true``/``1`` and ``false``/``0`` only (case of true/false ignored); else NULL."""
    t = F.lower(F.trim(text))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def yes_no(text: Column) -> Column:
    """``Sí``, ``No`` or NULL."""
    b = xsd_boolean(text)
    return F.when(b, F.lit("Sí")).when(~b, F.lit("No"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
