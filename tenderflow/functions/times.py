"""Feed times: instants, wall times, XML dates and local deadlines.

Feed values look like ``2024-03-01T10:00:00.123+01:00``.  The wall time is the
local date-time written in the value, its offset dropped.  The instant honours
the offset; a value without one is read in a fixed zone, never the session's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_ZONE = "Europe/Madrid"
DEADLINE_ZONE = "Europe/Paris"

# A date alone, or less, is not a time.
_DATE_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"

_OFFSET = r"(Z|[+-]\d{2}:?\d{2})\s*$"


def wall_time(text: Column) -> Column:
    """Local date-time written in the value (TIMESTAMP_NTZ); NULL when unparsable."""
    return F.when(text.rlike(_DATE_TIME), text.try_cast("timestamp_ntz"))


def _in_zone(wall: Column, zone: str) -> Column:
    return F.make_timestamp(
        F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.minute(wall),
        F.date_part(F.lit("SECOND"), wall), F.lit(zone),
    )


def instant(text: Column, zone: str = FEED_ZONE) -> Column:
    """Instant the value denotes (TIMESTAMP); values without offset are read in ``zone``."""
    wall = wall_time(text)
    return (F.when(wall.isNull(), F.lit(None).cast("timestamp"))
            .when(text.rlike(_OFFSET), text.try_cast("timestamp"))
            .otherwise(_in_zone(wall, zone)))


def xsd_date(text: Column) -> Column:
    """First 10 characters as a date, so ``2024-03-01+01:00`` reads as 2024-03-01 and ``2024-03`` as NULL."""
    day = F.substring(text, 1, 10)
    return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date"))


def deadline(end_date: Column, end_time: Column, zone: str = DEADLINE_ZONE) -> Column:
    """End date and end time joined as a wall time of ``zone``.

    Offsets and fractions are ignored.  A wall time inside a spring gap moves
    forward by the gap.  NULL unless both parts exist and are valid.
    """
    day = F.substring(end_date, 1, 10)
    clock = F.substring(end_time, 1, 8)
    valid = (day.rlike(r"^\d{4}-\d{2}-\d{2}$") & clock.rlike(r"^\d{2}:\d{2}:\d{2}$"))
    wall = F.concat(day, F.lit("T"), clock).try_cast("timestamp_ntz")
    shifted = F.convert_timezone(F.lit("UTC"), F.lit(zone),
                                 F.convert_timezone(F.lit(zone), F.lit("UTC"), wall))
    return F.when(valid & wall.isNotNull(), shifted)


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (both TIMESTAMP)."""
    return F.unix_millis(end) - F.unix_millis(start)
