"""Time parsing: ISO 8601 text and loosely typed epoch values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.functions.text import ustrip

# A complete ISO 8601 date-time: four-digit year, full date, optional time
# (hours and minutes at least, optional seconds and fraction) and optional
# zone ('Z' or an offset).  Partial dates and five-digit years do not match.
ISO_DATETIME_RE = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?"
    r"(Z|[+-]\d{2}:?\d{2})?$"
)


def parse_iso_utc(col: Column | str) -> Column:
    """ISO 8601 text to a timestamp; 'Z' or an offset is honoured and a
    missing zone means UTC.  Unreadable or partial text gives null."""
    c = ustrip(F.col(col) if isinstance(col, str) else col)

    def part(i: int) -> Column:
        return F.regexp_extract(c, ISO_DATETIME_RE, i)

    hm, sec, zone = part(2), part(3), part(4)
    zone = F.regexp_replace(zone, r"^([+-]\d{2})(\d{2})$", "$1:$2")
    canonical = F.concat(
        part(1), F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(c.rlike(ISO_DATETIME_RE), F.try_to_timestamp(canonical))
