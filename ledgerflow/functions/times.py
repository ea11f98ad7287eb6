"""Reading the mixed-format time strings that change records carry.

Each accepted shape is recognised by its pattern first and then parsed with an
explicit format and an explicit UTC offset, so the result never depends on the
session time zone and partial strings such as "2025" are not accepted. Every
result is truncated to the second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shapes, as (recognising pattern, parse step), in the order tried:
#   ISO 8601 with Z or an offset, optional fraction:  2025-06-01T12:00:00.987+02:00
#   yyyy-MM-dd HH:mm:ss (UTC):                        2025-06-01 10:00:00
#   epoch seconds, up to ten digits:                  1748772000
#   yyyyMMddHHmmss (UTC):                             20250601100000
#   dd/MM/yyyy HH:mm:ss, day first (UTC):             01/06/2025 10:00:00
#   EEE, dd MMM yyyy HH:mm:ss GMT:                    Sun, 01 Jun 2025 10:00:00 GMT
ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
SPACED = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
EPOCH = r"^\d{1,10}$"
COMPACT = r"^\d{14}$"
DAY_FIRST = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
HTTP_DATE = r"^[A-Z][a-z]{2}, \d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT$"


def _utc(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))


def parse_change_time(raw: Column) -> Column:
    """The UTC instant a time string denotes, or NULL when no shape applies."""
    s = F.trim(raw)
    iso = F.try_to_timestamp(F.regexp_replace(s, "Z$", "+00:00"),
                             F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    parsed = (
        F.when(s.rlike(ISO_ZONED), iso)
        .when(s.rlike(SPACED), _utc(s, "yyyy-MM-dd HH:mm:ss"))
        .when(s.rlike(COMPACT), _utc(s, "yyyyMMddHHmmss"))
        .when(s.rlike(EPOCH), F.timestamp_seconds(s.try_cast("long")))
        .when(s.rlike(DAY_FIRST), _utc(s, "dd/MM/yyyy HH:mm:ss"))
        .when(s.rlike(HTTP_DATE),
              _utc(F.regexp_replace(F.substring(s, 6, 64), " GMT$", ""), "dd MMM yyyy HH:mm:ss"))
    )
    return F.date_trunc("second", parsed)
