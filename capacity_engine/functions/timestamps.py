"""Parsing the API's raw timestamp text into wall-clock ``timestamp_ntz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally 'T' or one space and HH:mm:ss with an optional
# fraction, optionally followed by 'Z' or a +HH:mm / -HH:mm offset.
WALL_CLOCK_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_wall_clock(raw: Column | str) -> Column:
    """The written date and time of ``raw``; any offset is dropped, not applied.

    '2023-03-01T08:00:00-06:00' and '2023-03-01T08:00:00Z' both give
    2023-03-01 08:00:00, a bare date gives midnight, and anything outside the
    accepted forms (empty text, 'TBD', impossible dates) gives null.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    date_part = F.regexp_extract(raw, WALL_CLOCK_PATTERN, 1)
    time_part = F.regexp_extract(raw, WALL_CLOCK_PATTERN, 2)
    canonical = F.concat(
        date_part, F.lit(" "), F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part)
    )
    return F.when(raw.rlike(WALL_CLOCK_PATTERN), canonical.try_cast("timestamp_ntz"))
