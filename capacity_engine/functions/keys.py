"""Project-number clean-up shared by both sides of every project join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing '.' followed only by zeros: the float form of an integer key.
FLOAT_SUFFIX = r"\.0+\z"


def normalize_project_number(raw: Column | str) -> Column:
    """'1001.0' and '1001.00' give '1001'; '10.05' and 'A-100' stay; null stays null."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_replace(raw, FLOAT_SUFFIX, "")
