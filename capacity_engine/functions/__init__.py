"""Column functions: JVM-side expressions that stay inside whole-stage codegen."""

from capacity_engine.functions.calendar import (
    ntz_literal, period_label, planning_period_end, planning_period_start,
)
from capacity_engine.functions.keys import normalize_project_number
from capacity_engine.functions.timestamps import parse_wall_clock

__all__ = [
    "ntz_literal", "normalize_project_number", "parse_wall_clock", "period_label",
    "planning_period_end", "planning_period_start",
]
