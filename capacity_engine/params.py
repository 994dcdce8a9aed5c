"""Run parameters of a planning run, always explicit (never read from a clock)."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

DEFAULT_AS_OF = datetime(2026, 11, 9)

# Task names matching this case-sensitive pattern are client-facing and never
# staffed from the plan; the stray brace is part of the historical rule.
DEFAULT_CLIENT_PATTERN = "[Cc}]lient"


@dataclass(frozen=True)
class PlanParams:
    """Parameters shared by the planning queries.

    as_of: the moment the run plans from; the coming half-month and the
        history cutoff are derived from it.
    history_days: projects whose first task starts within this many days
        before as_of (or later) are planned.
    client_pattern: regular expression of client-facing task names.
    unassigned_rule: "literal" (tasks starting on or after the period end)
        or "intended" (unassigned tasks starting inside the period).
    n_projects: how many recent projects an interactive run fetches.
    task_fields: further fields of task records that the plan passes through,
        as a schema, such as "priority string, perc_comp double".
    """

    as_of: datetime = field(default=DEFAULT_AS_OF)
    history_days: int = 365
    client_pattern: str = DEFAULT_CLIENT_PATTERN
    unassigned_rule: str = "literal"
    n_projects: int = 50
    task_fields: str = ""

    def with_as_of(self, as_of: datetime) -> "PlanParams":
        return replace(self, as_of=as_of)

    def __post_init__(self) -> None:
        if self.unassigned_rule not in ("literal", "intended"):
            raise ValueError(f"unknown unassigned_rule {self.unassigned_rule!r}")
        if self.history_days < 0 or self.n_projects < 0:
            raise ValueError("history_days and n_projects must not be negative")
