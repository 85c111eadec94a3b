"""The run context shared by every stage of one daily run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timezone


def _today_utc() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d")


def _now_utc() -> str:
    return datetime.now(timezone.utc).isoformat()


@dataclass(frozen=True)
class RunContext:
    """Load date, run id, processing time and Gold parameters of one run.

    One context is passed to every stage so that a run crossing midnight
    still reads and writes a single ``load_date``.
    """

    load_date: str = field(default_factory=_today_utc)
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    processed_at_utc: str = field(default_factory=_now_utc)
    rfm_lookback_days: int = 365
    spend_period_days: int = 90
    churn_threshold_days: int = 45

    def __post_init__(self) -> None:
        date.fromisoformat(self.load_date)
        if len(self.load_date) != 10:
            raise ValueError(f"load_date must be yyyy-MM-dd, got {self.load_date!r}")
        for name in ("rfm_lookback_days", "spend_period_days", "churn_threshold_days"):
            value = getattr(self, name)
            if not isinstance(value, int) or value <= 0:
                raise ValueError(f"{name} must be a positive integer, got {value!r}")
