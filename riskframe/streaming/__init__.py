"""Structured Streaming jobs over the change log."""

from riskframe.streaming.change_log import (
    change_stream,
    change_counts,
    register_alerts,
    run_change_counts,
    run_register_alerts,
    run_risk_changes,
    latest_committed,
)

__all__ = [
    "change_stream",
    "change_counts",
    "register_alerts",
    "run_change_counts",
    "run_register_alerts",
    "run_risk_changes",
    "latest_committed",
]
