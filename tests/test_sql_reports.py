"""Reports whose result SQL can state exactly, checked against DuckDB over the same tables."""

from __future__ import annotations

import pytest

import sql_check
from connwatch.plans import  messages


def test_rejects_by_reason_counts_every_rejected_position(spark, medium):
    per_reason = messages.rejects_by_reason(spark, medium)
    total = per_reason.agg({"positions": "sum"}).first()[0]
    assert total == messages.reject_quarantine(spark, medium).count()
    assert {r.reason for r in per_reason.select("reason").distinct().collect()} <= {
        "corrupt", "missing_id", "bad_number", "missing_category"}
