"""Physical plans: no Python in relational jobs, no single-partition windows, pruned scans."""

from __future__ import annotations

import pytest

from squall.plans import  serving, storms


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(serving.message_duplicates(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "timestampType" not in scan and "topic" not in scan
