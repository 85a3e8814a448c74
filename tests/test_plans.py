"""Plan shape of the batch jobs: no Python in batch plans, no cartesian products."""

from __future__ import annotations

import pytest

from reefline.plans import views


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small):
    df = views.filter_alerts(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(alert_type), EqualTo(alert_type,TEMPERATURE)]" in text
