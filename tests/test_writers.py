"""Every writing job: what it writes, and that running it again adds nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from reefline.plans import  liveness
from .tables import T0, table


def test_outage_ledger_over_several_runs(spark, tmp_path):
    fleet, ledger = str(tmp_path / "fleet"), str(tmp_path / "ledger")
    table(spark, "monitoring_sessions", []).write.parquet(f"{fleet}/monitoring_sessions.parquet")
    table(spark, "telemetry_data", [{"id": 1, "monitoring_session_id": 1, "created_at": T0}]).write.parquet(f"{fleet}/telemetry_data.parquet")
    table(spark, "alerts", [{"id": 7, "alert_type": "OTHER"}]).write.parquet(f"{fleet}/alerts.parquet")
    # Device 1 goes off, comes back and goes off again; device 2 never comes back. No device has readings, so all stay silent.
    for day, online in enumerate([(False, False), (True, False), (False, False)]):
        table(spark, "devices", [{"id": n + 1, "imei": str(n), "online": state} for n, state in enumerate(online)]).write.mode(
            "overwrite").parquet(f"{fleet}/devices.parquet")
        for _ in range(2):
            liveness.write_disconnect_events(spark, fleet, ledger, as_of=T0 + dt.timedelta(days=day))
    events = liveness.StateTable(spark, f"{ledger}/events", liveness.EVENTS).read().orderBy("detected_at", "device_id").collect()
    assert [(row.device_id, row.detected_at.day, row.resolved_at and row.resolved_at.day) for row in events] == [
        (1, 10, 11), (2, 10, None), (1, 11, None)]
    alerts = [row.id for row in spark.read.parquet(f"{ledger}/alerts").collect()]
    assert sorted(alerts) == sorted({row.alert_id for row in events}) and 7 not in alerts
