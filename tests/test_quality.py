"""Data-quality rules on hand-made bad rows (made up for the tests)."""

from __future__ import annotations

from reefline.operators.quality import constraint_violations

from .tables import at, table


def test_each_rule_reports_its_rows(spark):
    tables = {
        "devices": table(spark, "devices", [
            {"id": 1, "imei": "1" * 33, "firmware": "f", "online": True, "created_at": at(), "updated_at": at()},
            {"id": 2, "imei": "dup", "firmware": None, "online": True, "created_at": at(), "updated_at": at()},
            {"id": 3, "imei": "dup", "firmware": "f", "online": True, "created_at": at(), "updated_at": at()}]),
        "trips": table(spark, "trips", [
            {"id": 1, "merchant_id": 1, "driver_id": 9, "status": "planned", "created_at": at(), "updated_at": at()}]),
        "users": table(spark, "users", [{"id": 1, "email": "a@example.test", "created_at": at(), "updated_at": at()}]),
    }
    got = sorted((r.table_name, r.rule, r.col, r.row_id) for r in constraint_violations(tables).collect())
    assert got == [("devices", "length", "imei", 1), ("devices", "not_null", "firmware", 2),
                   ("devices", "unique", "imei", 2), ("devices", "unique", "imei", 3),
                   ("trips", "enum", "status", 1), ("trips", "reference", "driver_id", 1)]
