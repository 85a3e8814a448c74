"""Renewals, push fan-out, tokens and directory imports on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from reefline.operators import billing

AS_OF = dt.datetime(2026, 4, 1, 9, 0, tzinfo=dt.timezone.utc)


def plans(spark, with_default=True):
    rows = [(1, "BASIC", "1", 29.0, "b"), (3, "ENTERPRISE", "n", 199.0, "e")]
    if with_default:
        rows.append((2, "PROFESSIONAL", "10", 79.0, "p"))
    return spark.createDataFrame(rows, "id long, name string, limits string, price double, description string")


def test_default_plan_falls_back_to_cheapest(spark):
    assert billing.default_plan(plans(spark)).first().name == "PROFESSIONAL"
    assert billing.default_plan(plans(spark, with_default=False)).first().name == "BASIC"


def test_renewal_notice_matches_exact_subscription_id(spark):
    due = spark.createDataFrame([(1, 10, dt.date(2026, 4, 3), "a@example.test"), (12, 11, dt.date(2026, 3, 1), "b@example.test")],
                                "subscription_id long, user_id long, renewal date, email string")
    earlier = spark.createDataFrame(
        [(5, 5, "PUSH", "Subscription 12 renews on 2026-03-01. Please check that your card is still valid.",
          AS_OF, AS_OF, AS_OF, 11)],
        "id long, alert_id long, notification_channel string, message string, sent_at timestamp, "
        "created_at timestamp, updated_at timestamp, user_id long")
    alerts = spark.createDataFrame([(40,)], "id long")
    new_alerts, notes = billing.renewal_notices(due, earlier, alerts, AS_OF)
    rows = notes.collect()
    assert [r.message.split()[1] for r in rows] == ["1"]
    assert rows[0].message.startswith("Subscription 1 renews on 2026-04-03.")
    assert new_alerts.first().id > 40 and new_alerts.first().alert_type == "OTHER"


def test_renewals_due_include_overdue_and_active_only(spark):
    subs = spark.createDataFrame([(1, 1, "ACTIVE", dt.date(2026, 3, 1)), (2, 2, "ACTIVE", dt.date(2026, 4, 8)),
                                  (3, 3, "ACTIVE", dt.date(2026, 4, 9)), (4, 4, "CANCELED", dt.date(2026, 3, 1))],
                                 "id long, user_id long, status string, renewal date")
    users = spark.createDataFrame([(i, f"u{i}@example.test") for i in range(1, 5)], "id long, email string")
    assert sorted(r.subscription_id for r in billing.renewals_due(subs, users, AS_OF).collect()) == [1, 2]


def test_push_outbox_and_summary(spark):
    notes = spark.createDataFrame([(1, "PUSH", "", 7), (2, "PUSH", "hello", None), (3, "EMAIL", "x", 7), (4, "PUSH", "m", 8)],
                                  "id long, notification_channel string, message string, user_id long")
    tokens = spark.createDataFrame([(7, "t1", "android"), (7, "t2", "ios")], "user_id long, token string, platform string")
    outbox = billing.push_outbox(notes, tokens, title="Made-up title")
    rows = sorted((r.notification_id, r.token, r.body) for r in outbox.collect())
    assert rows == [(1, "t1", billing.DEFAULT_PUSH_BODY), (1, "t2", billing.DEFAULT_PUSH_BODY)]
    receipts = spark.createDataFrame([(1, "t1", None), (1, "t2", "messaging/invalid-registration-token")],
                                     "notification_id long, token string, error_code string")
    summary = {r.notification_id: (r.mode, r.delivered, r.total)
               for r in billing.push_delivery_summary(notes, outbox, receipts).collect()}
    assert summary == {1: ("delivered", 1, 2), 2: ("skipped", 0, 0), 4: ("skipped", 0, 0)}
    unanswered = billing.push_delivery_summary(notes, outbox, receipts.limit(1)).where("notification_id = 1").first()
    assert (unanswered.delivered, unanswered.total) == (1, 2)


def test_prune_removes_token_for_every_user(spark):
    tokens = spark.createDataFrame([(1, 7, "t1"), (2, 8, "t1"), (3, 8, "t2")], "id long, user_id long, token string")
    receipts = spark.createDataFrame([("t1", "messaging/registration-token-not-registered"), ("t2", "messaging/other")],
                                     "token string, error_code string")
    assert [r.id for r in billing.prune_device_tokens(tokens, receipts).collect()] == [3]


def test_upsert_tokens_trims_and_keeps_latest_platform(spark):
    tokens = spark.createDataFrame([(1, 7, "t1", "android", AS_OF, AS_OF)],
                                   "id long, user_id long, token string, platform string, created_at timestamp, "
                                   "updated_at timestamp")
    rows = spark.createDataFrame([(1, AS_OF, "7", " t1\t", " ios "), (2, AS_OF, "7", "t1", None), (3, AS_OF, "0", "t9", "x"),
                                  (4, AS_OF, "8", "  ", "x")],
                                 "seq long, at timestamp, user_id string, token string, platform string")
    nxt, rejected = billing.upsert_device_tokens(tokens, rows)
    assert [(r.id, r.token, r.platform) for r in nxt.collect()] == [(1, "t1", "unknown")]
    assert rejected.count() == 2
