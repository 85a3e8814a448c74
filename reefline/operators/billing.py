"""Subscriptions, renewals and push notification fan-out.

Renewal notices are a daily job: due subscriptions that were not notified
today get an OTHER alert and a PUSH notification, which the outbox fans out to
the recipient's registered device tokens. Delivery receipts come back as a
table and prune dead tokens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefline.functions.ids import RENEWAL_IDS, counted_max, next_ids, table_max
from reefline.functions.text import non_empty, utc_date
from reefline.operators.changes import distinct_changes, last_value

DEFAULT_PLAN = "PROFESSIONAL"
# Body used when a push notification has an empty message.
DEFAULT_PUSH_BODY = "There is news about your deliveries."
# Receipt error codes after which a token is removed for every user.
DEAD_TOKEN_CODES = ("messaging/registration-token-not-registered", "messaging/invalid-registration-token")


def _strip(c: F.Column) -> F.Column:
    """Remove leading and trailing white space of every kind (tabs and line breaks too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _day(as_of) -> F.Column:
    if isinstance(as_of, F.Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def default_plan(plans: DataFrame, name: str = DEFAULT_PLAN) -> DataFrame:
    """One row: the plan called ``name``, else the cheapest (lowest id on ties)."""
    key = F.struct((F.col("name") != F.lit(name)).alias("other"), F.col("price"), F.col("id"))
    return plans.agg(F.min_by(F.struct(*plans.columns), key).alias("p")).select("p.*")


def plan_catalog(plans: DataFrame, subscriptions: DataFrame, name: str = DEFAULT_PLAN) -> DataFrame:
    """Plans by ascending price with a default flag and their ACTIVE subscriber counts."""
    default_id = default_plan(plans, name).select("id").scalar()
    active = (subscriptions.where(F.col("status") == "ACTIVE").groupBy("plan_id")
              .agg(F.count(F.lit(1)).alias("active_subscriptions")))
    j = plans.join(active, plans.id == active.plan_id, "left")
    return j.select("id", "name", "limits", F.col("price").cast("double").alias("price"), "description",
                    (F.col("id") == default_id).alias("is_default"),
                    F.coalesce("active_subscriptions", F.lit(0)).alias("active_subscriptions")
                    ).orderBy("price", "id")


def subscription_details(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscriptions with their plan nested in place of ``plan_id``; ISO renewal date."""
    p = plans.select(F.col("id").alias("_pid"), F.struct(
        "id", "name", "limits", F.col("price").cast("double").alias("price"), "description").alias("plan"))
    j = subscriptions.join(p, subscriptions.plan_id == p._pid, "left")
    return j.select("id", "user_id", "status", F.date_format("renewal", "yyyy-MM-dd").alias("renewal"),
                    "payment_method", "plan")


def renewals_due(subscriptions: DataFrame, users: DataFrame, as_of, days: int = 7) -> DataFrame:
    """ACTIVE subscriptions renewing on or before today plus ``days`` (overdue included)."""
    due = subscriptions.where((F.col("status") == "ACTIVE") & (F.col("renewal") <= F.date_add(_day(as_of), days)))
    return due.join(users.select(F.col("id").alias("user_id"), "email"), "user_id").select(
        F.col("id").alias("subscription_id"), "user_id", "renewal", "email")


def renewal_message(subscription_id: F.Column, renewal: F.Column) -> F.Column:
    return F.concat(F.lit("Subscription "), subscription_id.cast("string"), F.lit(" renews on "),
                    F.date_format(renewal, "yyyy-MM-dd"),
                    F.lit(". Please check that your card is still valid."))


def renewal_notices(due: DataFrame, notifications: DataFrame, alerts: DataFrame, as_of: dt.datetime
                    ) -> tuple[DataFrame, DataFrame]:
    """For each due subscription not yet notified today: an OTHER alert and a sent PUSH
    notification. Today's notices are matched on the exact subscription id in their
    text, so a notice for subscription 12 does not hide one for 1.

    Returns ``(new_alerts, new_notifications)``; a same-day rerun adds nothing.
    """
    at = F.lit(as_of)
    today = utc_date(at)
    sent_today = (notifications.where(utc_date(F.col("created_at")) == today)
                  .select(F.regexp_extract("message", r"^Subscription (\d+) renews", 1).alias("_sid"))
                  .where(F.col("_sid") != "").select(F.col("_sid").cast("long").alias("subscription_id")).distinct())
    todo = due.join(sent_today, "subscription_id", "left_anti")
    alert_ids = next_ids(counted_max(alerts), F.col("subscription_id"), *RENEWAL_IDS)
    new_alerts = todo.select(alert_ids.alias("id"), F.lit(None).cast("long").alias("delivery_order_id"),
                             F.lit("OTHER").alias("alert_type"), F.lit("OPEN").alias("alert_status"),
                             at.alias("created_at"), at.alias("updated_at"))
    new_notes = todo.select(
        next_ids(table_max(notifications), F.col("subscription_id")).alias("id"), alert_ids.alias("alert_id"),
        F.lit("PUSH").alias("notification_channel"),
        renewal_message(F.col("subscription_id"), F.col("renewal")).alias("message"),
        at.alias("sent_at"), at.alias("created_at"), at.alias("updated_at"), "user_id")
    return new_alerts, new_notes


def push_outbox(notifications: DataFrame, device_tokens: DataFrame, title: str = "Fleet alert") -> DataFrame:
    """One message per PUSH notification and registered token of its recipient.

    Notifications without a recipient, or whose recipient has no token, give no row.
    """
    push = notifications.where((F.col("notification_channel") == "PUSH") & F.col("user_id").isNotNull())
    toks = device_tokens.select("user_id", "token", "platform")
    return push.join(toks, "user_id").select(
        F.col("id").alias("notification_id"), "user_id", "token", "platform", F.lit(title).alias("title"),
        F.coalesce(non_empty(F.col("message")), F.lit(DEFAULT_PUSH_BODY)).alias("body"))


def push_delivery_summary(notifications: DataFrame, outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Delivered and total tokens per PUSH notification; ``skipped`` with zeros when there
    was no recipient or token. A receipt with no error code counts as delivered, a missing receipt does not."""
    answers = receipts.select("notification_id", "token", F.col("error_code").isNull().alias("received"))
    per = (outbox.join(answers, ["notification_id", "token"], "left")
           .groupBy("notification_id")
           .agg(F.count(F.lit(1)).alias("total"),
                F.count_if("received").alias("delivered")))
    push = notifications.where(F.col("notification_channel") == "PUSH").select(F.col("id").alias("notification_id"))
    j = push.join(per, "notification_id", "left")
    return j.select("notification_id",
                    F.when(F.col("total").isNull(), F.lit("skipped")).otherwise(F.lit("delivered")).alias("mode"),
                    F.coalesce("delivered", F.lit(0)).alias("delivered"), F.coalesce("total", F.lit(0)).alias("total"))


def upsert_device_tokens(tokens: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register tokens: trimmed token and platform (default ``unknown``), positive user id.

    The last platform per (user, token) wins; returns ``(next_tokens, rejected)``.
    """
    clean = rows.select(
        "seq", F.col("user_id").try_cast("long").alias("user_id"),
        _strip(F.coalesce(F.col("token").cast("string"), F.lit(""))).alias("token"),
        _strip(F.coalesce(non_empty(F.col("platform")), F.lit("unknown"))).alias("platform"), "at")
    ok = (F.col("user_id") > 0) & (F.col("token") != "")
    accepted = clean.where(ok)
    rejected = clean.where(~ok | F.col("user_id").isNull()).withColumn("reason", F.lit("missing_field"))
    latest = accepted.groupBy("user_id", "token").agg(last_value(F.col("platform")).alias("_platform"),
                                                       last_value(F.col("at")).alias("_at"),
                                                       F.min("seq").alias("_first_seq"))
    j = tokens.join(latest, ["user_id", "token"], "full_outer")
    base = table_max(tokens)
    nxt = j.select(
        F.coalesce("id", next_ids(base, F.col("_first_seq"))).alias("id"),
        "user_id", "token", F.coalesce("_platform", "platform").alias("platform"),
        F.coalesce("created_at", "_at").alias("created_at"), F.coalesce("_at", "updated_at").alias("updated_at"))
    return nxt, rejected


def prune_device_tokens(tokens: DataFrame, receipts: DataFrame) -> DataFrame:
    """Remove, for every user, tokens a receipt reports as unregistered or invalid."""
    dead = receipts.where(F.col("error_code").isin(*DEAD_TOKEN_CODES)).select("token").distinct()
    return tokens.join(dead, "token", "left_anti")


def mark_sent(notifications: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stamp notifications as sent; the first send time sticks. Unknown ids are rejected."""
    ids = notifications.select(F.col("id").alias("target_id"))
    valid = events.join(ids, "target_id", "left_semi")
    rejected = events.join(ids, "target_id", "left_anti").withColumn("reason", F.lit("unknown_id"))
    agg = valid.groupBy("target_id").agg(F.min_by("at", "seq").alias("_first"), F.max_by("at", "seq").alias("_last"))
    j = notifications.join(agg, notifications.id == agg.target_id, "left")
    return j.select(*[F.coalesce("sent_at", "_first").alias(c) if c == "sent_at" else
                      F.coalesce("_last", "updated_at").alias(c) if c == "updated_at" else F.col(c)
                      for c in notifications.columns]), rejected


def provision_subscriptions(users: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: dt.date,
                            payments: DataFrame | None = None, demo_history: bool = False
                            ) -> tuple[DataFrame, DataFrame | None]:
    """Users with no subscription get the default plan, ACTIVE, renewing in one month.

    With ``demo_history`` each also gets three PAID payments at the plan's price,
    dated 0, 1 and 2 months back. Returns ``(new_subscriptions, new_payments)``;
    ``new_payments`` is None without ``demo_history``.
    """
    chosen = default_plan(plans)
    day = _day(as_of)
    missing = users.select(F.col("id").alias("user_id")).join(subscriptions.select("user_id"), "user_id", "left_anti")
    with_plan = missing.select("user_id", chosen.select("id").scalar().alias("plan_id"),
                               chosen.select("price").scalar().alias("_price"))
    subs = with_plan.select(
        next_ids(table_max(subscriptions), F.col("user_id")).alias("id"), "user_id", "plan_id",
        F.lit("ACTIVE").alias("status"), F.add_months(day, 1).alias("renewal"),
        F.lit(None).cast("string").alias("payment_method"))
    if not demo_history:
        return subs, None
    base = table_max(payments) if payments is not None else F.lit(0).cast("long")
    hist = with_plan.select("user_id", "_price", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("k"))
    pays = hist.select(
        next_ids(base, F.col("user_id") * 3 + F.col("k")).alias("id"), "user_id",
        F.concat(F.lit("/receipts/"), F.col("user_id").cast("string")).alias("receipt_url"),
        F.format_string("TXN-%d-%04d", F.col("user_id"), F.col("k") + 1).alias("transaction_id"),
        F.lit("PAID").alias("status"), F.col("_price").alias("amount"),
        F.add_months(day, -F.col("k")).alias("payment_date"))
    return subs, pays


def apply_subscription_events(subscriptions: DataFrame, plans: DataFrame, events: DataFrame
                              ) -> tuple[DataFrame, DataFrame]:
    """Plan changes (need a real plan; reactivate), cancellations (CANCELED) and
    payment-method updates (trimmed, non-empty). The renewal date never moves.

    ``events``: ``seq``, ``at``, ``target_id``, ``action`` (change_plan, cancel,
    update_payment_method) and ``value``.
    """
    ev = distinct_changes(events)
    known_plan = plans.select(F.col("id").alias("_plan"))
    ev = ev.join(known_plan, F.col("value").try_cast("long") == F.col("_plan"), "left")
    reason = (F.when(~F.col("action").isin("change_plan", "cancel", "update_payment_method"), F.lit("unknown_action"))
              .when((F.col("action") == "change_plan") & F.col("_plan").isNull(), F.lit("unknown_plan"))
              .when((F.col("action") == "update_payment_method")
                    & (_strip(F.coalesce("value", F.lit(""))) == ""), F.lit("missing_payment_method")))
    ev = ev.withColumn("reason", reason)
    ids = subscriptions.select(F.col("id").alias("target_id"))
    ok = ev.where(F.col("reason").isNull()).join(ids, "target_id", "left_semi")
    rejected = (ev.where(F.col("reason").isNotNull())
                .unionByName(ev.where(F.col("reason").isNull()).join(ids, "target_id", "left_anti")
                             .withColumn("reason", F.lit("unknown_id"))))
    status = F.when(F.col("action") == "cancel", F.lit("CANCELED")).when(F.col("action") == "change_plan", F.lit("ACTIVE"))
    agg = ok.groupBy("target_id").agg(
        last_value(status).alias("_status"),
        last_value(F.when(F.col("action") == "change_plan", F.col("_plan"))).alias("_plan_id"),
        last_value(F.when(F.col("action") == "update_payment_method", _strip(F.col("value")))).alias("_pm"),
        last_value(F.col("at")).alias("_at"))
    j = subscriptions.join(agg, subscriptions.id == agg.target_id, "left")
    nxt = j.select(*[F.coalesce("_status", "status").alias(c) if c == "status" else
                     F.coalesce("_plan_id", "plan_id").alias(c) if c == "plan_id" else
                     F.coalesce("_pm", "payment_method").alias(c) if c == "payment_method" else
                     F.coalesce("_at", "updated_at").alias(c) if c == "updated_at" else F.col(c)
                     for c in subscriptions.columns])
    return nxt, rejected.drop("_plan")


def payment_history(payments: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Payments of the given users, newest date then highest id first, ISO date, double amount."""
    rows = payments.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    return rows.select("id", "user_id", "receipt_url", "transaction_id", "status",
                       F.col("amount").cast("double").alias("amount"),
                       F.date_format("payment_date", "yyyy-MM-dd").alias("payment_date"),
                       F.col("payment_date").alias("_d")).orderBy(F.col("_d").desc(), F.col("id").desc()).drop("_d")


def backfill_payment_method(subscriptions: DataFrame, legacy_column: str = "payment_method_label") -> DataFrame:
    """Fill empty payment methods from the legacy label column, when the table has it."""
    if legacy_column not in subscriptions.columns:
        return subscriptions
    return subscriptions.withColumn(
        "payment_method", F.coalesce(non_empty(F.col("payment_method")), F.col(legacy_column)))
