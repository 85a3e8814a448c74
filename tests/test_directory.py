"""Patches of origin points, merchants and profiles, against a patch-at-a-time model."""

from __future__ import annotations

import datetime as dt
import json
import random

from reefline.operators.directory import patch_directory, patched_records

CHANGES = "seq long, at timestamp, entity string, action string, target_id long, payload string"
ORIGINS = "id long, name string, location string, created_at timestamp, updated_at timestamp"
START = dt.datetime(2026, 3, 1)


def changes(spark, rows):
    return spark.createDataFrame([(seq, START + dt.timedelta(minutes=seq), entity, "patch", target, payload)
                                  for seq, entity, target, payload in rows], CHANGES)


def test_origins_equal_one_patch_at_a_time(spark):
    rng = random.Random(5)
    stored = {n: {"name": f"Depot {n}", "location": {"address": f"Street {n}", "latitude": -12.5, "longitude": 77.0 + n}}
              for n in range(12)}
    origins = spark.createDataFrame([(n, row["name"], json.dumps(row["location"]), START, START)
                                     for n, row in stored.items()], ORIGINS)
    feed, updated = [], {}
    for seq in range(1, 90):
        target, patch = rng.randrange(10), {}
        for key, values in (("name", ["A", "B", None]), ("address", ["New road", None]), ("latitude", [1.5, None]),
                            ("longitude", [2.5, "3.5"]), ("location", ['{"address": "Harbour"}'])):
            if rng.random() < (0.1 if key == "location" else 0.35):
                patch[key] = rng.choice(values)
        feed.append((seq, "origin_point", target, json.dumps(patch)))
        row, updated[target] = stored[target], START + dt.timedelta(minutes=seq)
        row["name"] = patch.get("name") or row["name"]
        if patch.get("location"):
            row["location"] = json.loads(patch["location"])
        else:
            row["location"] |= {key: value if key == "address" else float(value) for key, value in patch.items()
                                if key in ("address", "latitude", "longitude") and value is not None}
    rng.shuffle(feed)
    table, ids, rejected = patch_directory(origins, changes(spark, feed + feed[:20]), "origin_point")
    got = {row.id: (row.name, json.loads(row.location), row.updated_at) for row in table.collect()}
    assert got == {n: (row["name"], row["location"], updated.get(n, START)) for n, row in stored.items()}
    assert {row.id for row in ids.collect()} == set(updated) and rejected.count() == 0


def test_a_location_that_no_patch_names_stays_as_it_is(spark):
    origins = spark.createDataFrame([(1, "a", "by the river", START, START), (2, "b", None, START, START)], ORIGINS)
    feed = changes(spark, [(1, "origin_point", 1, '{"name": "c"}'), (2, "origin_point", 2, '{"latitude": 4}')])
    got = patch_directory(origins, feed, "origin_point").table.orderBy("id").collect()
    assert [(row.name, row.location) for row in got] == [("c", "by the river"), ("b", '{"latitude":4.0}')]


def test_merchants_and_profiles_and_refused_patches(spark):
    merchants = spark.createDataFrame([(1, "Shop", "a@example.test", "Street 1", "201", True, START)],
                                      "id long, name string, contact_email string, fiscal_address string, ruc string, "
                                      "is_active boolean, updated_at timestamp")
    profiles = spark.createDataFrame([(1, "Ana", "Paz", dt.date(1990, 1, 2), None, "DNI", "7", 5, START)],
                                     "id long, first_name string, last_name string, birth_date date, phone_number string, "
                                     "document_type string, document string, user_id long, updated_at timestamp")
    users = spark.createDataFrame([(5,), (6,)], "id long")
    feed = changes(spark, [
        (1, "merchant", 1, '{"isActive": false, "name": null}'), (2, "merchant", 1, '{"ruc": "202"}'),
        (3, "merchant", 9, '{"ruc": "203"}'), (4, "merchant", 1, "[]"), (5, "merchant", 1, None),
        (6, "merchant", 1, '{"name": 7, "ruc": "204"}'), (7, "profile", 1, '{"birthDate": "1991-02-03", "userId": 6}'),
        (8, "profile", 1, '{"userId": 7, "lastName": "Sol"}'), (9, "profile", 1, '{"documentType": "CARD"}'),
        (10, "profile", 1, '{"birthDate": "soon"}'), (11, "profile", 1, '{"phoneNumber": "555"}')])
    found = {"merchant": patch_directory(merchants, feed, "merchant"), "profile": patch_directory(profiles, feed, "profile", users)}
    assert tuple(found["merchant"].table.first())[:6] == (1, "Shop", "a@example.test", "Street 1", "202", False)
    assert tuple(found["profile"].table.first())[:8] == (1, "Ana", "Paz", dt.date(1991, 2, 3), "555", "DNI", "7", 6)
    assert sorted((row.seq, row.reason) for patched in found.values() for row in patched.rejected.collect()) == [
        (3, "unknown_id"), (4, "bad_payload"), (5, "bad_payload"), (6, "bad_value"), (8, "unknown_user"), (9, "bad_value"),
        (10, "bad_value")]
    assert [(row.entity, row.id) for row in patched_records(found).orderBy("entity").collect()] == [("merchant", 1), ("profile", 1)]
