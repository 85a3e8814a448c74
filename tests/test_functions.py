"""Column expressions: numbers as text, lenient JSON numbers, calendar helpers.

The malformed JSON texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reefline.functions.jsonvals import decode_limits, decode_location, integer_text_key
from reefline.functions.text import iso_instant_millis, plain_number, utc_date


def test_plain_number(spark):
    values = [8.0, 14.2, 1e7, 1e-4, -0.5, 123456789.25, 0.0, -0.0, 2.5e21, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_number(F.col("x"))).collect()]
    assert got == ["8", "14.2", "10000000", "0.0001", "-0.5", "123456789.25", "0", "0", "2500000000000000000000", None]


def test_plain_number_keeps_every_digit(spark):
    values = {1.23456789012345e-05: "0.0000123456789012345", 1e-19: "0.0000000000000000001", 12345678.5: "12345678.5",
              -2.5e-7: "-0.00000025", 1e39: "1" + "0" * 39, -1.5e-21: "-0." + "0" * 20 + "15"}
    df = spark.createDataFrame([(value,) for value in values], "x double")
    assert [row[0] for row in df.select(plain_number(F.col("x"))).collect()] == list(values.values())


def test_lenient_numbers_in_json(spark):
    rows = [
        ('{"minTemperature": "1d", "maxTemperature": " 7.5 ", "minHumidity": true, "maxHumidity": 1e999,'
         ' "maxVibration": 0}',),
        ('{"minTemperature": "NaN", "maxTemperature": "", "minHumidity": "0x10", "maxHumidity": "-",'
         ' "maxVibration": "1e2"}',),
        ("[1, 2]",), ("not json",), (None,), ('{"maxTemperature": {"v": 1}, "minTemperature": null}',),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r[0]) for r in df.select(decode_limits(F.col("t"))).collect()]
    assert got[0] == (None, 7.5, None, None, 0.0)
    assert got[1] == (None, None, None, None, 100.0)
    assert got[2] == got[3] == got[4] == got[5] == (None, None, None, None, None)


def test_location_address_must_be_a_string(spark):
    df = spark.createDataFrame([('{"address": 5, "latitude": "-12.5", "longitude": -77}',),
                                ('{"longitude": 1, "address": "Jr. Uno 1", "latitude": null}',)], "t string")
    got = [tuple(r[0]) for r in df.select(decode_location(F.col("t"))).collect()]
    assert got == [(None, -12.5, -77.0), ("Jr. Uno 1", None, 1.0)]


def test_integer_text_key(spark):
    df = spark.createDataFrame([(" 12 ",), ("abc",), ("7.0",), ("+3",), (None,), ("9" * 18 + "1",), ("1" * 19,), ("9" * 19,)],
                               "t string")
    assert [r[0] for r in df.select(integer_text_key(F.col("t"))).collect()] == [
        12, None, None, 3, None, None, 1111111111111111111, None]


def test_calendar_helpers_ignore_session_zone(spark):
    ts = dt.datetime(2026, 3, 30, 23, 15, 2, 120456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(iso_instant_millis(F.col("t")), utc_date(F.col("t"))).first()
    assert row[0] == "2026-03-30T23:15:02.120Z"
    assert row[1] == dt.date(2026, 3, 30)
