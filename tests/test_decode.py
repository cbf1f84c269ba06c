"""Decoding of stored bodies into typed state rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airstate.functions.payload import body_integer_time, parse_body
from airstate.operators.decode import decode_payloads
from airstate.operators.landing import classify_payloads
from tests.builders import body, landing_df, ts, vector

UTC = dt.timezone.utc

# Made-up test bodies: one airborne and one grounded aircraft in one snapshot.
AIRBORNE = ["3c6d2f", "RVN58K  ", "Norway", 1712345678, 1712345680, 4.125, 46.875, 8229.6, False,
            231.5, 47.25, -3.9, None, 8412.5, "5261", False, 2]
GROUNDED = ["a0f917", "QLT4", "Chile", 1712345641, 1712345679, -0.75, 48.0625, None, True,
            7.2, 312.0, None, None, None, "0043", True, 0]


def _decode(spark, bodies):
    df = spark.createDataFrame([(i, "bx", dt.datetime(2024, 1, 1, tzinfo=UTC), b) for i, b in enumerate(bodies)],
                               "capture_id long, box_id string, landed_at timestamp, payload string")
    return decode_payloads(df)


def test_two_vectors_decode_exactly(spark):
    body = json.dumps({"time": 1712345680, "states": [AIRBORNE, GROUNDED]})
    rows = {r["icao24"]: r for r in _decode(spark, [body]).collect()}
    a, g = rows["3c6d2f"], rows["a0f917"]
    t = dt.datetime(2024, 4, 5, 19, 34, 40)
    assert a["fetch_time"] == t and a["last_contact"] == t and a["time_position"] == t - dt.timedelta(seconds=2)
    assert g["time_position"] == t - dt.timedelta(seconds=39) and g["last_contact"] == t - dt.timedelta(seconds=1)
    assert (a["year"], a["month"], a["day"], a["hour"]) == (2024, 4, 5, 19)
    assert a["baro_altitude"] == 8229.6 and a["on_ground"] is False and a["squawk"] == "5261"
    assert g["baro_altitude"] is None and g["on_ground"] is True and g["vertical_rate"] is None
    assert "sensors" not in _decode(spark, [body]).columns


def test_short_long_and_junk_slots(spark):
    short = ["000123", "CS", "X", 1, 2]
    long_ = AIRBORNE[:12] + [[1, 2]] + AIRBORNE[13:] + ["extra"]
    junk = list(AIRBORNE)
    junk[9] = "x"
    junk[16] = "12.5"
    junk[3] = 9e15
    body = json.dumps({"time": 1712345680, "states": [short, long_, junk]})
    rows = _decode(spark, [body]).collect()
    s = [r for r in rows if r["icao24"] == "000123"][0]
    assert s["longitude"] is None and s["squawk"] is None and s["position_source"] is None
    full = [r for r in rows if r["icao24"] == "3c6d2f"]
    shifted = [r for r in full if r["velocity"] == 231.5][0]
    assert shifted["geo_altitude"] == 8412.5 and shifted["squawk"] == "5261"
    bad = [r for r in full if r["velocity"] is None][0]
    assert bad["position_source"] == 12 and bad["time_position"] is None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decoding_ignores_ansi_and_time_zone(spark, ansi):
    body = json.dumps({"time": 1761442200, "states": [AIRBORNE, ["y", None, None, "zz", 1e30]]})
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        r = _decode(spark, [body]).select("icao24", "year", "month", "day", "hour").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert {(x["year"], x["month"], x["day"], x["hour"]) for x in r} == {(2025, 10, 26, 1)}


def test_bad_bodies_give_no_rows_and_are_classified(spark):
    # Made-up damaged bodies: an error page, cut-off JSON and non-object JSON.
    bodies = [
        "<html><body>503</body></html>", '{"time":1,"states":[["a"', "", "null", "{}", '{"time":1}', "[1]", "5",
        '{"time": 5, "states": null}', '{"states": [], "time": 5}',
        '\n{\n "states": [["abc"]],\n "time": 7\n}\n',
    ]
    df = spark.createDataFrame([(i, "bx", dt.datetime(2024, 1, 1, tzinfo=UTC), b) for i, b in enumerate(bodies)],
                               "capture_id long, box_id string, landed_at timestamp, payload string")
    status = {r["capture_id"]: (r["status"], r["n_states"]) for r in classify_payloads(df).collect()}
    assert [status[i][0] for i in range(3)] == ["invalid_json"] * 3
    assert [status[i][0] for i in range(3, 8)] == ["no_states"] * 5
    assert status[8] == ("empty", 0) and status[9] == ("empty", 0)
    assert status[10] == ("ok", 1)
    rows = decode_payloads(df).collect()
    assert len(rows) == 1 and rows[0]["icao24"] == "abc" and rows[0]["hour"] == 0


def test_body_parse_is_null_for_invalid(spark):
    good = ["{}", "null", "5", ' [1] \n', '{"a":1,"a":2}']
    bad = ["{", "", " ", "{} junk", "{}{}", "5,6", "{}]", None]
    df = spark.createDataFrame([(b,) for b in good + bad], "payload string")
    got = [r[0] is None for r in df.select(parse_body(df.payload).alias("b")).collect()]
    assert got == [False] * len(good) + [True] * len(bad)


def test_only_integer_times_count_where_one_is_needed(spark):
    df = spark.createDataFrame([('{"time":17}',), ('{"time":17.5}',), ('{"time":"17"}',), ("{}",)], "payload string")
    assert [r[0] for r in df.select(body_integer_time(parse_body(df.payload))).collect()] == [17, None, None, None]


@pytest.mark.parametrize("body", [
    # Made-up bodies, damaged so that they fit into surrounding JSON text.
    '{"time":1,"states":[["abc"]]}],"x":[0',
    '{"time":1,"states":[["abc"]]},"x":{}',
    '{"time":1,"states":[]},"complete":true}',
    '{"time":1} {"time":2}',
])
def test_bodies_that_close_the_surrounding_text_are_invalid(spark, body):
    from airstate.functions.payload import classify, parse_body

    status, n = classify(parse_body(F.col("payload")))
    row = spark.createDataFrame([(body,)], "payload string").select(status.alias("status"), n.alias("n")).first()
    assert tuple(row) == ("invalid_json", None)


def test_a_filter_on_time_does_not_parse_bodies_again(spark):
    t = ts(2026, 4, 5, 6)
    rows = decode_payloads(landing_df(spark, [(1, "bx1", t, body(t, [vector("aa0001", t)]))]))
    late = rows.where((F.col("fetch_time") >= F.lit(t)) & (F.hour("fetch_time") == 6))

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    assert late.count() == 1
    assert parses(late) == parses(rows) > 0
