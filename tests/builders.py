"""Small made-up inputs for tests: snapshot bodies, landing tables, state rows."""

import datetime as dt
import json

from airstate.schema import LANDING_SCHEMA

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def vector(icao, t, lon=3.4, lat=45.2, alt=2743.2, ground=False, squawk="4417", callsign="KVR92B  ", vel=163.5):
    """A made-up 17-slot state vector."""
    e = int(t.timestamp())
    return [icao, callsign, "Latvia", e, e, lon, lat, alt, ground, vel, 215.0, 1.3, None, alt, squawk, False, 0]


def body(t, vectors, pretty=False):
    doc = {"time": int(t.timestamp()), "states": vectors}
    return json.dumps(doc, indent=1 if pretty else None)


def landing_df(spark, files):
    """files: [(capture_id, box_id, landed_at, payload)]"""
    return spark.createDataFrame(files, LANDING_SCHEMA)


def scenario(spark):
    """Landing files over hours 5 to 8 of one day, including a snapshot of
    06:59:57 filed at 07:00:02, a re-upload and two bad bodies."""
    f = []
    cid = 1
    for h in (5, 6, 7):
        for m in (0, 20, 40):
            t = ts(2026, 4, 5, h, m, 3)
            f.append((cid, "bx1", t + dt.timedelta(seconds=2), body(t, [vector("aa0001", t), vector("bb0002", t, lat=45.9)])))
            cid += 1
    late = ts(2026, 4, 5, 6, 59, 57)
    f.append((cid, "bx1", ts(2026, 4, 5, 7, 0, 2), body(late, [vector("cc0003", late, squawk="7700")], pretty=True)))
    cid += 1
    f.append((cid, "bx1", ts(2026, 4, 5, 7, 30, 0), f[0][3]))  # re-upload of an hour-5 body
    cid += 1
    f.append((cid, "bx1", ts(2026, 4, 5, 8, 0, 4), "<html>503</html>"))
    cid += 1
    f.append((cid, "bx1", ts(2026, 4, 5, 8, 10, 4), ""))
    return landing_df(spark, f)
