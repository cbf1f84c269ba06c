"""Separation conflicts and groups against brute force on made-up points."""

import datetime as dt
import math
import random

from airstate.operators.encounters import encounter_groups, separation_conflicts
from airstate.schema import STATE_SCHEMA

UTC = dt.timezone.utc


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, a)))


def _points(n=600, seed=5):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 4, 5, 10, tzinfo=UTC)
    pts = []
    for i in range(n):
        t = t0 + dt.timedelta(minutes=10 * rnd.randrange(3))
        # Clusters at mid and high latitude so cells of different widths meet.
        lat0, lon0 = rnd.choice([(43.6, 1.4), (69.9, 20.0), (44.0, 3.0)])
        pts.append((t, f"{i + 1:06x}", lon0 + rnd.uniform(-0.4, 0.4), lat0 + rnd.uniform(-0.15, 0.15),
                    rnd.choice([3000.0, 3100.0, 3290.0, 3350.0, 9000.0]), rnd.random() < 0.9))
    return pts


def _df(spark, pts):
    rows = []
    for t, icao, lon, lat, alt, air in pts:
        r = [None] * 21
        r[0], r[1], r[6], r[7], r[8], r[9] = t, icao, lon, lat, alt, not air
        rows.append(tuple(r))
    return spark.createDataFrame(rows, STATE_SCHEMA)


def _brute(pts):
    air = [p for p in pts if p[5]]
    out = set()
    for a in air:
        for b in air:
            if a[0] == b[0] and a[1] < b[1]:
                d = _hav(a[2], a[3], b[2], b[3])
                v = abs(a[4] - b[4])
                if d < 9260 and v < 300:
                    out.add((a[1], b[1], round(d, 3)))
    return out


def test_conflicts_match_all_pairs(spark):
    pts = _points()
    got = {(r["icao24_a"], r["icao24_b"], round(r["distance_m"], 3)) for r in separation_conflicts(_df(spark, pts)).collect()}
    assert got == _brute(pts) and len(got) > 50


def test_conflicts_across_the_date_line_and_at_the_poles(spark):
    rnd = random.Random(3)
    t, pts = dt.datetime(2026, 4, 5, 10, tzinfo=UTC), []
    for i in range(500):
        lon, lat = rnd.choice([
            (rnd.choice([-180, 180]) + rnd.uniform(-0.3, 0.3), 45 + rnd.uniform(-0.2, 0.2)),
            (rnd.uniform(-180, 180), rnd.choice([-1, 1]) * (90 - rnd.uniform(0, 0.3))),
            (rnd.uniform(-180, 180), 89 + rnd.uniform(-0.2, 0.2)),
        ])
        pts.append((t, f"{i + 1:06x}", (lon + 180) % 360 - 180, lat, 3000.0, True))
    got = {(r["icao24_a"], r["icao24_b"], round(r["distance_m"], 2)) for r in separation_conflicts(_df(spark, pts)).collect()}
    want = {(a, b, round(d, 2)) for a, b, d in _brute(pts)}
    assert {g[:2] for g in got} == {w[:2] for w in want} and len(want) > 500
    assert any(abs(p[2] - q[2]) > 300 for p in pts for q in pts if (p[1], q[1]) in {g[:2] for g in got} and p[3] < 50)


def test_groups_are_connected_components(spark):
    pts = _points(300, seed=9)
    conf = separation_conflicts(_df(spark, pts))
    got = {(r["fetch_time"], r["icao24"]): (r["group_id"], r["group_size"]) for r in encounter_groups(conf).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in conf.collect():
        a, b = (r["fetch_time"], r["icao24_a"]), (r["fetch_time"], r["icao24_b"])
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    want = {n: (min(x[1] for x in c), len(c)) for c in comps.values() for n in c}
    assert got == want and len(got) > 10


def test_groups_match_sql_on_sample_tables(spark):
    from airstate.operators.encounters import ENCOUNTER_GROUPS_SQL
    from tests.conftest import assert_same, data_dir, duck

    folder = data_dir("sf0.01")
    states = spark.read.parquet(f"{folder}/state_vectors.parquet")
    assert_same(encounter_groups(separation_conflicts(states)), duck(folder).execute(ENCOUNTER_GROUPS_SQL).df())
