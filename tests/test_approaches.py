"""Closest approaches, against a search second by second along made-up legs."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa

from airstate.operators import approaches
from airstate.operators.approaches import closest_approaches

KIND = "icao24 string, time_position timestamp, longitude double, latitude double, baro_altitude double, on_ground boolean"
START = dt.datetime(2026, 4, 1, 23, 30, tzinfo=dt.timezone.utc)


def apart(p, q):
    (lon1, lat1), (lon2, lat2) = np.radians(p[:2]), np.radians(q[:2])
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * np.arcsin(np.sqrt(a))


def brute_force(rows):
    tracks = {}
    for icao, t, lon, lat, alt, ground in set(rows):
        if icao and icao != "000000" and ground is False and None not in (lon, lat, alt):
            tracks.setdefault(icao, set()).add((t.timestamp(), lat, lon, alt))
    legs = []
    for icao, fixes in tracks.items():
        order = sorted(fixes)
        for (t, lat, lon, alt), (u, lat2, lon2, alt2) in zip(order, order[1:]):
            lon2 = lon + (lon2 - lon + 180) % 360 - 180
            if 0 < u - t <= 1800 and apart((lon, lat), (lon2, lat2)) / (u - t) <= 350:
                legs.append((icao, t, u, np.array([lon, lat, alt]), np.array([lon2, lat2, alt2])))

    def place(leg, times):
        return leg[3][:, None] + (leg[4] - leg[3])[:, None] * (times - leg[1]) / (leg[2] - leg[1])

    least = {}
    for a in legs:
        for b in legs:
            first, last = max(a[1], b[1]), min(a[2], b[2])
            if a[0] >= b[0] or first > last:
                continue
            for day in {first // 86400, last // 86400}:
                low, high = max(first, day * 86400), min(last, (day + 1) * 86400 - 1e-6)
                for width in (1, 0.001):  # around the best second, again by milliseconds
                    times = np.append(np.arange(low, high, width), high)
                    p, q = place(a, times), place(b, times)
                    distance = np.where(np.abs(p[2] - q[2]) < 300, apart(p, q), np.inf)
                    best = distance.argmin()
                    low, high = max(low, times[best] - 1), min(high, times[best] + 1)
                key = (dt.date(1970, 1, 1) + dt.timedelta(days=int(day)), a[0], b[0])
                least[key] = min(least.get(key, (np.inf,)), (distance[best], times[best], abs(p[2] - q[2])[best]))
    return {k: v for k, v in least.items() if v[0] < 9260}


def made_up(seed, lon, lat):
    """Aircraft that cross a small area, some with odd rows."""
    rnd, rows = random.Random(seed), []
    for k in range(24):
        t = START + dt.timedelta(seconds=rnd.randrange(1200))
        place, way = [lon + rnd.uniform(-0.4, 0.4), lat + rnd.uniform(-0.2, 0.2)], rnd.uniform(-0.5, 0.5)
        for _ in range(5):
            alt = rnd.choice([3000.0, 3200.0, 3900.0])
            rows.append((f"a{k:02d}", t, (place[0] + 180) % 360 - 180, place[1], alt, False))
            seconds = rnd.choice([300, 600, 600, 1800, 1801])
            t += dt.timedelta(seconds=seconds)
            place = [place[0] + way * seconds / 500 + rnd.uniform(-0.1, 0.1), min(89.9, place[1] + rnd.uniform(-0.3, 0.3))]
    return rows + rows[::9] + [
        ("a00", START, None, lat, 3000.0, False), ("a01", START, lon, lat, None, False), (None, START, lon, lat, 3000.0, False),
        ("a02", START, lon, lat, 3000.0, True), ("a03", None, lon, lat, 3000.0, False),
        ("000000", START, lon, lat, 3000.0, False), ("000000", START + dt.timedelta(seconds=600), lon, lat, 3000.0, False),
        ("a04", START, lon, lat, 3000.0, None), ("a05", START + dt.timedelta(seconds=1), lon + 30, lat, 3000.0, False),
    ]


def test_approaches_match_a_search_by_the_second(spark):
    for seed, lon, lat in ((1, 3.0, 45.0), (2, 180.0, 10.0), (3, -179.5, 70.0), (4, 0.0, 0.0)):
        rows = made_up(seed, lon, lat)
        kept = [r for r in rows if r[1] is not None]
        expected = brute_force(kept)
        found = {(r["day"], r["icao24_a"], r["icao24_b"]): r for r in closest_approaches(spark.createDataFrame(rows, KIND).repartition(3)).collect()}
        clear = {k for k, v in expected.items() if v[0] < 9250}
        assert len(clear) > 5 and clear <= set(found)
        assert all(found[k]["distance_m"] > 9250 for k in set(found) - set(expected))
        for key in clear:
            assert abs(found[key]["distance_m"] - expected[key][0]) < 10, (key, found[key], expected[key])


def test_a_crossing_between_polls_is_found(spark):
    """Two made-up aircraft that swap places: no snapshot has them within 60 km."""
    later = START + dt.timedelta(seconds=600)
    rows = [("aa", START, 1.0, 45.0, 9000.0, False), ("aa", later, 2.0, 45.0, 9000.0, False),
            ("bb", START, 2.0, 45.0, 9100.0, False), ("bb", later, 1.0, 45.0, 9100.0, False)]
    (r,) = closest_approaches(spark.createDataFrame(rows, KIND)).collect()
    assert r["distance_m"] < 1 and round(r["vertical_m"]) == 100
    assert abs((r["closest_at"].replace(tzinfo=dt.timezone.utc) - START).total_seconds() - 300) < 1


def test_no_rows_no_approaches(spark):
    assert closest_approaches(spark.createDataFrame([], KIND)).count() == 0


def test_legs_are_dealt_to_few_groups(spark):
    """What is shuffled stays near the number of legs, however dense the traffic is."""
    legs = approaches.flight_legs_in_air(spark.createDataFrame([r for r in made_up(1, 3.0, 45.0) if r[1]], KIND))
    assert 0 < approaches._dealt(legs, approaches.SEPARATION_M).count() <= 4 * legs.count()


def test_pairs_compared_in_blocks(monkeypatch):
    """Made-up aircraft all in one place: the pairs don't depend on how many are compared at once."""
    n = 40
    even = {c: np.zeros(n) for c in ("alt", "lon_s", "lat_s", "alt_s")}
    place = {"start": np.zeros(n), "end": np.full(n, 90.0), "lon": np.linspace(1, 1.01, n), "lat": np.full(n, 45.0)}
    table = pa.table({"icao24": [f"a{k:02d}" for k in range(n)], **place, **even})
    found = []
    for block in (1_000_000, 7):
        monkeypatch.setattr(approaches, "_BLOCK", block)
        found.append(approaches._group_search(9260.0, 300.0)((pa.scalar(0), pa.scalar(11)), table).to_pylist())
    assert found[0] == found[1] and len(found[0]) == n * (n - 1) // 2
