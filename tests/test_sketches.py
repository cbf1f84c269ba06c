"""Sketch-based figures stay within their stated error bounds."""

import math

import pytest

from airstate.operators import traffic
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, scale):
    folder = data_dir(scale)
    s = spark.read.parquet(f"{folder}/state_vectors.parquet")
    est = traffic.approx_unique_aircraft_hourly(s).toPandas()
    exact = duck(folder).execute(
        "SELECT date_trunc('hour', fetch_time) AS hour_start, count(DISTINCT icao24) AS n FROM state_vectors "
        "WHERE fetch_time IS NOT NULL GROUP BY 1"
    ).df()
    exact["hour_start"] = exact["hour_start"].dt.tz_convert("UTC").dt.tz_localize(None)
    m = est.merge(exact, on="hour_start")
    assert len(m) == len(exact) == len(est)
    small = m[m.n < 20]
    assert (small.n_aircraft_est == small.n).all()
    assert ((m.n_aircraft_est - m.n).abs() <= 0.05 * m.n).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_values_near_the_exact_rank(spark, scale):
    folder = data_dir(scale)
    s = spark.read.parquet(f"{folder}/state_vectors.parquet")
    q = traffic.altitude_quantiles_hourly(s).toPandas()
    vals = duck(folder).execute(
        "SELECT year, month, day, hour, list(baro_altitude ORDER BY baro_altitude) AS v FROM state_vectors "
        "WHERE on_ground = false AND baro_altitude IS NOT NULL GROUP BY ALL"
    ).df()
    m = q.merge(vals, on=["year", "month", "day", "hour"], how="outer")
    assert len(m) == len(q) == len(vals)
    for _, r in m.iterrows():
        v = list(r.v)
        assert r.n_rows == len(v)
        for p, col in ((0.5, "p50_m"), (0.9, "p90_m")):
            target = math.ceil(p * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v)
