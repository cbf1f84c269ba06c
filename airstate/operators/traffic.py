"""Hourly and daily traffic figures over the state table.

Distinct counts are exact unless the name says otherwise, compare icao24 as
stored and ignore null addresses.  Every grouping key is a plain column or
a cheap expression, so Spark plans a map-side partial aggregate before the
shuffle and each shuffle carries at most one row per (group, address).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.time import hour_start, partition_hour_start, utc_date
from airstate.operators.filters import filter_airborne, filter_known_origin
from airstate.schema import PARTITION_COLUMNS as YMDH

UNIQUE_AIRCRAFT_HOURLY_SQL = """
SELECT date_trunc('hour', fetch_time) AS hour_start, year, month, day, hour,
       count(DISTINCT icao24) AS n_aircraft
FROM state_vectors
GROUP BY ALL
"""


def unique_aircraft_hourly(states: DataFrame) -> DataFrame:
    """Distinct aircraft per hour, on the ground or airborne."""
    return (
        states.withColumn("hour_start", hour_start(F.col("fetch_time")))
        .groupBy("hour_start", *YMDH)
        .agg(F.count_distinct("icao24").alias("n_aircraft"))
    )


AIRCRAFT_BY_ORIGIN_HOURLY_SQL = """
SELECT year, month, day, hour, origin_country, count(DISTINCT icao24) AS n_aircraft
FROM state_vectors
WHERE origin_country <> ''
GROUP BY ALL
"""


def aircraft_by_origin_hourly(states: DataFrame) -> DataFrame:
    """Distinct aircraft per hour and country, rows with no country left out."""
    return (
        filter_known_origin(states)
        .groupBy(*YMDH, "origin_country")
        .agg(F.count_distinct("icao24").alias("n_aircraft"))
    )


FLIGHT_METRICS_HOURLY_SQL = """
SELECT year, month, day, hour, avg(baro_altitude) AS avg_altitude_m, avg(velocity) AS avg_velocity_mps
FROM state_vectors
WHERE on_ground = false AND baro_altitude IS NOT NULL AND velocity IS NOT NULL
GROUP BY ALL
"""


def flight_metrics_hourly(states: DataFrame) -> DataFrame:
    """Mean barometric altitude and speed per hour over airborne rows."""
    return (
        filter_airborne(states)
        .groupBy(*YMDH)
        .agg(F.avg("baro_altitude").alias("avg_altitude_m"), F.avg("velocity").alias("avg_velocity_mps"))
    )


TRAFFIC_SHARE_BY_ORIGIN_SQL = """
WITH c AS (
  SELECT origin_country, count(DISTINCT icao24) AS n_aircraft
  FROM state_vectors WHERE origin_country <> '' GROUP BY origin_country)
SELECT origin_country, n_aircraft, n_aircraft / sum(n_aircraft) OVER () AS share FROM c
"""


def traffic_share_by_origin(states: DataFrame) -> DataFrame:
    """Distinct aircraft per country over the whole period and its share.

    The per-country counts are one small row per country, so the total is a
    cross join with a single aggregated row rather than a global window.
    """
    counts = (
        filter_known_origin(states)
        .groupBy("origin_country")
        .agg(F.count_distinct("icao24").alias("n_aircraft"))
    )
    total = counts.agg(F.sum("n_aircraft").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "origin_country", "n_aircraft", (F.col("n_aircraft") / F.col("_total")).alias("share")
    )


TRAFFIC_DENSITY_GRID_SQL = """
SELECT year, month, day, hour,
       CAST(floor(latitude * 10) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 10) AS INTEGER) AS cell_lon,
       count(*) AS n_rows, count(DISTINCT icao24) AS n_aircraft
FROM state_vectors
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
"""


def traffic_density_grid(states: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Observations and distinct aircraft per hour and grid cell."""
    return (
        states.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumns(
            {
                "cell_lat": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
                "cell_lon": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
            }
        )
        .groupBy(*YMDH, "cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("icao24").alias("n_aircraft"))
    )


BUSIEST_HOURS_TOP_K_SQL = """
WITH h AS (
  SELECT date_trunc('hour', fetch_time) AS hour_start, count(DISTINCT icao24) AS n_aircraft
  FROM state_vectors WHERE fetch_time IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_aircraft DESC, hour_start) AS INTEGER) AS rank, hour_start, n_aircraft
FROM h QUALIFY rank <= 10
"""


def busiest_hours_top_k(states: DataFrame, k: int = 10) -> DataFrame:
    """The k hours with the most distinct aircraft, ranked from 1.

    Hourly counts are tiny (one row per hour), so the final top-k is a
    single ordered limit over them; the limit is the feature here.
    """
    hourly = (
        states.where(F.col("fetch_time").isNotNull())
        .groupBy(hour_start(F.col("fetch_time")).alias("hour_start"))
        .agg(F.count_distinct("icao24").alias("n_aircraft"))
    )
    w = Window.orderBy(F.col("n_aircraft").desc(), F.col("hour_start").asc())
    top = hourly.orderBy(F.col("n_aircraft").desc(), F.col("hour_start").asc()).limit(k)
    return top.select(F.row_number().over(w).alias("rank"), "hour_start", "n_aircraft")


TOP_AIRCRAFT_DAILY_SQL = """
WITH c AS (
  SELECT CAST(fetch_time AS DATE) AS day, icao24, count(*) AS n_rows
  FROM state_vectors WHERE icao24 IS NOT NULL AND fetch_time IS NOT NULL GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_rows DESC, icao24) AS INTEGER) AS rank, icao24, n_rows
FROM c QUALIFY rank <= 5
"""


def top_aircraft_daily(states: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day, the k addresses with the most rows (ties: icao24 asc)."""
    counts = (
        states.where(F.col("icao24").isNotNull() & F.col("fetch_time").isNotNull())
        .groupBy(utc_date(F.col("fetch_time")).alias("day"), "icao24")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy("day").orderBy(F.col("n_rows").desc(), F.col("icao24").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "icao24", "n_rows")
    )


ALTITUDE_BAND_HISTOGRAM_SQL = """
SELECT year, month, day, hour, CAST(floor(baro_altitude / 1000) AS INTEGER) AS band,
       count(*) AS n_rows, count(DISTINCT icao24) AS n_aircraft
FROM state_vectors
WHERE on_ground = false AND baro_altitude IS NOT NULL
GROUP BY ALL
"""


def altitude_band_histogram(states: DataFrame, band_m: float = 1000.0) -> DataFrame:
    """Airborne rows per hour and altitude band of ``band_m`` metres."""
    return (
        states.where((F.col("on_ground") == F.lit(False)) & F.col("baro_altitude").isNotNull())
        .withColumn("band", F.floor(F.col("baro_altitude") / band_m).cast("int"))
        .groupBy(*YMDH, "band")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("icao24").alias("n_aircraft"))
    )


FLIGHT_PHASE_HOURLY_SQL = """
SELECT year, month, day, hour,
       CASE WHEN on_ground IS NULL THEN 'unknown' WHEN on_ground THEN 'ground'
            WHEN vertical_rate > 2.5 THEN 'climb' WHEN vertical_rate < -2.5 THEN 'descent'
            ELSE 'cruise' END AS phase,
       count(*) AS n_rows, count(DISTINCT icao24) AS n_aircraft
FROM state_vectors GROUP BY ALL
"""

# Vertical rate (m/s) beyond which an airborne row counts as climbing or descending.
PHASE_VERTICAL_RATE_MPS = 2.5


def flight_phase(on_ground, vertical_rate):
    return (
        F.when(on_ground.isNull(), F.lit("unknown"))
        .when(on_ground, F.lit("ground"))
        .when(vertical_rate > PHASE_VERTICAL_RATE_MPS, F.lit("climb"))
        .when(vertical_rate < -PHASE_VERTICAL_RATE_MPS, F.lit("descent"))
        .otherwise(F.lit("cruise"))
    )


def flight_phase_hourly(states: DataFrame) -> DataFrame:
    """Rows and distinct aircraft per hour and flight phase."""
    return (
        states.withColumn("phase", flight_phase(F.col("on_ground"), F.col("vertical_rate")))
        .groupBy(*YMDH, "phase")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("icao24").alias("n_aircraft"))
    )


CALLSIGN_PREFIX_HOURLY_SQL = """
SELECT year, month, day, hour, substr(trim(callsign, ' '), 1, 3) AS prefix, count(DISTINCT icao24) AS n_aircraft
FROM state_vectors
WHERE length(trim(callsign, ' ')) >= 4 AND regexp_matches(substr(trim(callsign, ' '), 1, 3), '^[A-Z]{3}$')
GROUP BY ALL
"""


def callsign_prefix(callsign):
    """Airline prefix: the first three letters A-Z of a trimmed call sign of
    at least four characters, else null."""
    t = F.trim(callsign)
    p = F.substring(t, 1, 3)
    return F.when((F.length(t) >= 4) & p.rlike("^[A-Z]{3}$"), p)


def callsign_prefix_hourly(states: DataFrame) -> DataFrame:
    return (
        states.withColumn("prefix", callsign_prefix(F.col("callsign")))
        .where(F.col("prefix").isNotNull())
        .groupBy(*YMDH, "prefix")
        .agg(F.count_distinct("icao24").alias("n_aircraft"))
    )


ORIGIN_ROLLUP_DAILY_SQL = """
WITH s AS (SELECT CAST(fetch_time AS DATE) AS day, origin_country, icao24 FROM state_vectors
           WHERE fetch_time IS NOT NULL AND origin_country <> '')
SELECT 'day_country' AS level, day, origin_country, count(DISTINCT icao24) AS n_aircraft FROM s GROUP BY day, origin_country
UNION ALL SELECT 'day', day, NULL, count(DISTINCT icao24) FROM s GROUP BY day
UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT icao24) FROM s
"""


def origin_rollup_daily(states: DataFrame) -> DataFrame:
    """Distinct aircraft per (day, country), per day and overall.

    One ROLLUP over (day, origin_country): Spark expands each row once per
    grouping set and aggregates all levels in the same shuffle.
    """
    base = states.where(F.col("fetch_time").isNotNull() & (F.col("origin_country") != "")).select(
        utc_date(F.col("fetch_time")).alias("day"), "origin_country", "icao24"
    )
    rolled = base.rollup("day", "origin_country").agg(
        F.count_distinct("icao24").alias("n_aircraft"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "day_country").when(F.col("_gid") == 1, "day").otherwise("all")
    return rolled.select(level.alias("level"), "day", "origin_country", "n_aircraft")


# log2 of the number of HLL buckets: relative standard error ~0.8%.
HLL_LG_K = 14


def approx_unique_aircraft_hourly(states: DataFrame) -> DataFrame:
    """Estimated distinct aircraft per hour from mergeable HLL sketches.

    The sketch of each hour is small and fixed-size, so the same sketches
    can be stored and unioned over any range of hours.  Small sets are held
    exactly by the sketch, and repeated rows never change it.
    """
    return (
        states.where(F.col("fetch_time").isNotNull())
        .groupBy(hour_start(F.col("fetch_time")).alias("hour_start"))
        .agg(F.hll_sketch_agg("icao24", HLL_LG_K).alias("_sketch"))
        .select("hour_start", F.hll_sketch_estimate("_sketch").cast("double").alias("n_aircraft_est"))
    )


def approx_unique_by_origin_daily(states: DataFrame) -> DataFrame:
    """Estimated distinct aircraft per UTC day and country of origin."""
    return (
        states.where(F.col("fetch_time").isNotNull() & (F.col("origin_country") != ""))
        .groupBy(utc_date(F.col("fetch_time")).alias("day"), "origin_country")
        .agg(F.hll_sketch_agg("icao24", HLL_LG_K).alias("_sketch"))
        .select("day", "origin_country", F.hll_sketch_estimate("_sketch").cast("double").alias("n_aircraft_est"))
    )


# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def altitude_quantiles_hourly(states: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of airborne altitude per hour."""
    return (
        states.where((F.col("on_ground") == F.lit(False)) & F.col("baro_altitude").isNotNull())
        .groupBy(*YMDH)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.percentile_approx("baro_altitude", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        )
        .select(*YMDH, "n_rows", F.col("_q")[0].alias("p50_m"), F.col("_q")[1].alias("p90_m"))
    )


def heavy_hitter_aircraft(states: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per UTC day, addresses holding at least ``min_share`` of the rows.

    Counting per (day, address) is a map-side-combined aggregate whose output
    is one row per airframe and day, so the exact share costs less than a
    sketch would; share_est is therefore exact.
    """
    base = states.where(F.col("icao24").isNotNull() & F.col("fetch_time").isNotNull()).select(
        utc_date(F.col("fetch_time")).alias("day"), "icao24"
    )
    per = base.groupBy("day", "icao24").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("day").agg(F.sum("n").alias("_total"))
    return (
        per.join(totals, "day")
        .select("day", "icao24", (F.col("n") / F.col("_total")).alias("share_est"))
        .where(F.col("share_est") >= min_share)
    )


HEAVY_HITTER_AIRCRAFT_SQL = """
WITH c AS (SELECT CAST(fetch_time AS DATE) AS day, icao24, count(*) AS n FROM state_vectors
           WHERE icao24 IS NOT NULL AND fetch_time IS NOT NULL GROUP BY ALL)
SELECT day, icao24, share_est FROM (SELECT day, icao24, n / sum(n) OVER (PARTITION BY day) AS share_est FROM c)
WHERE share_est >= 0.01
"""


def hourly_rollup(states: DataFrame) -> DataFrame:
    """Distinct aircraft and airborne means per hour in one pass."""
    airborne = (F.col("on_ground") == F.lit(False)) & F.col("baro_altitude").isNotNull() & F.col("velocity").isNotNull()
    return (
        states.groupBy(*YMDH)
        .agg(
            F.count_distinct("icao24").alias("n_aircraft"),
            F.avg(F.when(airborne, F.col("baro_altitude"))).alias("avg_altitude_m"),
            F.avg(F.when(airborne, F.col("velocity"))).alias("avg_velocity_mps"),
        )
        .withColumn("hour_start", partition_hour_start(*[F.col(c) for c in YMDH]))
        .select("hour_start", *YMDH, "n_aircraft", "avg_altitude_m", "avg_velocity_mps")
    )
