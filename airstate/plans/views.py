"""SQL access: the state table over its folders and the five analysis views.

The views are stored in the catalog as SQL text with a description, so on a
permanent catalog every later session can query them, and they always show
the table's present rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.geo import WKT_POINTS_SQL, ZONE_CELL_DEG
from airstate.operators.trajectory import TRAJECTORY_COLUMNS, full_order
from airstate.schema import STATE_SCHEMA

STATE_TABLE = "state_vectors_table"
ZONE_TABLE = "zones_table"

_UNIQUE = """
SELECT date_trunc('HOUR', fetch_time) AS hour_start, year, month, day, hour, count(DISTINCT icao24) AS n_aircraft
FROM {states} GROUP BY ALL
"""

_BY_ORIGIN = """
SELECT year, month, day, hour, origin_country, count(DISTINCT icao24) AS n_aircraft
FROM {states} WHERE origin_country <> '' GROUP BY ALL
"""

_METRICS = """
SELECT year, month, day, hour, avg(baro_altitude) AS avg_altitude_m, avg(velocity) AS avg_velocity_mps
FROM {states} WHERE NOT on_ground AND baro_altitude IS NOT NULL AND velocity IS NOT NULL GROUP BY ALL
"""

# Zones are spread over a degree grid, so that points meet them in an equi-join.
# An edge is an arc of a great circle; one that spans w degrees of longitude
# rises less than w * w / 100 degrees above its ends.
_IN_ZONE = f"""
WITH rings AS (
  SELECT zone_id, {WKT_POINTS_SQL} AS p FROM {{zones}}),
edges AS (
  SELECT zone_id, transform(sequence(1, size(p) - 1), i -> named_struct(
           'lon1', p[i - 1][0], 'lat1', p[i - 1][1], 'lon2', p[i][0], 'lat2', p[i][1])) AS edges
  FROM rings
  WHERE size(p) >= 4 AND forall(p, v -> size(v) = 2 AND v[0] IS NOT NULL AND v[1] IS NOT NULL) AND p[0] = element_at(p, -1)),
bounds AS (
  SELECT *, array_min(edges.lon1) AS west, array_max(edges.lon1) AS east,
         greatest(-90, array_min(transform(edges, e -> e.lat1 - pow(e.lon2 - e.lon1, 2) / 100)) - 0.001) AS south,
         least(90, array_max(transform(edges, e -> e.lat1 + pow(e.lon2 - e.lon1, 2) / 100)) + 0.001) AS north
  FROM edges),
rows_of_cells AS (
  SELECT zone_id, edges, west, east, explode(sequence(floor(south / {ZONE_CELL_DEG}), floor(north / {ZONE_CELL_DEG}))) AS y FROM bounds),
cells AS (
  SELECT zone_id, edges, y, explode(sequence(floor(west / {ZONE_CELL_DEG}), floor(east / {ZONE_CELL_DEG}))) AS x FROM rows_of_cells)
SELECT zone_id, year, month, day, hour, date_trunc('HOUR', fetch_time) AS hour_start, count(DISTINCT icao24) AS n_aircraft
FROM {{states}} JOIN cells ON y = floor(latitude / {ZONE_CELL_DEG}) AND x = floor(longitude / {ZONE_CELL_DEG})
WHERE size(filter(edges, e -> (e.lon1 > longitude) <> (e.lon2 > longitude)
        AND (tan(radians(e.lat1)) * sin(radians(e.lon2 - longitude)) + tan(radians(e.lat2)) * sin(radians(longitude - e.lon1)))
            / sin(radians(e.lon2 - e.lon1)) > tan(radians(latitude)))) % 2 = 1
GROUP BY ALL
"""

# Rows are numbered within each aircraft's hours; a summary of the hours carries
# the count and the last row over, so no task holds a whole history.
_ORDER = ", ".join(full_order())
_POINT = "struct(time_position, longitude, latitude, baro_altitude)"
_TRAJECTORIES = f"""
WITH fixes AS (
  SELECT *, coalesce(icao24, '-') AS k, icao24 IS NULL AS unnamed, floor(unix_seconds(time_position) / 3600) AS b
  FROM {{states}} WHERE time_position IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER w AS n, lag({_POINT}) OVER w AS p
  FROM fixes WINDOW w AS (PARTITION BY k, unnamed, b ORDER BY {_ORDER})),
hours AS (
  SELECT k, unnamed, b, count(*) AS n_rows, max_by({_POINT}, struct({_ORDER})) AS last_point FROM fixes GROUP BY k, unnamed, b),
before AS (
  SELECT k, unnamed, b, lag(last_point) OVER w AS q, sum(n_rows) OVER (w) - n_rows AS earlier
  FROM hours WINDOW w AS (PARTITION BY k, unnamed ORDER BY b)),
points AS (
  SELECT *, if(n = 1, q, p) AS previous FROM numbered JOIN before USING (k, unnamed, b))
SELECT {", ".join(TRAJECTORY_COLUMNS)}, CAST(earlier + n AS INT) AS sequence_num,
       previous.time_position AS prev_time_position, previous.longitude AS prev_longitude,
       previous.latitude AS prev_latitude, previous.baro_altitude AS prev_baro_altitude
FROM points
"""

# View name -> (description, SQL text over {states} and {zones}).
VIEWS = {
    "vw_unique_aircraft_per_hour": ("Distinct aircraft seen in each hour, on the ground or airborne.", _UNIQUE),
    "vw_aircraft_count_by_origin_hourly": (
        "Distinct aircraft per hour and country of origin, rows without a country left out.", _BY_ORIGIN),
    "vw_avg_flight_metrics_hourly": (
        "Mean barometric altitude (m) and ground speed (m/s) per hour over airborne rows.", _METRICS),
    "vw_aircraft_in_zone_hourly": (
        "Distinct aircraft per hour inside each geographic zone, at any altitude.", _IN_ZONE),
    "vw_flight_trajectories_sequenced": (
        "Positioned rows numbered along each aircraft's history with the previous point.", _TRAJECTORIES),
}


def register_state_table(spark: SparkSession, root: str, name: str = STATE_TABLE) -> DataFrame:
    """Register the Parquet folders as a partitioned catalog table.

    Partitions are recovered from the ``year=/month=/day=/hour=`` folder
    names, so the table shows every hour already written.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STATE_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (year, month, day, hour) LOCATION '{root}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_zone_table(spark: SparkSession, path: str, name: str = ZONE_TABLE) -> DataFrame:
    """Register the Parquet zones as a catalog table; the files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def register_views(spark: SparkSession, states: str = STATE_TABLE, zones: str = ZONE_TABLE) -> None:
    """Create or replace the five analysis views over two catalog tables.

    They keep the time zone of the session that creates them: set it to UTC.
    """
    for name, (description, text) in VIEWS.items():
        comment = description.replace("'", "\\'")
        spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{comment}' AS {text.format(states=states, zones=zones)}")


def publish_state_views(spark: SparkSession, root: str, zones_path: str) -> DataFrame:
    """Register the tables and views; one row per view with its row count."""
    register_state_table(spark, root)
    register_zone_table(spark, zones_path)
    register_views(spark)
    counts = [
        spark.sql(f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM {n}") for n in VIEWS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("view_name", F.col("n_rows").cast("long"))


def _view_counts_sql() -> str:
    from airstate.operators import traffic, trajectory, zones

    parts = {
        "vw_unique_aircraft_per_hour": traffic.UNIQUE_AIRCRAFT_HOURLY_SQL,
        "vw_aircraft_count_by_origin_hourly": traffic.AIRCRAFT_BY_ORIGIN_HOURLY_SQL,
        "vw_avg_flight_metrics_hourly": traffic.FLIGHT_METRICS_HOURLY_SQL,
        "vw_aircraft_in_zone_hourly": zones.AIRCRAFT_IN_ZONE_HOURLY_SQL,
        "vw_flight_trajectories_sequenced": trajectory.FLIGHT_TRAJECTORIES_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS n_rows FROM ({q})" for n, q in parts.items())


PUBLISH_STATE_VIEWS_SQL = _view_counts_sql()
