"""Close encounters between airborne aircraft in the same snapshot.

Pairs are found with a grid join, never by pairing every aircraft of a
snapshot: each point gets a cell of about one separation radius, is matched
only against points in its own and neighbouring cells (and altitude
layers), and the exact great-circle distance decides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.geo import haversine_m
from airstate.operators.graph import connected_components
from airstate.schema import EARTH_RADIUS_M, PLACEHOLDER_ICAO24

# Minimum separation: 5 NM horizontally and 300 m vertically.
SEPARATION_M = 9260.0
VERTICAL_SEPARATION_M = 300.0

_M_PER_DEG = math.pi * EARTH_RADIUS_M / 180.0


def _airborne_points(states: DataFrame) -> DataFrame:
    return states.where(
        (F.col("on_ground") == F.lit(False))
        & F.col("icao24").isNotNull()
        & (F.col("icao24") != PLACEHOLDER_ICAO24)
        & F.col("fetch_time").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("baro_altitude").isNotNull()
    ).select("fetch_time", "icao24", "longitude", "latitude", "baro_altitude")


def separation_conflicts(
    states: DataFrame, horizontal_m: float = SEPARATION_M, vertical_m: float = VERTICAL_SEPARATION_M
) -> DataFrame:
    """Distinct pairs (a < b) closer than both separations in one snapshot.

    Each point keeps one home cell: latitude bands and altitude layers are
    twice the separations, and a band is cut into a whole number of
    longitude cells at least as wide as its height at its pole-side edge, so
    that the last cell borders on the first at 180 degrees and a band at a
    pole is one cell.  Each point is also replicated to every (band, cell,
    layer) that its search box (the separations around it) overlaps, usually
    one or two.  An equi-join of home cells with search replicas on
    (snapshot, band, cell, layer) meets every close pair exactly once per
    direction, and the exact haversine and altitude tests decide.
    """
    pts = _airborne_points(states)
    dlat = horizontal_m / _M_PER_DEG
    band_h = 2 * dlat
    layer_h = 2 * vertical_m

    def cells_in(band):
        edge = F.greatest(F.abs(band * band_h), F.abs((band + 1) * band_h))
        return F.greatest(F.lit(1), F.floor(360 / band_h * F.cos(F.radians(F.least(edge, F.lit(90.0))))))

    def cell(lon, band):
        return F.floor((lon + 180) * cells_in(band) / 360)

    lat, lon, alt = F.col("latitude"), F.col("longitude"), F.col("baro_altitude")
    home = pts.withColumns({"_band": F.floor(lat / band_h), "_layer": F.floor(alt / layer_h)}).withColumn(
        "_cell", F.pmod(cell(lon, F.col("_band")), cells_in(F.col("_band")))
    )
    # Longitude half-width of a circle around the point; one that holds a pole reaches all longitudes.
    width = F.degrees(F.asin(F.lit(math.sin(math.radians(dlat))) / F.cos(F.radians(lat))))
    reach = F.when(F.abs(lat) + dlat < 89.9999, width + 1e-6).otherwise(180.0)
    search = (
        pts.select(
            "fetch_time",
            F.col("icao24").alias("icao24_b"),
            lon.alias("lon_b"),
            lat.alias("lat_b"),
            alt.alias("alt_b"),
            reach.alias("_reach"),
            F.explode(F.sequence(F.floor((lat - dlat) / band_h), F.floor((lat + dlat) / band_h))).alias("_band"),
        )
        .withColumn(
            "_layer",
            F.explode(F.sequence(F.floor((F.col("alt_b") - vertical_m) / layer_h), F.floor((F.col("alt_b") + vertical_m) / layer_h))),
        )
        .withColumn("_cells", cells_in(F.col("_band")))
        .withColumn(
            "_cell",
            F.explode(
                F.array_distinct(
                    F.transform(
                        F.sequence(
                            cell(F.col("lon_b") - F.col("_reach"), F.col("_band")),
                            cell(F.col("lon_b") + F.col("_reach"), F.col("_band")),
                        ),
                        lambda c: F.pmod(c, F.col("_cells")),
                    )
                )
            ),
        )
        .drop("_reach", "_cells")
    )
    j = home.join(search, ["fetch_time", "_band", "_cell", "_layer"]).where(F.col("icao24") < F.col("icao24_b"))
    d = haversine_m(F.col("longitude"), F.col("latitude"), F.col("lon_b"), F.col("lat_b"))
    v = F.abs(F.col("baro_altitude") - F.col("alt_b"))
    return (
        j.select(
            "fetch_time",
            F.col("icao24").alias("icao24_a"),
            "icao24_b",
            d.alias("distance_m"),
            v.alias("vertical_m"),
        )
        .where((F.col("distance_m") < horizontal_m) & (F.col("vertical_m") < vertical_m))
        .distinct()
    )


def encounter_groups(conflicts: DataFrame) -> DataFrame:
    """Connected components of the conflict graph of each snapshot: one row
    per aircraft in a component, with the component's smallest address as
    group_id and its size.  Aircraft without a conflict are not listed."""
    edges = conflicts.select("fetch_time", F.col("icao24_a").alias("src"), F.col("icao24_b").alias("dst"))
    labels = connected_components(edges, ["fetch_time"])
    sizes = labels.groupBy("fetch_time", "label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, ["fetch_time", "label"]).select(
        "fetch_time", F.col("node").alias("icao24"), F.col("label").alias("group_id"), "group_size"
    )


SEPARATION_CONFLICTS_SQL = """
WITH p AS (SELECT fetch_time, icao24, longitude, latitude, baro_altitude FROM state_vectors
           WHERE on_ground = false AND icao24 IS NOT NULL AND icao24 <> '000000' AND fetch_time IS NOT NULL
             AND longitude IS NOT NULL AND latitude IS NOT NULL AND baro_altitude IS NOT NULL),
pairs AS (
  SELECT a.fetch_time, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
         2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m,
         abs(a.baro_altitude - b.baro_altitude) AS vertical_m
  FROM p a JOIN p b ON a.fetch_time = b.fetch_time AND a.icao24 < b.icao24)
SELECT DISTINCT * FROM pairs WHERE distance_m < 9260 AND vertical_m < 300
"""


ENCOUNTER_GROUPS_SQL = """
WITH RECURSIVE c AS (""" + SEPARATION_CONFLICTS_SQL + """),
e AS (SELECT fetch_time, icao24_a AS src, icao24_b AS dst FROM c
      UNION SELECT fetch_time, icao24_b, icao24_a FROM c),
lab(fetch_time, node, label) AS (
  SELECT fetch_time, src, src FROM e
  UNION
  SELECT e.fetch_time, e.dst, lab.label FROM lab JOIN e ON lab.fetch_time = e.fetch_time AND lab.node = e.src),
g AS (SELECT fetch_time, node, min(label) AS group_id FROM lab GROUP BY fetch_time, node)
SELECT fetch_time, node AS icao24, group_id, count(*) OVER (PARTITION BY fetch_time, group_id) AS group_size FROM g
"""
