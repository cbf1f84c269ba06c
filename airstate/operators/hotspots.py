"""Traffic hotspots: dense areas of airborne positions (holding stacks,
approach funnels) found by grid-density clustering.

Airborne rows are counted per grid cell; cells far denser than typical
(above a quantile of the cell counts) are kept, and adjacent dense cells
(8-neighbourhood) are joined into clusters with the distributed
connected-components routine.  All steps are aggregations and joins on
cell keys, so the work grows with the number of cells, not with pairs of
points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.operators.graph import connected_components

# Grid cell size (degrees).  A cell is dense if its count reaches this quantile of
# all cells' counts and this multiple of their mean, whatever the size of the table.
HOTSPOT_CELL_DEG = 0.05
HOTSPOT_QUANTILE = 0.95
HOTSPOT_TIMES_MEAN = 1.5


def hotspot_clusters(
    states: DataFrame,
    cell_deg: float = HOTSPOT_CELL_DEG,
    quantile: float = HOTSPOT_QUANTILE,
    times_mean: float = HOTSPOT_TIMES_MEAN,
) -> DataFrame:
    """One row per hotspot: id, cells, rows, distinct aircraft, centre,
    bounds and mean altitude of its airborne positions."""
    air = states.where(
        (F.col("on_ground") == F.lit(False))
        & F.col("longitude").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("baro_altitude").isNotNull()
    ).select(
        "icao24", "longitude", "latitude", "baro_altitude",
        F.floor(F.col("latitude") / cell_deg).cast("long").alias("cy"),
        F.floor(F.col("longitude") / cell_deg).cast("long").alias("cx"),
    )
    cells = air.groupBy("cy", "cx").agg(F.count(F.lit(1)).alias("n"))
    usual = cells.agg(F.percentile_approx("n", quantile, 10000), F.avg("n")).first()
    threshold = max(usual[0] or 0, times_mean * (usual[1] or 0))
    dense = cells.where(F.col("n") >= threshold).select(
        F.concat_ws(":", "cy", "cx").alias("cell"), "cy", "cx"
    ).cache()
    # Edges between dense cells that touch (including diagonally); each cell
    # also links to itself so isolated dense cells form their own hotspot.
    nb = dense.select(
        "cell",
        F.explode(
            F.flatten(F.transform(F.sequence(F.lit(-1), F.lit(1)), lambda dy: F.transform(
                F.sequence(F.lit(-1), F.lit(1)), lambda dx: F.concat_ws(":", F.col("cy") + dy, F.col("cx") + dx))))
        ).alias("other"),
    )
    edges = nb.join(dense.select(F.col("cell").alias("other")), "other").select(
        F.lit(1).alias("g"), F.col("cell").alias("src"), F.col("other").alias("dst")
    )
    labels = connected_components(edges, ["g"])
    singles = dense.join(labels.select(F.col("node").alias("cell")), "cell", "left_anti").select(
        F.lit(1).alias("g"), F.col("cell").alias("node"), F.col("cell").alias("label")
    )
    labels = labels.unionByName(singles).select(F.col("node").alias("cell"), F.col("label").alias("hotspot_id"))
    pts = air.withColumn("cell", F.concat_ws(":", "cy", "cx")).join(labels, "cell")
    return pts.groupBy("hotspot_id").agg(
        F.count_distinct("cell").alias("n_cells"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("icao24").alias("n_aircraft"),
        F.avg("longitude").alias("center_lon"),
        F.avg("latitude").alias("center_lat"),
        F.min("longitude").alias("lon_min"),
        F.min("latitude").alias("lat_min"),
        F.max("longitude").alias("lon_max"),
        F.max("latitude").alias("lat_max"),
        F.avg("baro_altitude").alias("mean_altitude_m"),
    )
