"""Geography as native column expressions.

Zones are WKT polygons whose edges are great-circle arcs.  A point is inside
when a ray cast north along its meridian crosses the ring an odd number of
times; the latitude of an arc at a given longitude is

    phi(lam) = atan((tan(phi1) sin(lam2 - lam) + tan(phi2) sin(lam - lam1)) / sin(lam2 - lam1))

An edge spans the point's meridian when exactly one end lies east of it.
Polygons holding a pole or crossing the antimeridian are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstate.schema import EARTH_RADIUS_M

# Grid used to pair points with candidate zones in an equi-join (degrees).
ZONE_CELL_DEG = 0.5

# Samples per edge when bounding the latitude reached by a great-circle arc.
_ARC_SAMPLES = 32
# Extra latitude margin on sampled arc bounds (degrees).
_ARC_MARGIN_DEG = 0.001


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def geo_point(lon: Column, lat: Column) -> Column:
    """Point struct (lon, lat); null for a missing coordinate or |lat| > 90."""
    ok = lon.isNotNull() & lat.isNotNull() & (F.abs(lat) <= 90)
    return F.when(ok, F.struct(lon.alias("lon"), lat.alias("lat")))


# WKT POLYGON parsing, as SQL over a `wkt` column.  The keyword is matched
# case-insensitively with free spacing.
_BODY = r"regexp_extract(wkt, '^\\s*(?i:polygon)\\s*\\(\\s*\\((.*)\\)\\s*\\)\\s*$', 1)"
_MATCHED = r"wkt rlike '^\\s*(?i:polygon)\\s*\\(\\s*\\((.*)\\)\\s*\\)\\s*$'"
_RINGS = rf"split({_BODY}, '\\)\\s*,\\s*\\(')"

# Vertices of a polygon without holes, the closing repeat included: arrays of numbers.
WKT_POINTS_SQL = (
    rf"CASE WHEN {_MATCHED} AND size({_RINGS}) = 1 THEN "
    rf"transform(split(trim({_RINGS}[0]), '\\s*,\\s*'), p -> transform(split(trim(p), '\\s+'), x -> try_cast(x AS DOUBLE))) END"
)


def parse_wkt_columns() -> dict[str, Column]:
    """Columns ``problem`` and ``ring`` parsed from a ``wkt`` column.

    problem is null for a usable polygon, else missing, unparsable, has_hole
    or not_closed; ring holds the vertices (lon, lat) without the closing
    repeat, null when unusable.
    """
    pts = F.expr(
        rf"""transform(split(trim(element_at({_RINGS}, 1)), '\\s*,\\s*'),
               p -> transform(split(trim(p), '\\s+'), x -> try_cast(x as double)))"""
    )
    n_rings = F.expr(f"size({_RINGS})")
    parsed_ok = F.expr(
        f"{_MATCHED} AND size(pts) >= 4 AND forall(pts, p -> size(p) = 2 AND p[0] IS NOT NULL AND p[1] IS NOT NULL)"
    )
    closed = F.expr("pts[0][0] = element_at(pts, -1)[0] AND pts[0][1] = element_at(pts, -1)[1]")
    problem = (
        F.when(F.col("wkt").isNull(), F.lit("missing"))
        .when(~F.expr(_MATCHED), F.lit("unparsable"))
        .when(n_rings > 1, F.lit("has_hole"))
        .when(~parsed_ok, F.lit("unparsable"))
        .when(~closed, F.lit("not_closed"))
    )
    ring = F.when(
        problem.isNull(),
        F.expr("transform(slice(pts, 1, size(pts) - 1), p -> named_struct('lon', p[0], 'lat', p[1]))"),
    )
    return {"pts": pts, "problem": problem, "ring": ring}


def ring_edges(ring: Column) -> Column:
    """Edges of a closed ring with the constants the inside test needs.

    With d = sin(lam2 - lam1), a = tan(phi1) / d and b = tan(phi2) / d, the
    tangent of the arc's latitude at longitude lam is
    a sin(lam2 - lam) + b sin(lam - lam1) = p sin(lam) + q cos(lam)
    where p = b cos(lam1) - a cos(lam2) and q = a sin(lam2) - b sin(lam1),
    so the per-point work is two products once sin/cos of lam are known.
    """

    def edge(i):
        p1 = ring[i]
        p2 = ring[F.pmod(i + 1, F.size(ring))]
        d = F.sin(F.radians(p2["lon"] - p1["lon"]))
        a = F.try_divide(F.tan(F.radians(p1["lat"])), d)
        b = F.try_divide(F.tan(F.radians(p2["lat"])), d)
        return F.struct(
            p1["lon"].alias("lon1"),
            p1["lat"].alias("lat1"),
            p2["lon"].alias("lon2"),
            p2["lat"].alias("lat2"),
            F.tan(F.radians(p1["lat"])).alias("t1"),
            F.tan(F.radians(p2["lat"])).alias("t2"),
            (b * F.cos(F.radians(p1["lon"])) - a * F.cos(F.radians(p2["lon"]))).alias("p"),
            (a * F.sin(F.radians(p2["lon"])) - b * F.sin(F.radians(p1["lon"]))).alias("q"),
        )

    return F.transform(F.sequence(F.lit(0), F.size(ring) - 1), edge)


def arc_latitude(e: Column, lam: Column) -> Column:
    """Latitude at which an edge passes the longitude ``lam``."""
    num = e["t1"] * F.sin(F.radians(e["lon2"] - lam)) + e["t2"] * F.sin(F.radians(lam - e["lon1"]))
    return F.degrees(F.atan(F.try_divide(num, F.sin(F.radians(e["lon2"] - e["lon1"])))))


def arc_latitude_bounds(edges: Column) -> tuple[Column, Column]:
    """(min, max) latitude reached along the ring's great-circle edges."""
    samples = F.flatten(
        F.transform(
            edges,
            lambda e: F.transform(
                F.sequence(F.lit(0), F.lit(_ARC_SAMPLES)),
                lambda k: F.when(
                    e["lon1"] == e["lon2"], F.when(k == 0, e["lat1"]).otherwise(e["lat2"])
                ).otherwise(arc_latitude(e, e["lon1"] + (e["lon2"] - e["lon1"]) * k / _ARC_SAMPLES)),
            ),
        )
    )
    return (F.array_min(samples) - _ARC_MARGIN_DEG, F.array_max(samples) + _ARC_MARGIN_DEG)


def point_terms(lon: Column, lat: Column) -> dict[str, Column]:
    """Per-point terms of the inside test, computed once per row."""
    return {
        "_pt_sin": F.sin(F.radians(lon)),
        "_pt_cos": F.cos(F.radians(lon)),
        "_pt_tan": F.tan(F.radians(lat)),
    }


def point_in_edges(lon: Column, lat: Column, edges: Column, terms: dict[str, Column] | None = None) -> Column:
    """True when (lon, lat) lies inside the ring given by ``edges``.

    ``terms`` are the columns of ``point_terms`` when already added to the
    rows; otherwise they are computed inline.
    """
    t = terms or point_terms(lon, lat)
    sl, cl, tp = t["_pt_sin"], t["_pt_cos"], t["_pt_tan"]
    crossings = F.filter(
        edges,
        lambda e: ((e["lon1"] > lon) != (e["lon2"] > lon)) & (e["p"] * sl + e["q"] * cl > tp),
    )
    return F.pmod(F.size(crossings), F.lit(2)) == 1


# Edge fields the unrolled inside test reads, one column per edge and field.
EDGE_FIELDS = ["lon1", "lon2", "p", "q"]


def edge_columns(edges: Column, n: int, prefix: str = "_e") -> dict[str, Column]:
    """Spread the first ``n`` edges into flat columns (null past the ring)."""
    return {f"{prefix}{i}_{f}": F.get(edges, i)[f] for i in range(n) for f in EDGE_FIELDS}


def point_in_edge_columns(lon: Column, terms: dict[str, Column], n: int, prefix: str = "_e") -> Column:
    """The inside test over edges spread by ``edge_columns``.

    Unlike the array form, this is plain arithmetic over columns, so it is
    compiled with the rest of the stage by whole-stage code generation.
    A missing edge (null) never counts as a crossing.
    """
    sl, cl, tp = terms["_pt_sin"], terms["_pt_cos"], terms["_pt_tan"]
    total = F.lit(0)
    for i in range(n):
        e = {f: F.col(f"{prefix}{i}_{f}") for f in EDGE_FIELDS}
        cross = ((e["lon1"] > lon) != (e["lon2"] > lon)) & (e["p"] * sl + e["q"] * cl > tp)
        total = total + F.when(cross, 1).otherwise(0)
    return F.pmod(total, F.lit(2)) == 1
