"""Closest approaches of moving aircraft, also between the polls that saw them.

Aircraft move along legs between neighbouring fixes.  Spark deals the legs out
by 20 minutes and by band of latitude; each such group is small and holds every
aircraft that one of its members can meet.  Within a group, legs are cut into
pieces of a minute at most, and a grid of space, altitude and minute finds the
pieces near each other.  The grid divides space, not degrees: it has no seams
at the poles or at 180 degrees of longitude.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.geo import haversine_m
from airstate.operators.encounters import SEPARATION_M, VERTICAL_SEPARATION_M
from airstate.schema import EARTH_RADIUS_M, PLACEHOLDER_ICAO24

#: Longest time between the two fixes of a leg, seconds.
LEG_S = 1800
#: Legs that would be faster join positions that are not of one aircraft, m/s.
MAX_SPEED_MPS = 350.0

#: Histories are put in order within windows of this length, each with the fixes of ``LEG_S`` before it.
_WINDOW_S = 7200
#: Time and latitude that one group of legs covers; the time divides a day.
_SLICE_S = 1200
_BAND_DEG = 4.0
_STEP_S = 60
#: A piece stays this near its middle, in metres along the ground and in altitude.
_REACH_M = 7000.0
_CLIMB_M = 200.0
#: Altitudes beyond these count as the nearest of them when neighbours are looked up.
_LOWEST_M, _HIGHEST_M = -2000.0, 40000.0
#: Pairs compared at once.
_BLOCK = 1_000_000
_M_PER_DEG = math.pi * EARTH_RADIUS_M / 180
_FIX = ["time_position", "latitude", "longitude", "baro_altitude"]
_LEG = ["start", "end", "lon", "lat", "alt", "lon_s", "lat_s", "alt_s"]
_NEWTON_STEPS = 3


def _shorter_way(degrees: Column) -> Column:
    return F.pmod(degrees + 180, F.lit(360.0)) - 180


def flight_legs_in_air(states: DataFrame) -> DataFrame:
    """Straight legs between neighbouring airborne fixes of each address: start
    and end (epoch seconds), the place at the start and the change per second.

    Repeated fixes stand next to each other in order, no time apart, and so make
    no leg of their own.
    """
    fixes = states.where(F.col("on_ground") == F.lit(False)).where(F.col("icao24") != PLACEHOLDER_ICAO24).select("icao24", *_FIX)
    own, last = (F.floor((F.unix_seconds("time_position") + later) / _WINDOW_S) for later in (0, LEG_S))
    x = fixes.dropna().withColumns({"own": own, "window": F.explode(F.sequence(own, last))})
    order = Window.partitionBy("icao24", "window").orderBy(*_FIX)
    x = x.withColumns({f"prev_{c}": F.lag(c).over(order) for c in _FIX}).where(F.col("own") == F.col("window"))
    start, end = (F.unix_micros(c) / 1_000_000 for c in ("prev_time_position", "time_position"))
    flown = haversine_m(F.col("prev_longitude"), F.col("prev_latitude"), F.col("longitude"), F.col("latitude"))
    took = F.col("end") - F.col("start")
    return (
        x.withColumns({"start": start, "end": end, "flown": flown})
        .where((took > 0) & (took <= LEG_S))
        .where(F.col("flown") <= MAX_SPEED_MPS * took)
        .select(
            "icao24", "start", "end",
            F.col("prev_longitude").alias("lon"), F.col("prev_latitude").alias("lat"), F.col("prev_baro_altitude").alias("alt"),
            (_shorter_way(F.col("longitude") - F.col("prev_longitude")) / took).alias("lon_s"),
            ((F.col("latitude") - F.col("prev_latitude")) / took).alias("lat_s"),
            ((F.col("baro_altitude") - F.col("prev_baro_altitude")) / took).alias("alt_s"),
        )
    )


def _dealt(legs: DataFrame, margin_m: float) -> DataFrame:
    """One row for each ``slice`` of time and ``band`` of latitude that a leg, or the
    middle between it and an aircraft ``margin_m`` away, can be in."""
    cut = legs.withColumn("slice", F.explode(F.sequence(*[F.floor(F.col(c) / _SLICE_S) for c in ("start", "end")])))
    begin, until = F.greatest("start", F.col("slice") * _SLICE_S), F.least("end", (F.col("slice") + 1) * _SLICE_S)
    ends = [F.col("lat") + F.col("lat_s") * (t - F.col("start")) for t in (begin, until)]
    margin = margin_m / _M_PER_DEG / 2 + 1e-6
    low, high = F.floor((F.least(*ends) - margin) / _BAND_DEG), F.floor((F.greatest(*ends) + margin) / _BAND_DEG)
    return cut.withColumn("band", F.explode(F.sequence(low, high)))


def _pieces(legs: dict[str, np.ndarray], first: int, side: float) -> dict[str, np.ndarray]:
    """Legs cut by the minute, with one row for each spot that covers a part of a piece:
    the leg, the piece's times, its place (``xyz``) and the grid ``key``, in order of the key."""
    last = first + _SLICE_S
    # A microsecond short of the next slice, which may be in the next day.
    start, end = np.maximum(legs["start"], first), np.minimum(legs["end"], last - 1e-6)
    from_minute, to_minute = (((t - first) // _STEP_S).astype(np.int64) for t in (start, end))
    leg, k = _repeated(np.maximum(to_minute - from_minute + 1, 0))
    minute = from_minute[leg] + k
    begin = np.maximum(start[leg], first + minute * _STEP_S)
    until = np.minimum(end[leg], first + (minute + 1) * _STEP_S)

    def at(what: str, i: np.ndarray, t: np.ndarray) -> np.ndarray:
        return legs[what][i] + legs[f"{what}_s"][i] * (t - legs["start"][i])

    half = (until - begin) / 2
    lat_s, lon_s = np.abs(legs["lat_s"][leg]), np.abs(legs["lon_s"][leg])
    widest = np.cos(np.radians(np.maximum(0, np.abs(at("lat", leg, begin + half)) - lat_s * half)))
    parts = np.floor(_M_PER_DEG * half * np.hypot(lat_s, lon_s * widest) / _REACH_M).astype(np.int64) + 1
    ends = [np.clip(at("alt", leg, t), _LOWEST_M, _HIGHEST_M) for t in (begin, until)]
    low, height = np.minimum(*ends), np.abs(ends[0] - ends[1])
    layers = np.floor(height / (2 * _CLIMB_M)).astype(np.int64) + 1

    piece, k = _repeated(parts * layers)
    leg, begin, until = leg[piece], begin[piece], until[piece]
    t = begin + (k % parts[piece] + 0.5) / parts[piece] * (until - begin)
    alt = low[piece] + (k // parts[piece] + 0.5) / layers[piece] * height[piece]
    lat, lon = np.radians(at("lat", leg, t)), np.radians(at("lon", leg, t))
    xyz = EARTH_RADIUS_M * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    x, y, z = np.floor(xyz / side).astype(np.int64) + 512
    key = (((minute[piece] << 10 | x) << 10 | y) << 10 | z) << 16 | (alt - _LOWEST_M).astype(np.int64)
    order = np.argsort(key)
    return {"leg": leg[order], "begin": begin[order], "until": until[order], "xyz": xyz[:, order], "key": key[order]}


def _repeated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and the number of each repeat."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)


def _neighbours(pieces: dict[str, np.ndarray], side: float, vertical_m: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of pieces in the same minute that can come near, some of them more than once."""
    key, xyz = pieces["key"], pieces["xyz"]
    cell, alt = key >> 16, key & 0xFFFF
    cells, own = np.unique(cell, return_inverse=True)
    window = min(math.ceil(vertical_m + 2 * _CLIMB_M) + 1, 0xFFFF)
    lowest, highest = np.maximum(alt - window, 0), np.minimum(alt + window, 0xFFFF)
    # Of two cells next to each other, the first looks into the second.
    for step in (s for s in product((-1, 0, 1), repeat=3) if s >= (0, 0, 0)):
        away = (step[0] << 20) + (step[1] << 10) + step[2]
        looking = np.flatnonzero(np.isin(cells + away, cells, assume_unique=True)[own])
        if not len(looking):
            continue
        other = (cell[looking] + away) << 16
        to = np.searchsorted(key, other | highest[looking], "right")
        since = np.searchsorted(key, other | lowest[looking]) if away else looking + 1
        counts = np.maximum(to - since, 0)
        total = np.cumsum(counts)
        for rows in np.split(np.arange(len(looking)), np.searchsorted(total, np.arange(_BLOCK, total[-1], _BLOCK))):
            i, k = _repeated(counts[rows])
            i, j = looking[rows[i]], since[rows[i]] + k
            near = sum((axis[i] - axis[j]) ** 2 for axis in xyz) <= side * side
            yield i[near], j[near]


def _least_distances(legs: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, begin: np.ndarray, until: np.ndarray, vertical_m: float):
    """Least horizontal distance of legs ``a`` and ``b`` while their altitudes are near, when it
    is and the difference in altitude then; pairs that are never near in altitude are left out."""

    def at(what: str, i: np.ndarray, t: np.ndarray) -> np.ndarray:
        return legs[what][i] + legs[f"{what}_s"][i] * (t - legs["start"][i])

    above, climb = at("alt", b, begin) - at("alt", a, begin), legs["alt_s"][b] - legs["alt_s"][a]
    level = climb == 0
    with np.errstate(divide="ignore", invalid="ignore"):
        enter, leave = (begin + (side * np.sign(climb) * vertical_m - above) / climb for side in (-1, 1))
    meet = (begin <= until) & np.where(level, np.abs(above) < vertical_m, (begin < leave) & (until > enter))
    begin, until = np.where(level, begin, np.maximum(begin, enter))[meet], np.where(level, until, np.minimum(until, leave))[meet]
    a, b = a[meet], b[meet]

    def apart(t: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lat_a, lat_b = at("lat", a, t), at("lat", b, t)
        return lat_a, lat_b, (at("lon", b, t) - at("lon", a, t) + 180) % 360 - 180

    # Newton's steps to the least distance.  Near a moment, the way from one aircraft
    # to the other changes evenly, but for the narrowing of meridians.
    t = (begin + until) / 2
    lat_s, y_s, east_s = (legs["lat_s"][a] + legs["lat_s"][b]) / 2, legs["lat_s"][b] - legs["lat_s"][a], legs["lon_s"][b] - legs["lon_s"][a]
    for _ in range(_NEWTON_STEPS):
        lat_a, lat_b, east = apart(t)
        middle = np.radians((lat_a + lat_b) / 2)
        x, y = east * np.cos(middle), lat_b - lat_a
        x_s = east_s * np.cos(middle) - east * np.sin(middle) * np.radians(lat_s)
        speed = x_s * x_s + y_s * y_s
        t = np.clip(t - np.divide(x * x_s + y * y_s, speed, out=np.zeros_like(t), where=speed > 0), begin, until)
    lat_a, lat_b, east = (np.radians(v) for v in apart(t))
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin(east / 2) ** 2
    distance = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1)))
    return a, b, distance, t, np.abs(at("alt", b, t) - at("alt", a, t))


def _group_search(horizontal_m: float, vertical_m: float):
    """The search within one slice and band: the least distance of each pair that comes near."""
    side = horizontal_m + 2 * _REACH_M

    def search(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        legs = {c: table[c].to_numpy() for c in _LEG}
        address = pc.rank(table["icao24"], tiebreaker="dense").to_numpy().astype(np.int64)
        pieces = _pieces(legs, key[0].as_py() * _SLICE_S, side)
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),) * 3]
        for i, j in _neighbours(pieces, side, vertical_m):
            a, b = pieces["leg"][i], pieces["leg"][j]
            other = address[a] != address[b]
            i, j, a, b = i[other], j[other], a[other], b[other]
            begin, until = np.maximum(pieces["begin"][i], pieces["begin"][j]), np.minimum(pieces["until"][i], pieces["until"][j])
            near = _least_distances(legs, a, b, begin, until, vertical_m)
            found.append(tuple(v[near[2] < horizontal_m] for v in near))
        a, b, distance, t, vertical = (np.concatenate(v) for v in zip(*found))
        a, b = np.where(address[a] < address[b], a, b), np.where(address[a] < address[b], b, a)
        order = np.lexsort((vertical, t, distance, address[b], address[a]))
        pair = np.stack([address[a], address[b]])[:, order]
        least = order[np.append(True, (pair[:, 1:] != pair[:, :-1]).any(axis=0))[: len(order)]]
        names = table["icao24"].combine_chunks()
        return pa.table({
            "slice": pa.array(np.full(len(least), key[0].as_py()), pa.int64()),
            "icao24_a": names.take(pa.array(a[least])), "icao24_b": names.take(pa.array(b[least])),
            "distance_m": distance[least], "closest_us": np.floor(t[least] * 1_000_000).astype(np.int64), "vertical_m": vertical[least],
        })

    return search


def closest_approaches(states: DataFrame, horizontal_m: float = SEPARATION_M, vertical_m: float = VERTICAL_SEPARATION_M) -> DataFrame:
    """How near each pair of aircraft came per UTC day, if nearer than both separations
    at one moment: the least horizontal distance, when it was, and the difference in
    altitude then.

    Longitude, latitude and altitude change evenly along a leg.  Rows on the
    ground, without an address, place or altitude, and of the placeholder address
    are not read; repeated rows change nothing.
    """
    # An aircraft at no finite altitude is near none.
    legs = flight_legs_in_air(states).where(F.abs("alt") + F.abs("alt_s") < float("inf"))
    near = _dealt(legs, horizontal_m).groupBy("slice", "band").applyInArrow(
        _group_search(horizontal_m, vertical_m),
        "slice long, icao24_a string, icao24_b string, distance_m double, closest_us long, vertical_m double",
    )
    day = F.date_from_unix_date(F.floor(F.col("slice") * _SLICE_S / 86400).cast("int")).alias("day")
    least = near.groupBy(day, "icao24_a", "icao24_b").agg(F.min(F.struct("distance_m", "closest_us", "vertical_m")).alias("least"))
    return least.select(
        "day", "icao24_a", "icao24_b", F.timestamp_micros("least.closest_us").alias("closest_at"), "least.distance_m", "least.vertical_m"
    )
