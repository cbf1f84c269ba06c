"""Learned fill-ins and predictions with Spark MLlib.

Training and scoring run as distributed MLlib jobs on the JVM; features are
built with native column expressions (nulls become a value plus an
is-missing flag) and probabilities are read with ``vector_to_array``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.geo import haversine_m
from airstate.operators.registry import normalise_address, registry_current
from airstate.plans.sizing import broadcast_if_small
from airstate.schema import PLACEHOLDER_ICAO24

log = logging.getLogger(__name__)

#: Flights within an area of this size share the airports that they may be bound for, degrees.
DESTINATION_AREA_DEG = 2.0

#: Pairs of such an area and an airport that are sent to every executor, some 60 bytes each.
MAX_BROADCAST_PAIRS = 1_000_000


def _with_flags(df: DataFrame, cols: list[str], fill: float = 0.0) -> tuple[DataFrame, list[str]]:
    """Each feature as (value or ``fill``, 1.0 when missing)."""
    out, names = df, []
    for c in cols:
        out = out.withColumns(
            {f"_f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(fill)), f"_m_{c}": F.col(c).isNull().cast("double")}
        )
        names += [f"_f_{c}", f"_m_{c}"]
    return out, names


@dataclass
class Fitted:
    predictions: DataFrame
    holdout_accuracy: float


#: Rows that one task passes over at each level of a tree; in memory some 190 bytes each.
TRAINING_ROWS_PER_TASK = 1_000_000


def _dealt_for_training(rows: DataFrame) -> DataFrame:
    """``rows`` in even parts of bounded size.  As read, a part has as many rows as a
    split of the files, which narrow or well compressed columns make many."""
    parts = -(-rows.count() // TRAINING_ROWS_PER_TASK)
    return rows if parts <= 1 else rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism))


GROUND_FEATURES = ["baro_altitude", "geo_altitude", "velocity", "vertical_rate"]


def on_ground_inference(states: DataFrame, max_depth: int = 8) -> Fitted:
    """Predict the ground flag where it is missing.

    A decision tree is trained on rows whose flag is present, holding out
    rows whose snapshot second is 0; accuracy on the held-out rows is
    returned with the predictions (one row per row with a null flag).
    """
    x, feats = _with_flags(states.select("icao24", "fetch_time", "on_ground", *GROUND_FEATURES), GROUND_FEATURES)
    x = VectorAssembler(inputCols=feats, outputCol="features").transform(x)
    held = F.second(F.col("fetch_time")) == 0
    labelled = x.where(F.col("on_ground").isNotNull()).withColumn("label", F.col("on_ground").cast("double"))
    train = labelled.where(~held | F.col("fetch_time").isNull())
    test = labelled.where(held)
    model = DecisionTreeClassifier(maxDepth=max_depth, seed=7).fit(_dealt_for_training(train.select("features", "label")))
    scored = model.transform(test)
    acc_row = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    acc = float(acc_row["a"]) if acc_row["a"] is not None else float("nan")
    log.info("on_ground model: held-out accuracy %.4f", acc)
    unknown = model.transform(x.where(F.col("on_ground").isNull()))
    p = vector_to_array(F.col("probability"))[1]
    preds = unknown.select("icao24", "fetch_time", (p >= 0.5).alias("on_ground_pred"), p.alias("p_ground"))
    return Fitted(preds, acc)


CATEGORIES = ["airliner", "regional", "light", "rotorcraft"]


def flight_profile(states: DataFrame) -> DataFrame:
    """Per normalised address: how it flies (airborne altitude and speed
    quantiles, climb rates, share of ground rows).  The placeholder address
    is left out: it stands for many different airframes."""
    s = states.where(F.col("icao24").isNotNull() & (F.col("icao24") != PLACEHOLDER_ICAO24)).withColumn(
        "addr", normalise_address(F.col("icao24"))
    )
    air = F.col("on_ground") == F.lit(False)
    alt = F.when(air, F.col("baro_altitude"))
    vel = F.when(air, F.col("velocity"))
    return s.groupBy("addr").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("on_ground").cast("double")).alias("ground_share"),
        F.percentile_approx(alt, [0.5, 0.9], 1000).alias("_alt"),
        F.percentile_approx(vel, [0.5, 0.9], 1000).alias("_vel"),
        F.percentile_approx(F.abs(F.col("vertical_rate")), 0.9, 1000).alias("vrate_p90"),
        F.max(alt).alias("alt_max"),
    ).select(
        "addr", "n_rows", "ground_share",
        F.col("_alt")[0].alias("alt_p50"), F.col("_alt")[1].alias("alt_p90"),
        F.col("_vel")[0].alias("vel_p50"), F.col("_vel")[1].alias("vel_p90"),
        "vrate_p90", "alt_max",
    )


PROFILE_FEATURES = ["ground_share", "alt_p50", "alt_p90", "vel_p50", "vel_p90", "vrate_p90", "alt_max"]


def aircraft_category_inference(states: DataFrame, registry: DataFrame, types: DataFrame) -> Fitted:
    """Category of airframes absent from the registry, learned from how the
    registered ones fly (random forest over flight profiles).  ``types`` gives
    the category of each type_code."""
    prof = flight_profile(states)
    cur = registry_current(registry).select(F.col("icao24").alias("addr"), "type_code")
    category = types.where(F.col("category").isin(CATEGORIES)).select("type_code", "category")
    labelled = prof.join(cur.join(category, "type_code"), "addr")
    cat_index = F.create_map(*[F.lit(x) for i, c in enumerate(CATEGORIES) for x in (c, float(i))])
    x, feats = _with_flags(labelled.withColumn("label", cat_index[F.col("category")]), PROFILE_FEATURES, -1.0)
    va = VectorAssembler(inputCols=feats, outputCol="features")
    x = va.transform(x)
    held = F.pmod(F.xxhash64("addr"), F.lit(5)) == 0
    model = RandomForestClassifier(numTrees=30, maxDepth=6, seed=11).fit(x.where(~held))
    acc_row = model.transform(x.where(held)).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")
    ).first()
    acc = float(acc_row["a"]) if acc_row["a"] is not None else float("nan")
    log.info("category model: held-out accuracy %.4f", acc)
    known = registry.select(normalise_address(F.col("icao24")).alias("addr")).distinct()
    unknown = prof.join(known, "addr", "left_anti")
    u, _ = _with_flags(unknown, PROFILE_FEATURES, -1.0)
    scored = model.transform(va.transform(u))
    names = F.array(*[F.lit(c) for c in CATEGORIES])
    probs = vector_to_array(F.col("probability"))
    preds = scored.select(
        F.col("addr").alias("icao24"),
        names[F.col("prediction").cast("int")].alias("category"),
        F.array_max(probs).alias("confidence"),
        "n_rows",
        *PROFILE_FEATURES,
    )
    return Fitted(preds, acc)


def _bearing(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Course from one point to another, degrees clockwise from north."""
    p1, p2, dl = F.radians(lat1), F.radians(lat2), F.radians(lon2 - lon1)
    return F.degrees(F.atan2(F.sin(dl) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)))


def likely_destination(fixes: DataFrame, known: DataFrame, airports: DataFrame) -> DataFrame:
    """Each fix with the airport its flight is likely bound for, judged by the track so far.

    ``known`` holds (icao24, segment_num, zone_id) of flights whose destination
    was seen.  The airports that such flights reached from the same area come into
    question; of these, the one that lies most nearly on the course flown since the
    flight's previous fix is taken (on its reported track at the first one).  Fixes
    in areas that no such flight has crossed are left out, and fixes of one flight
    at the same time count once.
    """
    lon, lat = F.col("longitude"), F.col("latitude")
    area = [F.floor(c / DESTINATION_AREA_DEG) for c in (lat, lon)]
    fixes = fixes.withColumns({"_ay": area[0], "_ax": area[1]})
    crossed = fixes.select("icao24", "segment_num", "_ay", "_ax").distinct()
    reached = crossed.join(known, ["icao24", "segment_num"]).select("_ay", "_ax", "zone_id").distinct()
    # Broadcast, so that a fix meets its airports where the flight's fixes lie in order: the best
    # one is then found in passing, and the many pairs are neither moved nor sorted.
    nearby = broadcast_if_small(reached.join(airports, "zone_id"), MAX_BROADCAST_PAIRS)

    flight = Window.partitionBy("icao24", "segment_num").orderBy("time_position", "latitude", "longitude")
    before_lon, before_lat = F.lag("longitude").over(flight), F.lag("latitude").over(flight)
    moved = (before_lon != lon) | (before_lat != lat)
    x = fixes.withColumn("_course", F.when(moved, _bearing(before_lon, before_lat, lon, lat)).otherwise(F.col("true_track")))

    x = x.join(nearby, ["_ay", "_ax"])
    bearing = _bearing(lon, lat, F.col("c_lon"), F.col("c_lat"))
    x = x.withColumns({
        "off_course": F.abs(F.pmod(F.col("_course") - bearing + 180, F.lit(360.0)) - 180),
        "dist_m": haversine_m(lon, lat, F.col("c_lon"), F.col("c_lat")),
        "closing_mps": F.col("velocity") * F.cos(F.radians(F.col("_course") - bearing)),
    })
    kept = ["off_course", "dist_m", "zone_id", "closing_mps", "baro_altitude", "velocity", "vertical_rate"]
    best = x.groupBy("icao24", "segment_num", "time_position").agg(F.min(F.struct(*kept)).alias("_best"))
    return best.select("icao24", "segment_num", "time_position", "_best.*")


def arrival_time_prediction(fixes: DataFrame, arrivals: DataFrame, airports: DataFrame) -> Fitted:
    """Predict when flights arrive, from what is known while they are in the air.

    ``fixes``: airborne fixes with (icao24, segment_num, time_position,
    longitude, latitude, baro_altitude, velocity, vertical_rate, true_track);
    ``arrivals``: destination and arrival time of the flights that have arrived;
    ``airports``: zone_id and centre.

    Neither the destination nor anything after a fix is used to predict from it:
    the destination is inferred by ``likely_destination``.  A random forest learns
    the remaining time from four fifths of the arrived flights.  Returned are the
    flights it did not learn from: those that have not arrived, with a null
    ``arrival_time``, and the other arrived ones, whose mean absolute error in
    seconds comes with the predictions.
    """
    held = F.pmod(F.xxhash64("icao24"), F.lit(5)) == 0
    x = likely_destination(fixes, arrivals.where(~held).select("icao24", "segment_num", "zone_id"), airports)
    x = x.join(arrivals.select("icao24", "segment_num", "arrival_time"), ["icao24", "segment_num"], "left")
    x = x.where("arrival_time IS NULL OR time_position < arrival_time")
    x = x.withColumn("naive_s", F.when(F.col("closing_mps") > 1, F.col("dist_m") / F.col("closing_mps")))
    x, names = _with_flags(x, ["dist_m", "off_course", "closing_mps", "baro_altitude", "velocity", "vertical_rate", "naive_s"], -1.0)
    label = (F.unix_seconds("arrival_time") - F.unix_seconds("time_position")).cast("double")
    # Written once: every level of the trees passes over the training rows.
    x = x.withColumn("label", label).checkpoint()
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    model = RandomForestRegressor(numTrees=24, maxDepth=8, seed=5).fit(assembler.transform(x.where(~held & F.col("label").isNotNull())))
    scored = model.transform(assembler.transform(x.where(held | F.col("label").isNull())))
    mae = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    mae = float("nan") if mae is None else float(mae)
    log.info("arrival model: held-out mean absolute error %.0f s", mae)
    remaining = F.greatest(F.col("prediction"), F.lit(0.0)).cast("long")
    preds = scored.select(
        "icao24", "segment_num", "zone_id", "time_position", (F.col("dist_m") / 1000).alias("distance_km"), "closing_mps",
        F.timestamp_seconds(F.unix_seconds("time_position") + remaining).alias("predicted_arrival"),
        "arrival_time",
    )
    return Fitted(preds, mae)
