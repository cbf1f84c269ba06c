"""Runnable jobs: one function per published query, taking
``(spark, tables_dir)`` where ``tables_dir`` holds the input tables as
Parquet (``state_vectors``, ``landing_files``, ``zones``, ``poll_boxes``,
``aircraft_registry``, ``aircraft_types``, ``track_fixes``).

Jobs that write (loads, rewrites, streams) work on copies in a fresh folder
under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.operators import aircraft, approaches, encounters, holding, hotspots, landing, legs, models, quality, registry, traffic, trajectory, zones
from airstate.operators.decode import decode_payloads
from airstate.operators.filters import filter_bounding_box, filter_dates_countries
from airstate.plans import loads, rewrite, trajectory_table, views
from airstate.sources.landing_index import index_files
from airstate.sources.landing_zone import scan_landing, write_landing
from airstate.sources.state_table import copy_table, scan_state_table
from airstate.sources.workspace import new_work_dir
from airstate.streaming import jobs as sjobs

UTC = dt.timezone.utc


def _session(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _session(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _states(spark, d):
    return read_table(spark, d, "state_vectors")


def _landing(spark, d):
    return read_table(spark, d, "landing_files")


def _zones(spark, d):
    return read_table(spark, d, "zones")


def _registry(spark, d):
    return read_table(spark, d, "aircraft_registry")


def _boxes(spark, d):
    return read_table(spark, d, "poll_boxes")


# --- hourly views and traffic -------------------------------------------------

def unique_aircraft_hourly(spark, d):
    return traffic.unique_aircraft_hourly(_states(spark, d))


def aircraft_by_origin_hourly(spark, d):
    return traffic.aircraft_by_origin_hourly(_states(spark, d))


def flight_metrics_hourly(spark, d):
    return traffic.flight_metrics_hourly(_states(spark, d))


def aircraft_in_zone_hourly(spark, d):
    return zones.aircraft_in_zone_hourly(_states(spark, d), _zones(spark, d))


def flight_trajectories(spark, d):
    return trajectory.trajectories(_states(spark, d))


def zone_membership(spark, d):
    return zones.zone_membership(_states(spark, d), _zones(spark, d))


def parse_zones(spark, d):
    return zones.parse_zones(_zones(spark, d))


def bounding_box_filter(spark, d):
    return filter_bounding_box(_states(spark, d))


def dashboard_filter(spark, d):
    return filter_dates_countries(
        _states(spark, d), dt.date(2026, 3, 28), dt.date(2026, 3, 30), ["France", "Germany", "Türkiye"]
    )


def latest_positions(spark, d):
    return aircraft.latest_positions(_states(spark, d))


def traffic_share_by_origin(spark, d):
    return traffic.traffic_share_by_origin(_states(spark, d))


def traffic_density_grid(spark, d):
    return traffic.traffic_density_grid(_states(spark, d))


def busiest_hours_top_k(spark, d):
    return traffic.busiest_hours_top_k(_states(spark, d))


def top_aircraft_daily(spark, d):
    return traffic.top_aircraft_daily(_states(spark, d))


def altitude_band_histogram(spark, d):
    return traffic.altitude_band_histogram(_states(spark, d))


def flight_phase_hourly(spark, d):
    return traffic.flight_phase_hourly(_states(spark, d))


def callsign_prefix_hourly(spark, d):
    return traffic.callsign_prefix_hourly(_states(spark, d))


def origin_rollup_daily(spark, d):
    return traffic.origin_rollup_daily(_states(spark, d))


def approx_unique_aircraft_hourly(spark, d):
    return traffic.approx_unique_aircraft_hourly(_states(spark, d))


def approx_unique_by_origin_daily(spark, d):
    return traffic.approx_unique_by_origin_daily(_states(spark, d))


def altitude_quantiles_hourly(spark, d):
    return traffic.altitude_quantiles_hourly(_states(spark, d))


def heavy_hitter_aircraft(spark, d):
    return traffic.heavy_hitter_aircraft(_states(spark, d))


# --- aircraft and quality ----------------------------------------------------

def aircraft_activity_summary(spark, d):
    return aircraft.aircraft_activity_summary(_states(spark, d))


def callsign_changes(spark, d):
    return aircraft.callsign_changes(_states(spark, d))


def stale_positions(spark, d):
    return aircraft.stale_positions(_states(spark, d))


def emergency_squawk_alerts(spark, d):
    return aircraft.emergency_squawk_alerts(_states(spark, d))


def duplicate_vectors(spark, d):
    return quality.duplicate_vectors(_states(spark, d))


def data_quality_hourly(spark, d):
    out = new_work_dir(spark, "data_quality_hourly")
    quality.data_quality_hourly(_states(spark, d)).write.parquet(out)
    return spark.read.parquet(out)


def dedupe_state_table(spark, d):
    out = new_work_dir(spark, "dedupe_state_table")
    rewrite.dedupe_table(_states(spark, d), out)
    return scan_state_table(spark, out)


def compact_state_hours(spark, d):
    work, root = _table_copy(spark, d, "compact_state_hours")
    rewrite.compact_hours(spark, root, f"{work}/compacted")
    return scan_state_table(spark, root)


def invalid_state_rows(spark, d):
    work = new_work_dir(spark, "invalid_state_rows")
    clean, rejected = rewrite.split_invalid(_states(spark, d), f"{work}/state", f"{work}/quarantine")
    return rejected


# --- trajectories -------------------------------------------------------------

def position_jump_anomalies(spark, d):
    return trajectory.position_jump_anomalies(_states(spark, d))


def flight_segments(spark, d):
    return trajectory.flight_segments(_states(spark, d))


def flight_distance_daily(spark, d):
    return trajectory.flight_distance_daily(_states(spark, d))


def track_gap_interpolation(spark, d):
    return trajectory.track_gap_interpolation(_states(spark, d))


def takeoffs_landings(spark, d):
    return trajectory.takeoffs_landings(_states(spark, d), _zones(spark, d))


def airport_movements_hourly(spark, d):
    return trajectory.airport_movements_hourly(_states(spark, d), _zones(spark, d))


def zone_dwell_time(spark, d):
    return zones.zone_dwell_time(_states(spark, d), _zones(spark, d))


def zone_transits(spark, d):
    return trajectory.zone_transits(_states(spark, d), _zones(spark, d))


def route_matrix(spark, d):
    return trajectory.route_matrix(_states(spark, d), _zones(spark, d))


def flight_legs(spark, d):
    return legs.flight_legs(_states(spark, d), _zones(spark, d))


def holding_patterns(spark, d):
    return holding.holding_patterns(read_table(spark, d, "track_fixes"))


def separation_conflicts(spark, d):
    return encounters.separation_conflicts(_states(spark, d))


def closest_approaches(spark, d):
    return approaches.closest_approaches(_states(spark, d))


def encounter_groups(spark, d):
    return encounters.encounter_groups(encounters.separation_conflicts(_states(spark, d)))


# --- learned and clustered -----------------------------------------------------

def _report(spark, name, metric, value):
    """Store a figure on the run, such as a model's quality, next to the job's output."""
    out = new_work_dir(spark, name)
    spark.createDataFrame([(name, metric, float(value))], "job string, metric string, value double").write.parquet(out)


def on_ground_inference(spark, d):
    fit = models.on_ground_inference(_states(spark, d))
    _report(spark, "on_ground_inference", "holdout_accuracy", fit.holdout_accuracy)
    return fit.predictions


def aircraft_category_inference(spark, d):
    fit = models.aircraft_category_inference(_states(spark, d), _registry(spark, d), read_table(spark, d, "aircraft_types"))
    _report(spark, "aircraft_category_inference", "holdout_accuracy", fit.holdout_accuracy)
    return fit.predictions


def arrival_time_prediction(spark, d):
    fixes, dest, airports = trajectory.flight_arrivals(_states(spark, d), _zones(spark, d))
    fit = models.arrival_time_prediction(fixes, dest, airports)
    _report(spark, "arrival_time_prediction", "holdout_mae_s", fit.holdout_accuracy)
    return fit.predictions


def hotspot_clusters(spark, d):
    return hotspots.hotspot_clusters(_states(spark, d))


# --- registry -----------------------------------------------------------------

def unknown_aircraft(spark, d):
    return registry.unknown_aircraft(_states(spark, d), _registry(spark, d))


def registry_changes(spark, d):
    return registry.registry_changes(_registry(spark, d))


def registry_current(spark, d):
    out = new_work_dir(spark, "registry_current")
    registry.registry_current(_registry(spark, d)).repartition("icao24").write.parquet(out)
    return spark.read.parquet(out)


def enrich_with_registry(spark, d):
    return registry.enrich_with_registry(_states(spark, d), _registry(spark, d))


def operator_traffic_hourly(spark, d):
    return registry.operator_traffic_hourly(_states(spark, d), _registry(spark, d))


def type_traffic_daily(spark, d):
    return registry.type_traffic_daily(_states(spark, d), _registry(spark, d))


# --- landing ------------------------------------------------------------------

def decode_snapshots(spark, d):
    return decode_payloads(_landing(spark, d))


def envelope_check(spark, d):
    return landing.check_envelope(_landing(spark, d), strict=True)


def classify_payloads(spark, d):
    return landing.classify_payloads(_landing(spark, d))


def quarantine_bad_payloads(spark, d):
    work = new_work_dir(spark, "quarantine_bad_payloads")
    loadable, quarantine = landing.split_quarantine(_landing(spark, d))
    loadable.write.parquet(f"{work}/clean")
    quarantine.write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def land_payloads(spark, d):
    root = new_work_dir(spark, "land_payloads")
    written = write_landing(_landing(spark, d), root)
    return written


def duplicate_payloads(spark, d):
    return landing.duplicate_payloads(_landing(spark, d))


def snapshot_sizes(spark, d):
    return landing.snapshot_sizes(_landing(spark, d))


def poll_gaps(spark, d):
    return landing.poll_gaps(
        _landing(spark, d), _boxes(spark, d), dt.datetime(2026, 4, 5, tzinfo=UTC), dt.datetime(2026, 4, 7, tzinfo=UTC)
    )


def late_payload_report(spark, d):
    return landing.late_payload_report(_landing(spark, d))


def poll_box_filter(spark, d):
    return landing.poll_box_filter(_landing(spark, d), _boxes(spark, d))


def out_of_box_vectors(spark, d):
    return landing.out_of_box_vectors(_landing(spark, d), _boxes(spark, d))


# --- loads --------------------------------------------------------------------

def _table_copy(spark, d, name):
    work = new_work_dir(spark, name)
    root = f"{work}/state"
    copy_table(_states(spark, d), root)
    return work, root


def hourly_load(spark, d):
    _, root = _table_copy(spark, d, "hourly_load")
    loads.hourly_load(_landing(spark, d), root)
    return scan_state_table(spark, root)


def previous_hour_load(spark, d, logical_time: dt.datetime = dt.datetime(2026, 4, 5, 12, 15, tzinfo=UTC)):
    _, root = _table_copy(spark, d, "previous_hour_load")
    load = loads.previous_hour_load(_landing(spark, d), root, logical_time)
    _report(spark, "previous_hour_load", "rows_beyond_margin", load.n_beyond_margin)
    return scan_state_table(spark, root)


def hour_folder_load(spark, d, hour: dt.datetime = dt.datetime(2026, 4, 5, 15, tzinfo=UTC)):
    work, root = _table_copy(spark, d, "hour_folder_load")
    write_landing(_landing(spark, d), f"{work}/landing")
    loads.load_hour_folder(spark, f"{work}/landing", root, hour)
    return scan_state_table(spark, root)


BACKFILL_START = dt.datetime(2026, 4, 5, 0, tzinfo=UTC)
BACKFILL_END = dt.datetime(2026, 4, 6, 23, tzinfo=UTC)


def backfill_hours(spark, d):
    _, root = _table_copy(spark, d, "backfill_hours")
    return loads.backfill_hours(spark, _landing(spark, d), root, BACKFILL_START, BACKFILL_END)


def refresh_trajectories(spark, d, start: dt.datetime = dt.datetime(2026, 4, 5, 1, tzinfo=UTC), end: dt.datetime = dt.datetime(2026, 4, 5, 11, tzinfo=UTC)):
    work, root = _table_copy(spark, d, "refresh_trajectories")
    stored = f"{work}/trajectories"
    trajectory_table.store_trajectories(scan_state_table(spark, root), stored)
    loads.backfill_hours(spark, _landing(spark, d), root, start, end)
    trajectory_table.refresh_trajectories(spark, root, stored, start, end)
    return trajectory_table.scan_trajectories(spark, stored)


def late_rows_load(spark, d):
    work, root = _table_copy(spark, d, "late_rows_load")
    write_landing(_landing(spark, d), f"{work}/landing")
    index_files(scan_landing(spark, f"{work}/landing"), f"{work}/index")
    loads.load_late_rows(spark, f"{work}/index", root, BACKFILL_START, BACKFILL_END)
    return scan_state_table(spark, root)


def landing_table_audit(spark, d):
    _, root = _table_copy(spark, d, "landing_table_audit")
    landing_files = _landing(spark, d)
    loads.backfill_hours(spark, landing_files, root, BACKFILL_START, BACKFILL_END)
    return quality.audit_hours(decode_payloads(landing_files), scan_state_table(spark, root))


def incremental_hourly_aggregates(spark, d):
    work, root = _table_copy(spark, d, "incremental_hourly_aggregates")
    agg_root = f"{work}/hourly"
    from airstate.operators.traffic import hourly_rollup

    hourly_rollup(scan_state_table(spark, root)).repartition("year", "month", "day", "hour").write.partitionBy(
        "year", "month", "day", "hour"
    ).parquet(agg_root)
    report = loads.backfill_hours(spark, _landing(spark, d), root, BACKFILL_START, BACKFILL_END)
    loads.refresh_hourly_aggregates(spark, root, agg_root, report.where(F.col("status") == "loaded"))
    return spark.read.parquet(agg_root).select(
        "hour_start", "year", "month", "day", "hour", "n_aircraft", "avg_altitude_m", "avg_velocity_mps"
    )


def publish_state_views(spark, d):
    _, root = _table_copy(spark, d, "publish_state_views")
    return views.publish_state_views(spark, root, f"{d}/zones.parquet")


def upsert_latest_positions(spark, d):
    work = new_work_dir(spark, "upsert_latest_positions")
    return rewrite.upsert_latest(
        spark, aircraft.latest_positions(_states(spark, d)), decode_payloads(_landing(spark, d)), f"{work}/latest"
    )


# --- streams ------------------------------------------------------------------

def _landed(spark, d, name):
    work = new_work_dir(spark, name)
    write_landing(_landing(spark, d), f"{work}/landing")
    return work


def stream_landing_load(spark, d):
    work = _landed(spark, d, "stream_landing_load")
    root = f"{work}/state"
    copy_table(_states(spark, d), root)
    sjobs.stream_landing_load(spark, f"{work}/landing", root, f"{work}/checkpoint")
    return scan_state_table(spark, root)


def stream_emergency_alerts(spark, d):
    work = _landed(spark, d, "stream_emergency_alerts")
    return sjobs.stream_emergency_alerts(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint")


def stream_unique_aircraft_hourly(spark, d):
    work = _landed(spark, d, "stream_unique_aircraft_hourly")
    return sjobs.stream_unique_aircraft_hourly(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint")


def stream_zone_counts_hourly(spark, d):
    work = _landed(spark, d, "stream_zone_counts_hourly")
    return sjobs.stream_zone_counts_hourly(spark, f"{work}/landing", _zones(spark, d), f"{work}/out", f"{work}/checkpoint")


def stream_latest_positions(spark, d):
    work = _landed(spark, d, "stream_latest_positions")
    return sjobs.stream_latest_positions(spark, f"{work}/landing", f"{work}/latest", f"{work}/checkpoint")


__all__ = [n for n in dir() if not n.startswith("_")]
