"""Operators against their SQL statements, run by DuckDB on the same tables."""

import pytest

from airstate.operators import decode, landing, quality, registry
from tests.conftest import TABLES, assert_same, data_dir, duck


def _tables(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in TABLES}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_registry_and_landing_match_sql(spark, scale):
    folder = data_dir(scale)
    t = _tables(spark, folder)
    con = duck(folder)
    sv, reg = t["state_vectors"], t["aircraft_registry"]
    assert_same(registry.unknown_aircraft(sv, reg), con.execute(registry.UNKNOWN_AIRCRAFT_SQL).df())
    assert_same(registry.registry_current(reg), con.execute(registry.REGISTRY_CURRENT_SQL).df())
    assert_same(registry.registry_changes(reg), con.execute(registry.REGISTRY_CHANGES_SQL).df())
    invalid = quality.with_problems(sv).where("size(problems) > 0")
    assert_same(invalid, con.execute(quality.INVALID_STATE_ROWS_SQL).df())
    assert_same(registry.enrich_with_registry(sv, reg), con.execute(registry.ENRICH_WITH_REGISTRY_SQL).df())
    assert_same(registry.operator_traffic_hourly(sv, reg), con.execute(registry.OPERATOR_TRAFFIC_HOURLY_SQL).df())
    assert_same(registry.type_traffic_daily(sv, reg), con.execute(registry.TYPE_TRAFFIC_DAILY_SQL).df())
    assert_same(landing.duplicate_payloads(t["landing_files"]), con.execute(landing.DUPLICATE_PAYLOADS_SQL).df())
    assert_same(landing.classify_payloads(t["landing_files"]), con.execute(landing.CLASSIFY_PAYLOADS_SQL).df())
    assert_same(decode.decode_payloads(t["landing_files"]), con.execute(decode.DECODE_SNAPSHOTS_SQL).df())
    p, b = t["landing_files"], t["poll_boxes"]
    assert_same(landing.poll_box_filter(p, b), con.execute(landing.POLL_BOX_FILTER_SQL).df())
    assert_same(landing.out_of_box_vectors(p, b), con.execute(landing.OUT_OF_BOX_VECTORS_SQL).df())
    assert_same(landing.snapshot_sizes(p), con.execute(landing.SNAPSHOT_SIZES_SQL).df())
    assert_same(landing.late_payload_report(p), con.execute(landing.LATE_PAYLOAD_REPORT_SQL).df())
