"""Landing zone writes, reads and payload health."""

from airstate.operators.landing import classify_payloads, duplicate_payloads, split_quarantine
from tests.builders import  scenario


def test_quarantine_partitions_files(spark):
    p = scenario(spark)
    good, bad = split_quarantine(p)
    g = {r["capture_id"] for r in good.collect()}
    b = {r["capture_id"]: r["status"] for r in bad.collect()}
    assert g.isdisjoint(b) and g | set(b) == {r["capture_id"] for r in p.collect()}
    assert set(b.values()) == {"invalid_json"}
    assert {r["status"] for r in classify_payloads(p).collect()} == {"ok", "invalid_json"}


def test_duplicate_payloads_point_at_first_copy(spark):
    d = duplicate_payloads(scenario(spark)).collect()
    assert [(r["capture_id"], r["first_capture_id"], r["n_copies"]) for r in d] == [(11, 1, 2)]
