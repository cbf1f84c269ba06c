"""Learned fill-ins meet their quality bars on the sample tables."""

import re

import pytest
from pyspark.sql import functions as F

from airstate.operators import hotspots, models
from tests.conftest import data_dir


def test_ground_flag_model_is_accurate(spark):
    states = spark.read.parquet(f"{data_dir('sf0.01')}/state_vectors.parquet")
    fit = models.on_ground_inference(states)
    assert fit.holdout_accuracy >= 0.97
    preds = fit.predictions
    n_null = states.where("on_ground IS NULL").count()
    assert preds.count() == n_null
    assert preds.where("p_ground < 0 OR p_ground > 1 OR on_ground_pred <> (p_ground >= 0.5)").count() == 0


def test_category_model_labels_unregistered_airframes(spark):
    d = data_dir("sf0.01")
    fit = models.aircraft_category_inference(
        *[spark.read.parquet(f"{d}/{t}.parquet") for t in ("state_vectors", "aircraft_registry", "aircraft_types")]
    )
    cats = {r["category"] for r in fit.predictions.collect()}
    assert cats <= set(models.CATEGORIES) and fit.holdout_accuracy >= 0.8


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_hotspots_cover_dense_cells(spark, scale):
    states = spark.read.parquet(f"{data_dir(scale)}/state_vectors.parquet")
    h = hotspots.hotspot_clusters(states).collect()
    assert h and all(r["n_rows"] >= 2 and r["lon_min"] <= r["center_lon"] <= r["lon_max"] for r in h)


def test_no_task_trains_on_more_rows_than_its_share(spark, monkeypatch):
    monkeypatch.setattr(models, "TRAINING_ROWS_PER_TASK", 100)
    dealt = models._dealt_for_training(spark.range(1000).coalesce(1))
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 110
    assert dealt.count() == dealt.distinct().count() == 1000
