"""The models beat or match their baselines on a held-out year."""

from pyspark.sql import functions as F

from annalist.operators import models
from annalist.plans.common import customer_spec
from annalist.sources import read_snapshots
from tests.conftest import data_dir


def _rows(spark):
    src = data_dir("sf0.1")
    spec = customer_spec(spark, src)
    return spec, models.feature_rows(read_snapshots(spark, src), spec).cache()


def test_churn_model_ranks_better_than_chance_on_held_out_year(spark):
    spec, rows = _rows(spark)
    fitted = models.fit_churn(rows, 2021, spec)
    assert fitted.holdout_metric > 0.52
    scored = models.score_churn(fitted, rows, 2022, spec)
    stats = scored.agg(F.min("churn_probability"), F.max("churn_probability"), F.count(F.lit(1))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] > 0


def test_next_band_model_is_no_worse_than_keeping_the_band(spark):
    spec, rows = _rows(spark)
    fitted = models.fit_next_band(rows, 2021, spec)
    assert fitted.holdout_metric >= fitted.baseline_metric
    scored = models.score_next_band(fitted, rows, 2022, spec)
    assert {r.predicted_band for r in scored.select("predicted_band").distinct().collect()} <= set(spec.band_labels())
