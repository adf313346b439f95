"""Models learned from snapshot histories: next-year churn risk and next-year band.

Features come from each clean snapshot row and its history array (built-in
expressions only); labels from the same customer's row one year later.
Training uses Spark ML: logistic regression for churn and a random forest for
the next band. Both aggregate statistics over the partitions, so nothing but
the fitted model reaches the driver.
Years before the hold-out year train the model; transitions into the
hold-out year measure it; the latest year is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annalist.functions.bands import invalid_label
from annalist.spec import CUSTOMERS, EntitySpec

FEATURES = [
    "f_active",
    "f_recency",
    "f_entries",
    "f_recent_entries",
    "f_last_measure",
    "f_last_measure_missing",
    "f_measure_change",
    "f_last_count",
    "f_tenure",
    "f_mean_measure",
    "f_max_measure",
    "f_min_measure",
]


def _band_features(spec: EntitySpec) -> list[str]:
    return [f"f_band_{b.label}" for b in spec.bands]


def feature_rows(snapshots: DataFrame, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """One feature row per clean snapshot row, with next year's band and flag beside it.

    Keys with differing rows for one year or an invalid label are left out,
    as in the change-detection jobs; identical rows count once.
    """
    whole = F.struct(*[F.col(c) for c in snapshots.columns])
    per_key = Window.partitionBy(spec.key)
    labels = spec.band_labels()
    # Copies collapse map-side: one least and one greatest whole row per
    # (key, year), equal exactly when the key-year has no differing rows.
    per_year = snapshots.groupBy(spec.key, spec.snapshot_period).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    bad = ~F.col("_lo").eqNullSafe(F.col("_hi")) | invalid_label(F.col("_lo")[spec.band], spec.bands)
    clean = (
        per_year.withColumn("_q", F.max(bad).over(per_key))
        .where(~F.col("_q"))
        .select("_lo.*")
    )
    year = F.col(spec.snapshot_period)
    hist = F.col(spec.history)
    last = F.try_element_at(hist, F.lit(-1))
    prev = F.try_element_at(hist, F.lit(-2))
    ordered = Window.partitionBy(spec.key).orderBy(spec.snapshot_period)
    measure = last[spec.band_measure].cast("double")
    # The customer's level: statistics of its measures over the whole history.
    measures = F.filter(F.transform(hist, lambda e: e[spec.band_measure].cast("double")), lambda x: x.isNotNull())
    mean = F.aggregate(measures, F.lit(0.0), lambda acc, x: acc + x) / F.greatest(F.size(measures), F.lit(1))
    return clean.select(
        spec.key,
        spec.snapshot_period,
        spec.band,
        spec.active,
        F.coalesce(F.col(spec.active).cast("double"), F.lit(0.0)).alias("f_active"),
        F.coalesce(F.col(spec.recency).cast("double"), F.lit(30.0)).alias("f_recency"),
        F.size(hist).cast("double").alias("f_entries"),
        F.size(F.filter(hist, lambda e: e[spec.history_period] > year - 3)).cast("double").alias("f_recent_entries"),
        F.coalesce(measure, F.lit(0.0)).alias("f_last_measure"),
        measure.isNull().cast("double").alias("f_last_measure_missing"),
        F.coalesce(measure - prev[spec.band_measure].cast("double"), F.lit(0.0)).alias("f_measure_change"),
        F.coalesce(last["total_count"].cast("double"), F.lit(0.0)).alias("f_last_count"),
        (year - F.min(year).over(per_key)).cast("double").alias("f_tenure"),
        F.coalesce(mean, F.lit(0.0)).alias("f_mean_measure"),
        F.coalesce(F.array_max(measures), F.lit(0.0)).alias("f_max_measure"),
        F.coalesce(F.array_min(measures), F.lit(0.0)).alias("f_min_measure"),
        *[(F.col(spec.band) == F.lit(b)).cast("double").alias(f"f_band_{b}") for b in labels],
        F.lead(spec.snapshot_period, 1).over(ordered).alias("_next_year"),
        F.lead(spec.band, 1).over(ordered).alias("next_band"),
        F.lead(spec.active, 1).over(ordered).alias("next_active"),
    ).fillna(0.0, subset=_band_features(spec))


@dataclass
class FittedModel:
    model: PipelineModel
    holdout_metric: float
    baseline_metric: float


def _pipeline(spec: EntitySpec, label: str, family: str) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES + _band_features(spec), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, family=family, maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr])


def _forest(spec: EntitySpec, label: str) -> Pipeline:
    # Band edges are thresholds on the measures, which trees find directly.
    assembler = VectorAssembler(inputCols=FEATURES + _band_features(spec), outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=50, maxDepth=8, seed=7)
    return Pipeline(stages=[assembler, forest])


def _transitions(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    return rows.where(F.col("_next_year") == F.col(spec.snapshot_period) + 1)


def fit_churn(rows: DataFrame, holdout_year: int, spec: EntitySpec = CUSTOMERS) -> FittedModel:
    """Logistic model of an active customer being inactive the next year.

    Trained on transitions from years before ``holdout_year``; its area under
    the ROC curve on transitions from ``holdout_year`` is the hold-out metric
    (0.5 is the no-skill baseline).
    """
    t = _transitions(rows, spec).where(F.col(spec.active) == F.lit(True)).where(F.col("next_active").isNotNull())
    t = t.withColumn("label", (~F.col("next_active")).cast("double"))
    train = t.where(F.col(spec.snapshot_period) < holdout_year)
    test = t.where(F.col(spec.snapshot_period) == holdout_year)
    model = _pipeline(spec, "label", "binomial").fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    return FittedModel(model, float(auc), 0.5)


def score_churn(fitted: FittedModel, rows: DataFrame, year: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Churn probability of each customer active in ``year``."""
    scored = fitted.model.transform(rows.where((F.col(spec.snapshot_period) == year) & (F.col(spec.active) == F.lit(True))))
    return scored.select(
        spec.key,
        F.col(spec.snapshot_period).alias("scored_fiscal_year"),
        spec.band,
        vector_to_array("probability")[1].alias("churn_probability"),
        (F.col("prediction") == 1.0).alias("predicted_inactive"),
        F.lit(fitted.holdout_metric).alias("holdout_auc"),
    )


def fit_next_band(rows: DataFrame, holdout_year: int, spec: EntitySpec = CUSTOMERS) -> FittedModel:
    """Random-forest model of next year's band.

    The hold-out metric is accuracy on transitions from ``holdout_year``; the
    baseline is the accuracy of predicting that the band stays the same.
    """
    labels = spec.band_labels()
    index = F.lit(None).cast("double")
    for i, b in reversed(list(enumerate(labels))):
        index = F.when(F.col("next_band") == F.lit(b), F.lit(float(i))).otherwise(index)
    t = _transitions(rows, spec).withColumn("label", index).where(F.col("label").isNotNull())
    train = t.where(F.col(spec.snapshot_period) < holdout_year)
    test = t.where(F.col(spec.snapshot_period) == holdout_year)
    model = _forest(spec, "label").fit(train)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(model.transform(test))
    stay = test.agg(F.avg((F.col(spec.band).eqNullSafe(F.col("next_band"))).cast("double"))).first()[0]
    return FittedModel(model, float(acc), float(stay or 0.0))


def score_next_band(fitted: FittedModel, rows: DataFrame, year: int, spec: EntitySpec = CUSTOMERS) -> DataFrame:
    """Predicted band for ``year + 1`` of each customer with a row in ``year``."""
    labels = spec.band_labels()
    scored = fitted.model.transform(rows.where(F.col(spec.snapshot_period) == year))
    label_of = F.element_at(F.array(*[F.lit(b) for b in labels]), F.col("prediction").cast("int") + 1)
    return scored.select(
        spec.key,
        spec.band,
        F.lit(year + 1).cast("int").alias("predicted_fiscal_year"),
        label_of.alias("predicted_band"),
        F.array_max(vector_to_array("probability")).alias("predicted_probability"),
        F.lit(fitted.holdout_metric).alias("holdout_accuracy"),
        F.lit(fitted.baseline_metric).alias("baseline_accuracy"),
    )
