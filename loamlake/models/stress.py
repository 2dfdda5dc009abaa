"""Predict several hours ahead whether a plant will become critically dry."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlake.functions.health import (
    CRITICAL_MOISTURE_THRESHOLD,
    is_critical,
    is_plausible,
)
from loamlake.functions.times import (
    SECONDS_PER_HOUR,
    clock_seconds,
    hour_start,
    timestamp_literal,
)
from loamlake.models.backtest import BacktestResult
from loamlake.models.drying import hours_since_watering
from loamlake.operators.readings import drop_incomplete
from loamlake.session import materialize, run_concurrently

HORIZON_HOURS = 6
# A steeper hourly drop in log moisture is treated as a spike rather than drying.
MIN_DRYING_SLOPE = -0.3

log = logging.getLogger(__name__)


def build_examples(readings: DataFrame) -> DataFrame:
    """Build one example per plant and non-critical clock hour, with `features` and the label `turned_critical`.

    The features use no future readings. The label is null if the plant has no moisture value `HORIZON_HOURS` later.
    """
    hourly = (
        drop_incomplete(readings)
        .filter(is_plausible("moisture"))
        .groupBy("plant_id", hour_start(F.col("recording_taken")).alias("hour_start"))
        .agg(
            F.avg("moisture").alias("moisture"),
            F.min(hours_since_watering()).alias("unwatered"),
        )
        .withColumn(
            "hour", F.floor(clock_seconds(F.col("hour_start")) / SECONDS_PER_HOUR)
        )
    )
    # With one row per hour, the size of each window partition is bounded by the time range.
    plant_window = Window.partitionBy("plant_id").orderBy("hour")
    cumulative = plant_window.rowsBetween(Window.unboundedPreceding, 0)
    moisture = F.col("moisture")
    hours_unwatered = F.col("unwatered")

    # Soil moisture decays roughly exponentially, so the features are on a log scale.
    log_ratio = F.log(F.greatest(moisture, F.lit(1.0)) / CRITICAL_MOISTURE_THRESHOLD)
    change = (log_ratio - F.lag(log_ratio).over(plant_window)) / (
        F.col("hour") - F.lag("hour").over(plant_window)
    )
    drying_rate = F.avg(
        F.when(F.col("change").between(MIN_DRYING_SLOPE, 0), F.col("change"))
    ).over(cumulative)
    projected = log_ratio + HORIZON_HOURS * F.coalesce(drying_rate, F.lit(0.0))
    max_watering_gap = F.max(hours_unwatered).over(cumulative)
    is_watering_due = (hours_unwatered < max_watering_gap) & (
        hours_unwatered + HORIZON_HOURS > max_watering_gap
    )
    features = F.array(
        log_ratio,
        projected,
        F.greatest(projected, F.lit(0.0)),
        F.sqrt(F.avg(is_critical(moisture).cast("double")).over(cumulative)),
        F.when(is_watering_due, 1.0).otherwise(0.0),
    )
    future_moisture = F.max(moisture).over(
        plant_window.rangeBetween(HORIZON_HOURS, HORIZON_HOURS)
    )
    return (
        hourly.withColumn("change", change)
        .withColumns(
            {"features": features, "turned_critical": is_critical(future_moisture)}
        )
        .filter(~is_critical(moisture))
        .select(
            "plant_id",
            "hour_start",
            "moisture",
            "turned_critical",
            array_to_vector("features").alias("features"),
        )
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on labelled examples and save it to `model_path`, which must not exist yet."""
    dataset = train_df.select(
        "features", F.col("turned_critical").cast("double").alias("label")
    )
    LogisticRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(dataset).save(
        model_path
    )


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a `risk` score from 0 to 1 to each example, using the model saved at `model_path`."""
    scored = LogisticRegressionModel.load(model_path).transform(examples)
    return scored.select(
        *examples.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def backtest(
    readings: DataFrame, first_test_day: date, model_path: str
) -> BacktestResult:
    """Train on labels available before `first_test_day`, save the model, and reload it to score the test set.

    If the training set is empty, fall back to a risk score inversely proportional to moisture.
    """
    labelled = materialize(
        build_examples(readings).filter(F.col("turned_critical").isNotNull())
    )
    cutoff = timestamp_literal(first_test_day)
    train_df = labelled.filter(
        F.col("hour_start") + timedelta(hours=HORIZON_HOURS) < cutoff
    )
    test_df = labelled.filter(F.col("hour_start") >= cutoff)
    if train_df.isEmpty():
        log.warning("no examples before %s, so the risk is not learnt", first_test_day)
        scored = test_df.withColumn(
            "risk", CRITICAL_MOISTURE_THRESHOLD / F.col("moisture")
        )
    else:
        train(train_df, model_path)
        scored = score(test_df, model_path)
    predictions = scored.select("plant_id", "hour_start", "turned_critical", "risk")
    metrics = _evaluate_predictions(predictions)
    log.info("stress model on the held-out hours: %s", metrics)
    return BacktestResult(predictions, metrics)


def _evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    labelled = predictions.withColumn("label", F.col("turned_critical").cast("double"))
    summary = labelled.agg(
        F.count("*").alias("examples"),
        F.avg("label").alias("critical_share"),
        F.avg((F.col("risk") - F.col("label")) ** 2).alias("mean_squared_error"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    metrics, auc = run_concurrently(
        labelled.sparkSession, summary.first, lambda: evaluator.evaluate(labelled)
    )
    has_both_classes = metrics.critical_share not in (None, 0, 1)
    return {**metrics.asDict(), "area_under_roc": auc if has_both_classes else None}
