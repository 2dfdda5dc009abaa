"""Forecast each plant's mean moisture one day ahead."""

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamlake.functions.numbers import finite
from loamlake.models.backtest import BacktestResult
from loamlake.operators.history import calendar_window, daily_plant_means
from loamlake.session import materialize

log = logging.getLogger(__name__)


def build_examples(archive: DataFrame) -> DataFrame:
    """Build a next-day example for each plant and day with a moisture value.

    `features` uses only days before the target day. The label `actual_moisture` is null if the target day has no
    moisture value yet, for example when it is tomorrow.
    """
    moisture = F.col("moisture")
    # Moisture reverts to each plant's own mean, so the features are moving averages over increasingly long windows.
    means = [
        F.avg(moisture).over(calendar_window(start, 0))
        for start in (-1, -6, Window.unboundedPreceding)
    ]
    return (
        daily_plant_means(archive)
        .filter(moisture.isNotNull())
        .withColumns(
            {
                "features": F.array(moisture, *means),
                "next": F.max(moisture).over(calendar_window(1, 1)),
            }
        )
        .select(
            "plant_id",
            F.date_add("summary_date", 1).alias("summary_date"),
            moisture.alias("previous_moisture"),
            F.col("next").alias("actual_moisture"),
            array_to_vector("features").alias("features"),
        )
    )


def train(train_df: DataFrame) -> LinearRegressionModel:
    """Fit one linear model for all plants. A small L2 penalty keeps it solvable when the features are collinear."""
    return LinearRegression(
        labelCol="actual_moisture", solver="normal", regParam=1e-3
    ).fit(train_df)


def predict(examples: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add `forecast_moisture`, falling back to the previous moisture if there is no model or no finite prediction."""
    predicted = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", F.col("previous_moisture"))
    )
    forecast = F.coalesce(finite(F.col("prediction")), "previous_moisture")
    return predicted.withColumn("forecast_moisture", forecast).drop(
        "features", "prediction"
    )


def backtest(archive: DataFrame, first_test_day: date) -> BacktestResult:
    """Train on the days before `first_test_day`, forecast the rest, and compare with a previous-day baseline."""
    labelled = materialize(
        build_examples(archive).filter(F.col("actual_moisture").isNotNull())
    )
    is_train = F.col("summary_date") < first_test_day
    train_df = labelled.filter(is_train)
    predictions = predict(
        labelled.filter(~is_train), None if train_df.isEmpty() else train(train_df)
    )

    rmse_exprs = {
        name: F.sqrt(F.avg((F.col(column) - F.col("actual_moisture")) ** 2))
        for name, column in (
            ("forecast_rmse", "forecast_moisture"),
            ("previous_day_rmse", "previous_moisture"),
        )
    }
    summary = predictions.agg(
        F.count("*").alias("examples"),
        *(rmse.alias(name) for name, rmse in rmse_exprs.items())
    )
    metrics = summary.first().asDict()
    log.info("moisture forecast on the held-out days: %s", metrics)
    return BacktestResult(predictions, metrics)
