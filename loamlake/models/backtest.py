"""Result type for evaluating a model on held-out data."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class BacktestResult(NamedTuple):
    """A model's predictions and evaluation metrics on the test set."""

    predictions: DataFrame
    quality: dict[str, float | None]
