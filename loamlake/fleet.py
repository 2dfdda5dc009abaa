"""Container for the five tables that describe a fleet of monitored plants."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Fleet(NamedTuple):
    """Lazy DataFrames for the four dimension tables and the readings, independent of the storage backend."""

    countries: DataFrame
    locations: DataFrame
    plants: DataFrame
    botanists: DataFrame
    readings: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, in dependency order (parents first)."""
        return self._asdict()
