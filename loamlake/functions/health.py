"""Plant health classification based on soil moisture thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Soil moisture in percent. A value equal to a threshold falls in the wetter class.
CRITICAL_MOISTURE_THRESHOLD = 20.0
WARNING_MOISTURE_THRESHOLD = 40.0

CRITICAL = "Critical"
WARNING = "Warning"
HEALTHY = "Healthy"
HEALTH_CLASSES = (CRITICAL, WARNING, HEALTHY)
TRAFFIC_LIGHTS = ("red", "yellow", "green")

# Inclusive (min, max) for a working sensor in a glasshouse: moisture in percent, temperature in degrees Celsius.
PLAUSIBLE_RANGES = {"moisture": (0.0, 100.0), "temperature": (-10.0, 55.0)}


def is_plausible(measure: str) -> Column:
    """Return whether the `measure` column is within its plausible range, or null for null input."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def is_critical(moisture: Column) -> Column:
    """Return whether `moisture` is below the critical threshold, or null for null input."""
    return moisture < CRITICAL_MOISTURE_THRESHOLD


def is_warning(moisture: Column) -> Column:
    """Return whether `moisture` is in the warning range, or null for null input."""
    return (moisture >= CRITICAL_MOISTURE_THRESHOLD) & (
        moisture < WARNING_MOISTURE_THRESHOLD
    )


def needs_water(moisture: Column) -> Column:
    """Return whether `moisture` triggers an alert (critical or warning), or null for null input."""
    return moisture < WARNING_MOISTURE_THRESHOLD


def health_class(
    moisture: Column,
    labels: tuple[str, str, str] = HEALTH_CLASSES,
    missing: str | None = None,
) -> Column:
    """Classify `moisture` as one of `labels`, which are ordered from driest to wettest.

    Null moisture does not trigger an alert, so it maps to the last label unless `missing` overrides it.
    """
    critical, warning, healthy = labels
    return (
        F.when(moisture.isNull(), missing or healthy)
        .when(is_critical(moisture), critical)
        .when(needs_water(moisture), warning)
        .otherwise(healthy)
    )
