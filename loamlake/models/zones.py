"""Cluster plants into four care zones by their long-term mean temperature and moisture."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlake.schemas import MEASURES
from loamlake.session import materialize

NUM_ZONES = 4
FEATURES = tuple(f"mean_{measure}" for measure in MEASURES)


def cluster_care_zones(archive: DataFrame, seed: int = 1) -> DataFrame:
    """Return each plant's long-term means and its `cluster` (0 to 3), using k-means on the standardised means.

    k-means can converge to a poor local optimum, so a baseline split into quadrants (warm or cool, wet or dry) is
    returned instead whenever its cost is no higher.
    """
    plant_means = materialize(
        archive.groupBy("plant_id")
        .agg(
            *(
                F.avg(f"avg_{measure}").alias(feature)
                for measure, feature in zip(MEASURES, FEATURES, strict=True)
            )
        )
        .dropna()
    )
    stats = plant_means.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in FEATURES)
    ).first()
    temp_z, moisture_z = (
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(FEATURES, stats, strict=True)
    )

    baseline = plant_means.withColumn(
        "cluster", 2 * (temp_z >= 0).cast("int") + (moisture_z >= 0).cast("int")
    )
    costs = baseline.groupBy("cluster").agg(
        ((F.var_pop(temp_z) + F.var_pop(moisture_z)) * F.count("*")).alias("cost")
    )
    baseline_cost = sum(zone.cost for zone in costs.collect())
    if baseline_cost == 0:
        return baseline

    dataset = plant_means.withColumn(
        "features", array_to_vector(F.array(temp_z, moisture_z))
    )
    model = KMeans(k=NUM_ZONES, seed=seed, tol=1e-2, predictionCol="cluster").fit(
        dataset
    )
    return (
        model.transform(dataset).drop("features")
        if model.summary.trainingCost < baseline_cost
        else baseline
    )
