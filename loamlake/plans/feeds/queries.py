"""Queries that inspect API responses and the contents of a staged batch."""

from pyspark.sql import DataFrame, SparkSession

from loamlake.operators import batches, dimensions, payloads, polls
from loamlake.plans.workspace import read_staged_batch, create_working_store
from loamlake.sources.snapshot import read_responses, read_table


def payload_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each valid API response into one typed row."""
    documents = payloads.filter_accepted(payloads.unpack(read_responses(spark, folder)))
    return documents.drop("poll_id", "polled_at", "request_id")


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid API responses with their raw bodies, and return them with their rejection reasons."""
    quarantine = create_working_store(spark, folder).rejected_responses
    quarantine.write(
        payloads.filter_rejected(payloads.unpack(read_responses(spark, folder)))
    )
    return quarantine.read().drop("polled_at", "body")


def id_sweep(
    spark: SparkSession, folder: str, miss_limit: int = polls.MISS_LIMIT
) -> DataFrame:
    """Return the plants that each poll found before reaching the limit of consecutive misses."""
    return polls.get_sweep_hits(
        payloads.with_hit_flag(read_responses(spark, folder)), miss_limit
    )


def endpoint_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Report endpoint availability per requested id, and which ids are currently failing."""
    return polls.compute_availability(
        payloads.with_hit_flag(read_responses(spark, folder))
    )


def driest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five driest readings per poll."""
    return batches.get_driest_per_poll(read_table(spark, folder, "staged_readings"))


def batch_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct countries in the staged batch."""
    return dimensions.COUNTRIES.variants(read_staged_batch(spark, folder))


def batch_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of city, coordinates and country in the staged batch."""
    return dimensions.LOCATIONS.variants(read_staged_batch(spark, folder))


def batch_plants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of plant id, names and city in the staged batch."""
    return dimensions.PLANTS.variants(read_staged_batch(spark, folder))


def batch_botanists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged batch's distinct name, email and phone combinations, truncating phones after deduplication."""
    return dimensions.BOTANISTS.variants(read_staged_batch(spark, folder))
