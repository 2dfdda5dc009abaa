"""Validate incoming and stored rows against the table definitions."""

from pyspark.sql import DataFrame, SparkSession

from loamlake.jobs import maintenance
from loamlake.operators import dimensions, identity
from loamlake.plans.workspace import read_staged_batch, create_working_store
from loamlake.sources.snapshot import read_fleet, read_table, read_tables


def batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the staged rows and return every rule violation, read back from the violations table."""
    violations_table = create_working_store(spark, folder).batch_violations
    return maintenance.validate_batch(
        read_table(spark, folder, "staged_readings"), violations_table
    )


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each key and string length constraint in the five fleet tables."""
    return maintenance.audit_constraints(
        read_fleet(spark, folder),
        create_working_store(spark, folder).constraint_violations,
    )


def dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged values that conflict with the stored plant and botanist dimensions."""
    return dimensions.detect_drift(
        read_staged_batch(spark, folder),
        *read_tables(spark, folder, "plants", "botanists")
    )


def botanist_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group botanist records that refer to the same person by matching transitively on email and phone."""
    return identity.resolve_identities(read_table(spark, folder, "botanists"))
