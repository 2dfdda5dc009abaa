"""Table schemas and the constraints that the data lake cannot enforce natively."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by a nullable column per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


COUNTRIES = columns(country_id=BIGINT, country=TEXT)
LOCATIONS = columns(
    location_id=BIGINT, city=TEXT, country_id=BIGINT, lat=DOUBLE, long=DOUBLE
)
PLANTS = columns(
    plant_id=BIGINT, scientific_name=TEXT, common_name=TEXT, location_id=BIGINT
)
BOTANISTS = columns(botanist_id=BIGINT, botanist_name=TEXT, email=TEXT, phone=TEXT)
READINGS = columns(
    id=BIGINT,
    plant_id=BIGINT,
    recording_taken=TIME,
    moisture=DOUBLE,
    temperature=DOUBLE,
    last_watered=TIME,
    botanist_id=BIGINT,
)

API_RESPONSES = columns(
    response_id=BIGINT, poll_id=BIGINT, polled_at=TIME, request_id=BIGINT, body=TEXT
)
STAGED_READINGS = columns(
    staged_id=BIGINT,
    polled_at=TIME,
    plant_id=BIGINT,
    common_name=TEXT,
    scientific_name=ArrayType(TEXT),
    moisture=DOUBLE,
    temperature=DOUBLE,
    last_watered=TEXT,
    recording_taken=TEXT,
    botanist_name=TEXT,
    email=TEXT,
    phone=TEXT,
    city=TEXT,
    country=TEXT,
    lat=TEXT,
    long=TEXT,
)

SUMMARY = columns(
    plant_id=BIGINT,
    common_name=TEXT,
    scientific_name=TEXT,
    avg_temperature=DOUBLE,
    avg_moisture=DOUBLE,
    temperature_outliers=BIGINT,
    moisture_outliers=BIGINT,
)
DATED_SUMMARY = columns(columns(summary_date=DATE), SUMMARY)
# In a crawled archive, a row's date is only available from its year, month and day partition directories.
DATE_PARTITION_COLUMNS = ("partition_0", "partition_1", "partition_2")
CRAWLED_SUMMARY = columns(SUMMARY, **dict.fromkeys(DATE_PARTITION_COLUMNS, TEXT))
# Statistics per plant and day, recorded by the nightly job before it purges the readings.
SUMMARY_LEDGER = columns(
    ledger_id=BIGINT,
    plant_id=BIGINT,
    summary_date=DATE,
    kept_readings=BIGINT,
    temperature_low=DOUBLE,
    temperature_high=DOUBLE,
    moisture_low=DOUBLE,
    moisture_high=DOUBLE,
)
ARCHIVE_LINES = columns(line_id=BIGINT, file_path=TEXT, line=TEXT)

# Parent tables are listed before their child tables. The first column of each table is its primary key.
DIMENSIONS = {
    "countries": COUNTRIES,
    "locations": LOCATIONS,
    "plants": PLANTS,
    "botanists": BOTANISTS,
}
FLEET_TABLES = {**DIMENSIONS, "readings": READINGS}

# Child table -> foreign key column -> parent table.
FOREIGN_KEYS = {
    "locations": {"country_id": "countries"},
    "plants": {"location_id": "locations"},
    "readings": {"plant_id": "plants", "botanist_id": "botanists"},
}

# Maximum lengths of the string columns, in characters.
NAME_WIDTH = 255
PHONE_WIDTH = 20
TEXT_WIDTHS = {
    "countries": {"country": NAME_WIDTH},
    "locations": {"city": NAME_WIDTH},
    "plants": {"scientific_name": NAME_WIDTH, "common_name": NAME_WIDTH},
    "botanists": {
        "botanist_name": NAME_WIDTH,
        "email": NAME_WIDTH,
        "phone": PHONE_WIDTH,
    },
}

# Outlier filters are applied in this order.
MEASURES = ("temperature", "moisture")


def primary_key(table_name: str) -> str:
    """Return the name of a fleet table's primary key column."""
    return FLEET_TABLES[table_name].names[0]
