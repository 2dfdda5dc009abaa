"""Parse raw sensor API responses into flat rows, or into rejected records with a reason."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from loamlake.functions.numbers import finite, parse_decimal
from loamlake.functions.text import first_name_of
from loamlake.schemas import API_RESPONSES, TEXT, columns
from loamlake.session import materialize

# A variant preserves the JSON type and distinguishes an explicit null from a missing key. It also accepts any value,
# so a type mismatch invalidates only that field rather than the whole document.
ANY = VariantType()
BOTANIST = columns(name=ANY, email=TEXT, phone=TEXT)
ORIGIN = columns(city=TEXT, country=TEXT, latitude=ANY, longitude=ANY)
DOCUMENT = columns(
    plant_id=ANY,
    name=TEXT,
    scientific_name=ANY,
    soil_moisture=ANY,
    temperature=ANY,
    last_watered=TEXT,
    recording_taken=TEXT,
    botanist=ANY,
    origin_location=ANY,
    error=ANY,
)

# These keys are random so that they cannot collide with keys in a response body.
_ITEMS, _END_OF_BODY = (f"key_{secrets.token_hex(16)}" for _ in range(2))
_ENVELOPE = f"{_ITEMS} array<{columns(DOCUMENT, **{_END_OF_BODY: TEXT}).simpleString()}>, broken string"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Matches the next NaN, Infinity or -Infinity outside a string literal and captures the text before it.
_UP_TO_NON_NUMBER = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"NI-]++|-(?!Infinity))*+)(?:NaN|-?Infinity)'
)
_EMPTY_OBJECT = r"\A\s*\{\s*\}"


def parse(responses: DataFrame) -> DataFrame:
    """Add each response's parsed `document` and its rejection `reason`, which is null for a valid response.

    The reasons are `no_body`, `unparsable` (not exactly one JSON object), `empty_object`, and `error_payload` (a
    top-level `error` key with any value). Unquoted NaN, Infinity and -Infinity are treated as null.

    JSON allows duplicate keys, in which case the last value is used. Spark requires
    `spark.sql.variant.allowDuplicateKeys` for that, so this function enables it on the session.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    items = F.col("envelope")[_ITEMS]
    may_have_non_finite = body.contains("NaN") | body.contains("Infinity")
    sanitized = F.when(
        may_have_non_finite, F.regexp_replace(body, _UP_TO_NON_NUMBER, "$1null")
    ).otherwise(body)
    # Spark's parser ignores trailing content after the first JSON value. To detect it, wrap the body in an array and
    # append a sentinel, which is the second element only if the body is exactly one value.
    wrapped = F.concat(
        F.lit(f'{{"{_ITEMS}":['), sanitized, F.lit(f',{{"{_END_OF_BODY}":""}}]}}')
    )
    is_well_formed = (
        F.col("envelope.broken").isNull() & F.get(items, 1)[_END_OF_BODY].isNotNull()
    )
    reason = (
        F.when(body.isNull() | (body == ""), "no_body")
        .when(F.col("document").isNull(), "unparsable")
        .when(F.col("document.error").isNotNull(), "error_payload")
        .when(body.rlike(_EMPTY_OBJECT), "empty_object")
    )
    # The generator blocks predicate pushdown, so downstream filters do not parse each body again.
    envelope = F.explode_outer(F.array(F.from_json(wrapped, _ENVELOPE, _JSON_OPTIONS)))
    return (
        responses.withColumn("envelope", envelope)
        .withColumn("document", F.when(is_well_formed, F.get(items, 0)))
        .withColumn("reason", reason)
        .drop("envelope")
    )


def with_hit_flag(responses: DataFrame) -> DataFrame:
    """Add `is_hit`, which is true for valid responses, and drop the bodies.

    The narrow result is materialized so that the bodies are parsed only once across downstream passes.
    """
    flagged = parse(responses).withColumn("is_hit", F.col("reason").isNull())
    return materialize(flagged.drop("body", "document", "reason"))


def unpack(responses: DataFrame) -> DataFrame:
    """Flatten each response's document into columns and add `reason` and `error_text`.

    Only rejected responses keep their raw body, so the result is cheap to cache.
    """
    document = F.col("document")
    botanist = F.col("botanist")
    origin = F.col("origin")
    return (
        parse(responses)
        .withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        .withColumn("botanist", _as_struct(document["botanist"], BOTANIST))
        .withColumn("origin", _as_struct(document["origin_location"], ORIGIN))
        .select(
            *responses.columns,
            "reason",
            _as_string(document["error"]).alias("error_text"),
            _as_bigint(document["plant_id"]).alias("plant_id"),
            document["name"].alias("common_name"),
            _parse_name(document["scientific_name"], if_absent="").alias(
                "scientific_name"
            ),
            _as_double(document["soil_moisture"]).alias("moisture"),
            _as_double(document["temperature"]).alias("temperature"),
            document["last_watered"].alias("last_watered"),
            document["recording_taken"].alias("recording_taken"),
            _parse_name(botanist["name"], if_absent=None).alias("botanist_name"),
            botanist["email"].alias("email"),
            botanist["phone"].alias("phone"),
            origin["city"].alias("city"),
            origin["country"].alias("country"),
            _parse_coordinate(origin["latitude"]).alias("lat"),
            _parse_coordinate(origin["longitude"]).alias("long"),
        )
    )


def filter_accepted(unpacked: DataFrame) -> DataFrame:
    """Return the valid responses from the output of `unpack`."""
    return unpacked.filter(F.col("reason").isNull()).drop(
        "body", "reason", "error_text"
    )


def filter_rejected(unpacked: DataFrame) -> DataFrame:
    """Return the rejected responses from the output of `unpack`, with their raw bodies."""
    return unpacked.filter(F.col("reason").isNotNull()).select(
        *API_RESPONSES.names, "reason", "error_text"
    )


def _as_struct(value: Column, schema: StructType) -> Column:
    return value.try_cast(schema)


def _as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _as_double(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        finite(value.try_cast("double")),
    )


def _as_bigint(value: Column) -> Column:
    return F.when(_as_double(value) % 1 == 0, value.try_cast("bigint"))


def _parse_coordinate(value: Column) -> Column:
    return F.coalesce(_as_double(value), parse_decimal(value.cast("string")))


def _parse_name(value: Column, if_absent: str | None) -> Column:
    """Parse a name given as either a string or an array of alternatives."""
    alternatives = value.try_cast("array<string>")
    return (
        F.when(value.isNull(), if_absent)
        .when(alternatives.isNotNull(), first_name_of(alternatives))
        .otherwise(value.cast("string"))
    )
