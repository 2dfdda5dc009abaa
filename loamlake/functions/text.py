"""String expressions for names, contact details and labels."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamlake.functions.numbers import four_decimals
from loamlake.schemas import PHONE_WIDTH


def first_name_of(names: Column) -> Column:
    """Return the first element of `names`, '' for an empty array, or null for a null array."""
    return F.when(F.size(names) == 0, "").otherwise(F.get(names, 0))


def fit_phone(phone: Column) -> Column:
    """Truncate a phone number to the maximum length of its column."""
    return F.substring(phone, 1, PHONE_WIDTH)


def comparable_email(email: Column) -> Column:
    """Normalize an email for comparison by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)


def normalize_phone(phone: Column) -> Column:
    """Strip non-digit characters from a phone number."""
    return F.regexp_replace(phone, "[^0-9]", "")


def origin_label(city: Column, country: Column) -> Column:
    """Format as 'city, country', skipping nulls. Return null if both are null."""
    return F.when(
        city.isNotNull() | country.isNotNull(), F.concat_ws(", ", city, country)
    )


def coordinates_label(lat: Column, long: Column) -> Column:
    """Format as 'lat, long' with four decimal places. Return null if either is null."""
    return F.when(
        lat.isNotNull() & long.isNotNull(),
        F.concat_ws(", ", four_decimals(lat), four_decimals(long)),
    )
