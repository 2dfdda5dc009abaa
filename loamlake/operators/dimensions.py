"""Compare a batch with the stored dimensions to detect new rows, detect changes and resolve natural keys to ids.

Natural keys match exactly, including case, whitespace and Unicode form. Matching is null-safe, so that a null key is
stored once instead of once per batch.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.functions.text import fit_phone
from loamlake.operators.frames import (
    CountedFrame,
    materialize_and_count,
    join_matching_nulls,
    join_per_key,
    number_sorted_rows,
    with_row_numbers,
    union_all,
)
from loamlake.schemas import DIMENSIONS, primary_key

CONTACT_COLUMNS = ("email", "phone")


@dataclass(frozen=True)
class Dimension:
    """Mapping from the columns of a batch to one dimension table.

    Attributes:
        table: The table name.
        natural_key: The columns used to match an incoming row to a stored row.
        attributes: The non-key columns taken from the batch.
        parent: The dimension that the table references by foreign key.
        cleaners: Cleaning functions by attribute name, applied before the attributes are stored.
    """

    table: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    parent: Self | None = None
    cleaners: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        """The table's primary key."""
        return primary_key(self.table)

    @property
    def has_own_ids(self) -> bool:
        """Whether ids are generated surrogate keys. Otherwise the batch supplies them."""
        return self.id_column not in self.natural_key

    @property
    def _details(self) -> tuple[str, ...]:
        return (*self.attributes, *(self.parent.natural_key if self.parent else ()))

    def variants(self, batch: DataFrame) -> DataFrame:
        """Return the batch's distinct combinations of this dimension's columns, cleaned after deduplication."""
        return self.clean(batch.select(*self.natural_key, *self._details).distinct())

    def first_seen(self, batch: DataFrame) -> DataFrame:
        """Deduplicate the batch by natural key, keeping the values of the earliest arrival."""
        if not self.has_own_ids:
            batch = batch.filter(F.col(self.id_column).isNotNull())
        if not self._details:
            return batch.select(*self.natural_key).distinct()
        earliest = F.min_by(F.struct(*self._details), "arrival").alias("first")
        return self.clean(
            batch.groupBy(*self.natural_key)
            .agg(earliest)
            .select(*self.natural_key, "first.*")
        )

    def resolve(self, df: DataFrame, stored: DataFrame) -> DataFrame:
        """Add the stored id for each row's natural key: the lowest if there are duplicates, null if unmatched."""
        id_lookup = stored.groupBy(*self.natural_key).agg(
            F.min(self.id_column).alias(self.id_column)
        )
        return join_matching_nulls(df, id_lookup, self.natural_key, "left")

    def unseen(
        self, batch: DataFrame, stored: DataFrame, above_id: int
    ) -> CountedFrame:
        """Return the `first_seen` rows whose key is not in `stored`, assigning any surrogate ids in key order."""
        stored_keys = stored.select(*self.natural_key).distinct()
        new_rows = join_matching_nulls(
            self.first_seen(batch), stored_keys, self.natural_key, "left_anti"
        )
        if self.has_own_ids:
            return number_sorted_rows(
                new_rows.orderBy(*self.natural_key), self.id_column, above_id
            )
        return materialize_and_count(new_rows)

    def clean(self, df: DataFrame) -> DataFrame:
        """Apply the cleaners to their attribute columns."""
        return df.withColumns(
            {name: cleaner(F.col(name)) for name, cleaner in self.cleaners.items()}
        )


COUNTRIES = Dimension("countries", ("country",))
LOCATIONS = Dimension("locations", ("city",), ("lat", "long"), parent=COUNTRIES)
PLANTS = Dimension(
    "plants", ("plant_id",), ("scientific_name", "common_name"), parent=LOCATIONS
)
BOTANISTS = Dimension(
    "botanists", ("botanist_name",), CONTACT_COLUMNS, cleaners={"phone": fit_phone}
)
# Parents come before their children.
ALL_DIMENSIONS = (COUNTRIES, LOCATIONS, PLANTS, BOTANISTS)


def with_newest_contacts(
    botanists: DataFrame, batch: DataFrame, above_id: int
) -> DataFrame:
    """Return all botanists after upserting the batch's latest non-null email and phone for each name."""
    latest_contacts = (
        batch.filter(F.col("botanist_name").isNotNull())
        .withColumn("phone", fit_phone(F.col("phone")))
        .groupBy("botanist_name")
        .agg(
            *(
                F.max_by(
                    column, F.when(F.col(column).isNotNull(), F.col("arrival"))
                ).alias(f"newest_{column}")
                for column in CONTACT_COLUMNS
            )
        )
    )
    merged = join_per_key(
        botanists, latest_contacts, ["botanist_name"], "left"
    ).withColumns(
        {column: F.coalesce(f"newest_{column}", column) for column in CONTACT_COLUMNS}
    )
    stored_names = botanists.select("botanist_name").distinct()
    new_rows = latest_contacts.join(stored_names, "botanist_name", "left_anti").toDF(
        "botanist_name", *CONTACT_COLUMNS
    )
    inserted = with_row_numbers(new_rows, "botanist_id", ["botanist_name"], above_id)
    return merged.select(*DIMENSIONS["botanists"].names).unionByName(inserted)


def classify_contact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each botanist in `after` with an `action` relative to `before`: `inserted`, `updated` or `unchanged`."""
    previous = before.select(
        "botanist_id",
        F.col("botanist_id").alias("stored_id"),
        F.struct(*CONTACT_COLUMNS).alias("was"),
    )
    action = (
        F.when(F.col("stored_id").isNull(), "inserted")
        .when(F.col("was") == F.struct(*CONTACT_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, "botanist_id", "left").select(
        "stored_id", "botanist_name", *CONTACT_COLUMNS, action.alias("action")
    )


def detect_drift(
    batch: DataFrame, plants: DataFrame, botanists: DataFrame
) -> DataFrame:
    """Find incoming values that conflict with a stored plant or botanist. An insert-only sync silently ignores them."""
    lowest_id_row = F.min(F.struct("botanist_id", *CONTACT_COLUMNS)).alias("first")
    botanists = (
        botanists.groupBy("botanist_name")
        .agg(lowest_id_row)
        .select("botanist_name", "first.*")
    )
    return union_all(
        [
            _find_attribute_conflicts(PLANTS, batch, plants),
            _find_attribute_conflicts(BOTANISTS, batch, botanists),
        ]
    )


def _find_attribute_conflicts(
    dimension: Dimension, batch: DataFrame, stored: DataFrame
) -> DataFrame:
    keys = list(dimension.natural_key)
    attributes = list(dimension.attributes)
    stored_values = stored.withColumn("stored_id", F.col(dimension.id_column)).unpivot(
        [*keys, "stored_id"], attributes, "attribute", "stored_value"
    )
    return (
        dimension.clean(batch)
        .unpivot([*keys, "polled_at"], attributes, "attribute", "incoming_value")
        .filter(F.col("incoming_value").isNotNull())
        .groupBy(*keys, "attribute", "incoming_value")
        .agg(
            F.count("*").alias("row_count"), F.min("polled_at").alias("first_polled_at")
        )
        .join(stored_values, [*keys, "attribute"])
        .filter(~F.col("incoming_value").eqNullSafe(F.col("stored_value")))
        .select(
            F.lit(dimension.table).alias("dimension"),
            "stored_id",
            "attribute",
            "incoming_value",
            "stored_value",
            "row_count",
            "first_polled_at",
        )
    )
