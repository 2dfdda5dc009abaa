"""Daily summaries as CSV in the layout `<root>/yyyy/MM/dd/summary.csv`, which other tools write and read.

A day is published as one file, for people to download, which a later run can replace in one step. For a day that is
written only once, `summary.csv` may also be a folder of part files.
"""

import re
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loamlake.functions.numbers import DECIMAL_PATTERN, finite
from loamlake.schemas import BIGINT, DATED_SUMMARY, DOUBLE, SUMMARY, TEXT, columns
from loamlake.sources.files import Files, escape_glob

FILE_NAME = "summary.csv"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and leading and trailing spaces are preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_OPTIONS = {**_DIALECT, "header": "true", "multiLine": "true", "lineSep": "\n"}

_DATED_FILES_GLOB = f"{'[0-9]' * 4}/{'[0-9]' * 2}/{'[0-9]' * 2}/{FILE_NAME}"
_DAY_FOLDERS_PATTERN = (
    rf"/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/{re.escape(FILE_NAME)}(?:/[^/]+)?\z"
)
_DATED_PATH_PATTERN = rf"\A([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/{re.escape(FILE_NAME)}\z"


def _number_field_pattern(number_pattern: str) -> str:
    return f'(?:(?:{number_pattern})?|"(?:{number_pattern})?")'


_FIELD_PATTERNS = {
    TEXT: '(?:"(?:[^"]++|"")*+"|(?!")[^",]*+(?:"[^",]*+"[^",]*+)*+)',
    BIGINT: _number_field_pattern("[+-]?[0-9]+"),
    DOUBLE: _number_field_pattern(f"{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?"),
}
_RECORD_PATTERN = (
    r"\A" + ",".join(_FIELD_PATTERNS[field.dataType] for field in SUMMARY) + r"\z"
)


def fill_null_names(summaries_df: DataFrame) -> DataFrame:
    """Replace null names with empty strings. CSV cannot distinguish the two, and summary names are never null."""
    return summaries_df.fillna("", ["common_name", "scientific_name"])


def relative_day_path(day: date) -> str:
    """Return the path of a day's summary, relative to the root."""
    return f"{day.year:04d}/{day.month:02d}/{day.day:02d}/{FILE_NAME}"


def day_path(root: str, day: date) -> str:
    """Return the full path of a day's summary under `root`."""
    return f"{root}/{relative_day_path(day)}"


class Published(NamedTuple):
    """The output path for each published day and the total row count."""

    paths: dict[date, str]
    rows: int


@dataclass(frozen=True)
class SummaryFiles:
    """Reader and writer for the summary files under one root directory."""

    spark: SparkSession
    root: str
    read_only: bool = False

    def publish(
        self, summaries_df: DataFrame, days: Collection[date] = ()
    ) -> Published:
        """Write one file per summary date, plus a header-only file for each of `days` that has no rows.

        All files are staged first, so a failed write leaves the published files unchanged. Each staged file then
        replaces the existing file for its day. Other days are not affected.
        """
        files = self._writable()
        observation = Observation()
        partitioned_df = summaries_df.select(*DATED_SUMMARY.names).repartition(
            "summary_date"
        )
        with files.temporary_folder("_publishing") as staging_dir:
            writer = partitioned_df.observe(
                observation, F.count("*").alias("rows")
            ).write.partitionBy("summary_date")
            writer.options(**CSV_OPTIONS, maxRecordsPerFile=0).csv(
                f"{self.root}/{staging_dir}"
            )
            part_files = files.matching(f"{staging_dir}/summary_date=*/part-*")
            staged_paths = {
                date.fromisoformat(path.split("/")[1].partition("=")[2]): path
                for path in part_files
            }
            for day in set(days) - staged_paths.keys():
                staged_paths[day] = f"{staging_dir}/{day}.csv"
                files.write_text(staged_paths[day], ",".join(SUMMARY.names) + "\n")
            for day, path in staged_paths.items():
                files.move(path, relative_day_path(day))
        return Published(
            {day: day_path(self.root, day) for day in sorted(staged_paths)},
            observation.get["rows"],
        )

    def publish_in_parts(self, summaries_df: DataFrame, day: date) -> str:
        """Write one day's rows in parallel as a directory of part files, each with a header, and return its path.

        The directory becomes visible only when complete. It cannot be replaced atomically, so the day must be new.
        """
        files = self._writable()
        path = day_path(self.root, day)
        if files.exists(relative_day_path(day)):
            raise FileExistsError(
                f"{path} exists, and only a single file can take the place of another"
            )
        rebalanced_df = summaries_df.select(*SUMMARY.names).hint(
            "rebalance", F.col("plant_id")
        )
        with files.temporary_folder("_publishing") as staging_dir:
            rebalanced_df.write.options(**CSV_OPTIONS).csv(
                f"{self.root}/{staging_dir}/{FILE_NAME}"
            )
            files.move(f"{staging_dir}/{FILE_NAME}", relative_day_path(day))
        return path

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the published summaries, optionally limited to `days`, deriving `summary_date` from the file path."""
        days = discover_days(self.spark, self.root) if days is None else days
        reader = self.spark.read.schema(SUMMARY).options(**CSV_OPTIONS)
        df = reader.csv([escape_glob(day_path(self.root, day)) for day in days])
        date_path = F.regexp_extract(
            F.col("_metadata.file_path"), _DAY_FOLDERS_PATTERN, 1
        )
        return fill_null_names(
            df.select(_parse_folder_date(date_path).alias("summary_date"), "*")
        )

    def _writable(self) -> Files:
        if self.read_only:
            raise PermissionError(f"{self.root} was opened read-only")
        return Files(self.spark, self.root)


def discover_days(spark: SparkSession, root: str) -> dict[date, int]:
    """Map each day that has a summary under `root` to its modification time. Other files are ignored."""
    mtime_by_day = {}
    for path, mtime in Files(spark, root).matching(_DATED_FILES_GLOB).items():
        with suppress(ValueError):
            mtime_by_day[date(*map(int, path.split("/")[:3]))] = mtime
    return mtime_by_day


def scan(
    spark: SparkSession, root: str, days: Collection[date] | None = None
) -> DataFrame:
    """Parse the summaries under `root` line by line, optionally limited to `days`, skipping headers and empty lines.

    Each row has `summary_date`, `file_path`, the raw `line` and the parsed `record`, which is null if malformed.
    """
    paths = [
        escape_glob(day_path(root, day))
        for day in (discover_days(spark, root) if days is None else days)
    ]
    if paths:
        lines_df = spark.read.text(paths).select(
            F.col("value").alias("line"), F.col("_metadata.file_path").alias("uri")
        )
    else:
        lines_df = spark.range(0).select(
            F.lit("").alias("line"), F.lit("").alias("uri")
        )
    date_path = F.regexp_extract("uri", _DAY_FOLDERS_PATTERN, 1)
    return (
        lines_df.filter(~F.col("line").isin("", ",".join(SUMMARY.names)))
        .select(
            _parse_folder_date(date_path).alias("summary_date"),
            F.concat(date_path, F.lit(f"/{FILE_NAME}")).alias("file_path"),
            "line",
            # The generator blocks predicate pushdown, so downstream filters do not parse each line again.
            F.explode_outer(F.array(_parse_record(F.col("line")))).alias("record"),
        )
        .withColumn(
            "record",
            F.when(
                F.col("record.broken").isNull(), F.col("record").dropFields("broken")
            ),
        )
    )


def select_valid_rows(scanned_df: DataFrame) -> DataFrame:
    """Return the records that `scan` parsed successfully as typed summary rows."""
    valid_df = scanned_df.filter(F.col("record").isNotNull()).select(
        "summary_date", "record.*"
    )
    averages = {
        field.name: finite(F.col(field.name))
        for field in SUMMARY
        if field.dataType == DOUBLE
    }
    return fill_null_names(valid_df.withColumns(averages)).select(*DATED_SUMMARY.names)


def malformed_lines(scanned_df: DataFrame) -> DataFrame:
    """Return the lines that `scan` could not parse, with their file paths."""
    return scanned_df.filter(F.col("record").isNull()).drop("record")


def write_dump_as_files(lines_df: DataFrame, root: str) -> None:
    """Restore files under the new directory `root` from a dump with one row per `file_path` and `line`.

    Each path becomes a directory of part files so that large files are written in parallel. Only summary paths with a
    valid date get their original names back, which limits the renames to one per calendar day. Any other path could
    point anywhere, so its lines stay directly under `root` with a hashed name.
    """
    hashed_df = lines_df.select(
        F.sha2("file_path", 256).alias("file"), "line_id", "line"
    )
    sorted_df = hashed_df.hint("rebalance", F.col("file")).sortWithinPartitions(
        "file", "line_id"
    )
    sorted_df.drop("line_id").write.partitionBy("file").text(root)

    files = Files(lines_df.sparkSession, root)
    has_valid_date = _parse_folder_date(
        F.regexp_extract("file_path", _DATED_PATH_PATTERN, 1)
    ).isNotNull()
    paths_df = lines_df.select("file_path").distinct().filter(has_valid_date)
    for path, path_hash in paths_df.withColumn(
        "file", F.sha2("file_path", 256)
    ).collect():
        files.move(f"file={path_hash}", path)


def _parse_folder_date(date_path: Column) -> Column:
    return F.translate(date_path, "/", "-").try_cast("date")


def _parse_record(line: Column) -> Column:
    """Parse a CSV line, validating its format first because Spark accepts unclosed quotes and nonstandard numbers."""
    options = {**_DIALECT, "columnNameOfCorruptRecord": "broken"}
    return F.when(
        line.rlike(_RECORD_PATTERN),
        F.from_csv(line, columns(SUMMARY, broken=TEXT).simpleString(), options),
    )
