"""Tests for reading and writing date-partitioned CSV files. The malformed lines and unsafe paths are synthetic."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loamlake.jobs import catalogue
from loamlake.schemas import ARCHIVE_LINES, SUMMARY
from loamlake.sources import summary_files
from tests.building import DAY, day, create_df, session_settings, summaries
from tests.comparing import assert_same_rows, collect_rows

HEADER = ",".join(SUMMARY.names)
VALID_ROW = "1,Fern,Filix,20.5,40,0,1"
TODAYS_FILE = "2026/03/10/summary.csv"


def write(root: Path, path: str, *lines: str) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text("".join(f"{line}\r\n" for line in lines))


@given(names=st.lists(st.text('",\\ a#é\t', max_size=6), min_size=150, max_size=200))
def test_standard_csv_writer_output_round_trips(spark, tmp_path_factory, names):
    rows = [(n, name, name[::-1], 1.5, None, 0, n) for n, name in enumerate(names)]
    buffer = io.StringIO()
    root = tmp_path_factory.mktemp("files")
    csv.writer(buffer).writerows(rows)
    write(root, TODAYS_FILE, HEADER, *buffer.getvalue().splitlines())
    assert_same_rows(
        summary_files.select_valid_rows(summary_files.scan(spark, str(root))).drop(
            "summary_date"
        ),
        rows,
    )


def test_malformed_lines_are_quarantined_with_their_path(store, tmp_path):
    malformed = [
        "1,Fern",
        f"{VALID_ROW},more",
        '1,"Fern,Filix,1,1,0,0',
        "1,a,b,see note,1,0,0",
        "1.5,a,b,1,1,0,0",
    ]
    malformed += ["1,a,b,NaN,1,0,0", f"{'9' * 30},a,b,1,1,0,0", " "]
    write(
        tmp_path,
        TODAYS_FILE,
        HEADER,
        VALID_ROW,
        "",
        VALID_ROW,
        HEADER,
        ',,,,,"3",',
        *malformed,
    )
    report = catalogue.catalogue_files(store, str(tmp_path)).require_success()
    assert report.figures["malformed_lines"] == len(malformed)
    parsed_row = (DAY, 1, "Fern", "Filix", 20.5, 40.0, 0, 1)
    assert_same_rows(
        store.archive.read(),
        [parsed_row, parsed_row, (DAY, None, "", "", None, None, 3, None)],
    )
    assert_same_rows(
        store.malformed_lines.read(), [(DAY, TODAYS_FILE, line) for line in malformed]
    )


def test_balanced_quotes_in_unquoted_field_are_literal(spark, tmp_path):
    write(
        tmp_path,
        TODAYS_FILE,
        '1,Rose "Peace" red,b,1.0,2.0,0,0',
        '2,Rose "Peace,b,1.0,2.0,0,0',
    )
    valid_df = summary_files.select_valid_rows(summary_files.scan(spark, str(tmp_path)))
    assert collect_rows(valid_df.select("plant_id", "common_name")) == [
        (1, 'Rose "Peace" red')
    ]


def test_publish_overwrites_daily_file_unless_write_fails(spark, tmp_path):
    files = summary_files.SummaryFiles(spark, str(tmp_path))
    files.publish(
        summaries(
            spark, [{"plant_id": n, "summary_date": day(n % 3)} for n in range(6)]
        )
    )
    files.publish(summaries(spark, [{"plant_id": 7}]), days=[day(2)])
    failing_col = F.raise_error("made-up failure").cast("long")
    with pytest.raises(PySparkException):
        files.publish(
            summaries(spark, [{}]).repartition(2).withColumn("plant_id", failing_col)
        )
    assert_same_rows(
        files.read().select("summary_date", "plant_id"),
        [(DAY, 7), (day(1), 1), (day(1), 4)],
    )
    actual_paths = sorted(
        str(path.relative_to(tmp_path))
        for path in tmp_path.rglob("[!.]*")
        if path.is_file()
    )
    assert actual_paths == [
        f"2026/03/{day_of_month}/summary.csv" for day_of_month in (10, 11, 12)
    ]


def test_scan_reads_only_valid_date_paths(spark, tmp_path):
    bad_paths = [
        "2026/02/30/summary.csv",
        "2026/3/9/summary.csv",
        f"{TODAYS_FILE}.bak",
        f"drafts/{TODAYS_FILE}",
    ]
    bad_paths += [
        f"{TODAYS_FILE}/old",
        f"../{TODAYS_FILE}",
        f"/{TODAYS_FILE}",
        f"./{TODAYS_FILE}",
        "2026",
        "",
        "x" * 300,
    ]
    lines_df = create_df(
        spark,
        ARCHIVE_LINES,
        [(n, path, VALID_ROW) for n, path in enumerate([*bad_paths, TODAYS_FILE])],
    )
    root = tmp_path / "root"
    summary_files.write_dump_as_files(lines_df, str(root))
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    assert collect_rows(summary_files.scan(spark, str(root)).select("file_path")) == [
        (TODAYS_FILE,)
    ]


def test_refresh_overwrites_only_partitions_with_valid_lines(spark, store, tmp_path):
    store.archive.replace(
        summaries(spark, [{"plant_id": 7}, {"summary_date": day(1), "plant_id": 7}])
    )
    write(tmp_path, TODAYS_FILE, VALID_ROW)
    write(tmp_path, "2026/03/11/summary.csv", HEADER, "torn")
    write(tmp_path, "2026/03/12/summary.csv", VALID_ROW)
    metrics = catalogue.catalogue_files(store, str(tmp_path)).require_success().figures
    assert (metrics["added"], metrics["replaced"]) == ([day(2)], [DAY])
    assert (
        catalogue.catalogue_files(store, str(tmp_path))
        .require_success()
        .figures["summary_rows"]
        == 0
    )
    assert_same_rows(
        store.archive.read().select("summary_date", "plant_id"),
        [(DAY, 1), (day(1), 7), (day(2), 1)],
    )

    write(tmp_path, "2026/03/11/summary.csv", HEADER, VALID_ROW)
    assert catalogue.catalogue_files(store, str(tmp_path)).require_success().figures[
        "replaced"
    ] == [day(1)]
    assert store.malformed_lines.read().isEmpty()


def test_export_round_trips_through_read_and_scan(spark, tmp_path):
    rows = [
        {"common_name": ' a,"b"\\ ', "avg_moisture": 12345678.25},
        {"plant_id": None},
        {"summary_date": day(-1)},
    ]
    report = catalogue.export_day(
        summaries(spark, rows), DAY, str(tmp_path), first_day=DAY, today=day(1)
    )
    assert report.require_success().figures["path"] == str(tmp_path / TODAYS_FILE)
    expected = [
        (1, ' a,"b"\\ ', "", None, 12345678.25, None, None),
        (None, "", "", None, None, None, None),
    ]
    assert_same_rows(
        summary_files.SummaryFiles(spark, str(tmp_path)).read().drop("summary_date"),
        expected,
    )
    assert_same_rows(
        summary_files.select_valid_rows(summary_files.scan(spark, str(tmp_path))).drop(
            "summary_date"
        ),
        expected,
    )


def test_export_in_parts_writes_multiple_files_and_never_overwrites(spark, tmp_path):
    df = summaries(
        spark,
        [{"plant_id": n, "common_name": ' a,"b"\\ '} for n in [*range(50), 7, None]],
    )
    options = {
        "root": str(tmp_path),
        "first_day": DAY,
        "today": day(2),
        "in_parts": True,
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for export_date in (DAY, day(1)):
            catalogue.export_day(df, export_date, **options).require_success()
    part_files = list((tmp_path / TODAYS_FILE).glob("part-*"))
    assert len(part_files) > 1 and {
        part.read_text().splitlines()[0] for part in part_files
    } == {HEADER}
    assert isinstance(
        catalogue.export_day(df.limit(1), DAY, **options).error, FileExistsError
    )
    columns = ["summary_date", "plant_id", "common_name"]
    actual_df = summary_files.SummaryFiles(spark, str(tmp_path)).read([DAY, day(1)])
    assert_same_rows(actual_df.select(columns), df.select(columns))


@pytest.mark.parametrize("offset", [-1, 1])
def test_export_rejects_dates_outside_archive_range(spark, tmp_path, offset):
    report = catalogue.export_day(
        summaries(spark, []), day(offset), str(tmp_path), first_day=DAY, today=day(1)
    )
    assert isinstance(report.error, ValueError) and not any(tmp_path.iterdir())
