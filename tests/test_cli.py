"""End-to-end CLI tests covering a store's daily workflow."""

import json
from pathlib import Path

import pytest

from loamlake.cli import main
from loamlake.jobs.poll import FIRST_BLOCK_SIZE
from loamlake.sources.store import Store
from loamlake.sources.table import Table
from tests.building import readings
from tests.comparing import collect_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args: object, status: int = 0) -> dict:
        assert (
            main(
                [
                    "--store",
                    str(tmp_path / "store"),
                    "--today",
                    "2026-03-11",
                    *map(str, args),
                ]
            )
            == status
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_poll_archive_publish_and_export(spark, tmp_path, run):
    # Stub the endpoint with files: two plants, then errors for the rest of the poller's first block.
    endpoint = tmp_path / "endpoint"
    endpoint.mkdir()
    base_payload = {"name": "Fern", "temperature": 20, "recording_taken": "2026-03-10"}
    for n in range(1, FIRST_BLOCK_SIZE + 1):
        payload = {**base_payload, "plant_id": n, "soil_moisture": 15 * n}
        (endpoint / str(n)).write_text(
            json.dumps(payload if n <= 2 else {"error": "none"})
        )

    run("init")
    poll_metrics = run("poll", f"{endpoint.as_uri()}/{{plant_id}}")
    assert (poll_metrics["readings"], poll_metrics["rejected_responses"]) == (2, 50)
    assert run("audit")["violations"] == {}
    assert run("archive")["readings_purged"] == 2
    assert run("catalogue")["added"] == ["2026-03-10"]
    assert run("dashboard", tmp_path / "serving")["critical_yesterday"] == 1
    assert Path(run("export", "2026-03-10", tmp_path / "exports")["path"]).is_file()
    assert run("publish", "--corrections", tmp_path / "exports")["summary_rows"] == 2
    assert not list((tmp_path / "store" / "readings").rglob("*.parquet"))

    Store.at(spark, str(tmp_path / "store")).register_views()
    assert collect_rows(
        spark.sql("SELECT sum(avg_moisture) FROM archive JOIN plants USING (plant_id)")
    ) == [(45.0,)]


def test_failed_job_reports_error_and_exits_with_status_one(tmp_path, run):
    assert (
        "can be exported"
        in run("export", "2026-03-11", tmp_path / "exports", status=1)["error"]
    )
    assert "PATH_NOT_FOUND" in run("ingest", tmp_path / "nowhere", status=1)["error"]


def test_stream_once_processes_available_files_and_exits(spark, tmp_path, run):
    readings(spark, [{"moisture": 50}, {"moisture": 5}]).write.parquet(
        str(tmp_path / "landing")
    )
    output_dir = run("stream", "latest-state", tmp_path / "landing", "--once")["folder"]
    assert collect_rows(
        Table.open(spark, f"{output_dir}/latest_state").read().select("health_status")
    ) == [("Critical",)]
