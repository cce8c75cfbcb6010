"""End-to-end tests of the application entry points, from input files to output files."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    DAY,
    assert_same_rows,
    csv_line,
    deliver,
    create_df,
    tick,
    wait_until,
    write_csv,
)
from tickboard import cli
from tickboard.jobs.applications import LiveService, Workspace
from tickboard.jobs.reports import start_scheduled_report
from tickboard.schemas import BOARD, LOOKUP
from tickboard.settings import EVERY_MINUTE, HOURLY
from tickboard.sources.boards import read_board
from tickboard.sources.exports import CsvReport
from tickboard.sources.ticks import read_ticks, stream_ticks
from tickboard.streaming.next_quotes import NextQuotesJob
from tickboard.streaming.runner import running

TICKS = [tick(1, -1_000, "AAABBB", 2), tick(2, 60_000, "AAABBB", "2.5")]
LATER_TICK = tick(3, 120_000, "AAABBB", 3)
EXPECTED_CSV_LINE = "AAABBB,2.50000,25.000%\n"
EXPECTED_VIEW = [{"ccy_couple": "AAABBB", "rate": 2.5, "change": "25.000%"}]


@pytest.fixture
def run(spark, tmp_path):
    """Write the input ticks and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    write_csv(tmp_path / "inbox" / "quotes.csv", map(csv_line, TICKS))
    deliver(tmp_path / "arrivals", TICKS)

    def run_command(command):
        args = cli.build_parser().parse_args(
            command.replace("@", f"{tmp_path}/").split()
        )
        args.run(spark, args)

    return run_command


def read_exported_view(path):
    return json.loads(Path(path).read_text()) if Path(path).exists() else None


def test_load_and_hourly_jobs_end_to_end(spark, tmp_path, run, capsys):
    run("load @inbox @ticks @quarantine --strict")
    run("hourly-csv @ticks @out --once")
    assert (
        (tmp_path / "out" / HOURLY.report_file).read_text().endswith(EXPECTED_CSV_LINE)
    )
    run("hourly-csv @ticks @out --once --close 2024-02-20T22:01 --zone UTC")
    assert (tmp_path / "out" / HOURLY.report_file).read_text().endswith(",0.000%\n")

    write_csv(tmp_path / "corrections" / "late.csv", [csv_line(LATER_TICK)])
    run("merge @corrections @ticks @quarantine")
    run("hourly-board @ticks @board --once")
    run("show-board @board")
    assert "|3.00000|50.000%|" in capsys.readouterr().out
    run("thin @ticks --keep-days 0")
    assert read_ticks(spark, str(tmp_path / "ticks")).count() == 3


def test_ingest_minute_jobs_and_topic_end_to_end(spark, tmp_path, run):
    run("ingest @inbox @feed --once")
    run("minute-csv @feed/ticks @out --once")
    assert (
        (tmp_path / "out" / EVERY_MINUTE.report_file)
        .read_text()
        .endswith(EXPECTED_CSV_LINE)
    )
    run("minute-board @feed/ticks @board --once")
    run("publish @board @topic --once")
    run("consume @topic @view --once")
    assert read_exported_view(tmp_path / "view" / "live_view.json") == EXPECTED_VIEW
    for name, job_type in cli.TOPIC_STREAMS.items():
        run(f"monitor {name} @topic @{name} --once")
        assert job_type(spark, str(tmp_path / name)).read().count() > 0
    for _ in range(2):
        run("live-board @board @topic @together --once --from-newest")
        assert (
            read_exported_view(tmp_path / "together" / "live_view.json")
            == EXPECTED_VIEW
        )


def test_batch_application_recovers_from_crash_at_any_stage(
    spark, tmp_path, run, despite_crashes
):
    despite_crashes(lambda: run("batch @inbox @out"))
    workspace = Workspace(spark, str(tmp_path / "out"))
    assert_same_rows(read_ticks(spark, workspace.ticks_path), TICKS)
    for cadence in (HOURLY, EVERY_MINUTE):
        header = f"{cadence.pair_header},rate,change\n"
        assert (
            Path(workspace.report(cadence).path).read_text()
            == header + EXPECTED_CSV_LINE
        )
        assert_same_rows(
            workspace.board(cadence).read(), workspace.report(cadence).read()
        )


def test_full_pipeline_recovers_from_crash_at_any_stage(
    spark, tmp_path, run, despite_crashes
):
    workspace = Workspace(spark, str(tmp_path / "out"))
    existing_rows = [("AAABBB", Decimal(1), "1.000%"), ("QUIET", Decimal(7), "N/A")]
    workspace.board(EVERY_MINUTE).seed(create_df(spark, existing_rows, BOARD))
    despite_crashes(lambda: run("files-to-view @inbox @out"))
    unchanged_row = {"ccy_couple": "QUIET", "rate": 7.0, "change": "N/A"}
    assert read_exported_view(workspace.view().export_path) == [
        unchanged_row,
        *EXPECTED_VIEW,
    ]


def test_streaming_jobs_derived_tables_and_named_queries_write_rows(
    spark, small_dir, tmp_path, run
):
    for name, job_type in cli.TICK_STREAMS.items():
        run(f"track {name} @arrivals @{name} --once")
        assert job_type(spark, str(tmp_path / name)).read().count() > 0
    for name in cli.DERIVED_TABLES:
        run(f"derive {name} @arrivals @{name}")
        assert spark.read.parquet(str(tmp_path / name)).count() > 0
    deliver(
        tmp_path / "lookups", [(7, TICKS[1].event_time - 5, "AAABBB", None)], LOOKUP
    )
    run("price-requests @lookups @arrivals @prices --once")
    assert NextQuotesJob(spark, str(tmp_path / "prices")).read().first().wait_ms == 5
    run(f"query rate_change_report {small_dir} --output @report")
    assert spark.read.parquet(str(tmp_path / "report")).count() > 0


def test_rolling_report_on_monday_uses_friday_close(tmp_path, run):
    later_ticks = [tick(7, 3 * DAY, "AAABBB", 4), tick(8, 6 * DAY - 1, "AAABBB", 5)]
    write_csv(tmp_path / "inbox" / "later.csv", map(csv_line, later_ticks))
    run("load @inbox @ticks @quarantine")
    run("hourly-csv @ticks @out --once --rolling")
    assert (
        (tmp_path / "out" / HOURLY.report_file)
        .read_text()
        .endswith(",5.00000,25.000%\n")
    )


def test_saved_model_scores_unseen_ticks(spark, small_dir, tmp_path, run):
    deliver(tmp_path / "new", [tick(n, n, "A", 2 if n == 9 else 1) for n in range(20)])
    run(
        f"train-screen {small_dir}/ticks.parquet {small_dir}/tick_reviews.parquet @model.json"
    )
    run("score-ticks @new @model.json @scores")
    flagged_df = spark.read.parquet(str(tmp_path / "scores")).filter("score > 0.5")
    assert_same_rows(flagged_df.select("event_id"), [(9,)])


def test_scheduled_report_includes_ticks_written_since_last_run(spark, tmp_path):
    deliver(tmp_path / "ticks", TICKS)
    target = CsvReport(spark, str(tmp_path), HOURLY)
    with running(
        start_scheduled_report(spark, str(tmp_path / "ticks"), target, every="1 second")
    ):
        wait_until(lambda: target.exists)
        assert Path(target.path).read_text().endswith(EXPECTED_CSV_LINE)
        deliver(tmp_path / "ticks", [LATER_TICK])
        wait_until(lambda: Path(target.path).read_text().endswith("50.000%\n"))


def test_live_service_propagates_new_ticks_to_view_on_schedule(spark, tmp_path):
    (tmp_path / "ticks").mkdir()
    workspace = Workspace(spark, str(tmp_path / "out"))
    export_path = workspace.view().export_path
    service = LiveService(stream_ticks(spark, str(tmp_path / "ticks")), workspace)
    with service.running(refresh_every="1 second", poll_every="1 second") as queries:
        deliver(tmp_path / "ticks", TICKS)
        wait_until(lambda: read_exported_view(export_path) == EXPECTED_VIEW)
        deliver(tmp_path / "ticks", [LATER_TICK])
        wait_until(
            lambda: read_exported_view(export_path)
            == [{**EXPECTED_VIEW[0], "rate": 3.0, "change": "50.000%"}]
        )
    assert len(queries) == 3 and not any(query.isActive for query in queries)
    assert (
        read_board(spark, workspace.board(EVERY_MINUTE).path).first().change
        == "50.000%"
    )
