"""Streaming results must not depend on micro-batch boundaries or on when a job is restarted."""

import json
import random
import time
from pathlib import Path

import pytest

from tests.support import (
    CLOSE,
    DAY,
    assert_same_rows,
    deliver,
    create_df,
    to_utc_datetime,
    run_sql,
    read_dataset_rows,
    tick,
    write_csv,
    write_dataset,
)
from tickboard.operators.gate import with_view_position
from tickboard.operators.report import rate_change_report
from tickboard.plans import load_plan_sql, streams, topic, with_shared_relations
from tickboard.schemas import LOOKUP, TICK, TOPIC_RECORD
from tickboard.settings import EVERY_MINUTE, ReportSpec
from tickboard.sources.boards import Board
from tickboard.sources.csv_lines import CsvFolder
from tickboard.sources.exports import CsvReport
from tickboard.sources.log import stream_parquet
from tickboard.sources.ticks import stream_ticks
from tickboard.sources.topics import FolderTopic, KafkaTopic
from tickboard.streaming.alerts import MoveAlerts
from tickboard.streaming.clean_quotes import CleanQuotes
from tickboard.streaming.ingest import TickIngestJob
from tickboard.streaming.live_view import LiveView
from tickboard.streaming.minute_bars import MinuteBars
from tickboard.streaming.next_quotes import NextQuotesJob, union_requests_and_ticks
from tickboard.streaming.refresh import start_refresh
from tickboard.streaming.rolling_board import RollingBoard
from tickboard.streaming.runner import await_caught_up, running, start_periodic_action
from tickboard.streaming.sessions import ActiveSessions
from tickboard.streaming.topic_health import TopicHealth


def split_into_thirds(rows):
    return [rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)]


def mostly_in_time_order(rows):
    rng = random.Random(0)
    sort_keys = [row[1] or 0 for row in rows]
    return sorted(
        rows,
        key=lambda row: rng.choice(sort_keys) if rng.random() < 0.02 else row[1] or 0,
    )


def shuffled(rows):
    return random.Random(0).sample(rows, len(rows))


def make_message(offset, pair, rate, change):
    payload = {"ccy_couple": pair, "rate": rate, "change": change}
    return offset, to_utc_datetime(0), json.dumps(payload).encode()


def feed(spark, base_dir, job_type, batches, schema, despite_crashes):
    """Restart the job for each batch, inject crashes during the second, and return the result."""

    def run_job():
        source = stream_parquet(spark, str(base_dir / "in"), schema)
        return job_type(spark, str(base_dir / "out")).drain(source)

    for n, batch in enumerate(batches):
        deliver(base_dir / "in", batch, schema)
        result_df = despite_crashes(run_job) if n == 1 else run_job()
    return result_df


@pytest.mark.parametrize("arrival", [mostly_in_time_order, shuffled])
@pytest.mark.parametrize(
    ("job_type", "plan"),
    [
        (RollingBoard, streams.stream_rolling_board),
        (MinuteBars, streams.stream_minute_bars),
        (ActiveSessions, streams.stream_active_sessions),
    ],
)
def test_tick_streams_match_reference_sql(
    spark, odd_dir, tmp_path, despite_crashes, job_type, plan, arrival
):
    batches = split_into_thirds(arrival(read_dataset_rows(odd_dir, "ticks")))
    result_df = feed(spark, tmp_path, job_type, batches, TICK, despite_crashes)
    assert_same_rows(result_df, run_sql(odd_dir, load_plan_sql(plan)))


def test_quotes_are_deduplicated(spark, odd_dir, tmp_path, despite_crashes):
    ticks = read_dataset_rows(odd_dir, "ticks")
    result_df = feed(
        spark,
        tmp_path,
        CleanQuotes,
        split_into_thirds(shuffled(ticks)),
        TICK,
        despite_crashes,
    )
    expected = run_sql(odd_dir, load_plan_sql(streams.stream_quote_dedup))
    assert_same_rows(result_df.drop("event_id"), expected.drop_columns("event_id"))
    assert set(map(tuple, result_df.select(*TICK.names).collect())) <= set(ticks)


@pytest.mark.parametrize(
    ("job_type", "plan", "arrival"),
    [
        (MoveAlerts, streams.stream_move_alerts, list),
        (MoveAlerts, streams.stream_move_alerts, shuffled),
        (TopicHealth, streams.stream_topic_health, shuffled),
    ],
)
def test_topic_streams_match_reference_sql(
    spark, odd_dir, tmp_path, despite_crashes, job_type, plan, arrival
):
    batches = split_into_thirds(arrival(read_dataset_rows(odd_dir, "rate_messages")))
    result_df = feed(spark, tmp_path, job_type, batches, TOPIC_RECORD, despite_crashes)
    assert_same_rows(result_df, run_sql(odd_dir, load_plan_sql(plan)))


def test_late_message_withdraws_alert_without_duplicates(spark, tmp_path):
    messages = [
        make_message(n, "A", 1, change)
        for n, change in enumerate(["0.600%", "0.700%", "0.000%"])
    ]
    job = MoveAlerts(spark, str(tmp_path))
    for batch_id, batch in enumerate([messages[1:], messages]):
        job.absorb(create_df(spark, batch, TOPIC_RECORD), batch_id)
    assert_same_rows(job.read().select("msg_offset", "band"), [(0, "up"), (2, "flat")])
    stored_df = spark.read.parquet(f"{tmp_path}/alerts")
    expected = [(0, 1, False), (0, 2, False), (1, 0, False), (1, 1, True)]
    assert_same_rows(
        stored_df.select("segment", "msg_offset", "is_withdrawn"), expected
    )


@pytest.mark.parametrize("n_dates", [64, 65, 200])
def test_batch_spanning_many_dates_preserves_midnight_window(spark, tmp_path, n_dates):
    midnight = 20_000 * DAY
    job = TopicHealth(spark, str(tmp_path))
    midnight_batch = [
        (0, to_utc_datetime(midnight - 1), b""),
        (1, to_utc_datetime(midnight), b""),
    ]
    noon_batch = [
        (9 + n, to_utc_datetime(midnight + n * DAY + DAY // 2), b"")
        for n in (-1, *range(1, n_dates))
    ]
    for batch_id, batch in enumerate([midnight_batch, noon_batch]):
        job.absorb(create_df(spark, batch, TOPIC_RECORD), batch_id)
    assert (
        job.read().filter(f"window_start = {midnight - 60_000}").first().n_messages == 2
    )


def test_unrelated_tick_writes_no_result(spark, tmp_path):
    job = NextQuotesJob(spark, str(tmp_path))
    batches = [
        ([(1, CLOSE, "A", None)], [tick(1, 9, "A", 1)]),
        ([], [tick(2, 5, "B", 2)]),
    ]
    for batch_id, (lookups, ticks) in enumerate(batches):
        job.absorb(
            union_requests_and_ticks(
                create_df(spark, lookups, LOOKUP), create_df(spark, ticks)
            ),
            batch_id,
        )
    assert [path.name for path in (tmp_path / "results").iterdir()] == [
        "version=0000000001"
    ]


def test_multi_partition_topic_is_exported_in_timestamp_order(spark, tmp_path):
    # Dummy broker address; no connection is made.
    kafka = KafkaTopic(spark, "broker.invalid:9092", partitions=2)
    metadata_by_pair = {
        "OLDER": (0, 900, to_utc_datetime(1)),
        "NEWER": (1, 3, to_utc_datetime(2)),
    }
    rows = [
        (make_message(0, pair, 1, "")[2], *metadata)
        for pair, metadata in metadata_by_pair.items()
    ]
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    view = LiveView(spark, str(tmp_path), kafka.order)
    view.absorb(kafka.as_records(spark.createDataFrame(rows, schema)), 0)
    exported = json.loads(Path(view.export_path).read_bytes())
    assert [entry["ccy_couple"] for entry in exported] == ["OLDER", "NEWER"]


def test_await_caught_up_returns_when_stream_is_never_idle(spark):
    trigger_times = []
    with running(
        start_periodic_action(
            spark, lambda: trigger_times.append(time.time()), "0 seconds"
        )
    ) as query:
        wait_start = time.time()
        await_caught_up(query)
        assert max(trigger_times) > wait_start


def test_view_updates_only_when_change_label_differs(spark, tmp_path):
    messages = [
        make_message(0, "AAABBB", 10.0, "0.000%"),
        make_message(1, "CCCDDD", 20.0, "0.000%"),
        make_message(2, "AAABBB", 10.0, "0.000%"),
        make_message(3, "AAABBB", 10.1, "1.000%"),
        make_message(4, "AAABBB", 10.00001, "0.000%"),
        make_message(5, "CCCDDD", 20.00001, "0.000%"),
    ]
    assert_same_rows(
        topic.live_view_job(spark, write_dataset(tmp_path, rate_messages=messages)),
        [("CCCDDD", 20.0, "0.000%", 1, 1), ("AAABBB", 10.00001, "0.000%", 4, 2)],
    )


def test_view_of_empty_topic_exports_empty_array(spark, tmp_path):
    view = LiveView(spark, str(tmp_path / "view"))
    view.drain(FolderTopic(spark, str(tmp_path / "topic")).subscribe(view.folder))
    assert json.loads(Path(view.export_path).read_bytes()) == []


def test_consumer_skips_backlog_only_on_first_start(spark, tmp_path):
    folder_topic = FolderTopic(spark, str(tmp_path / "topic"))

    def consume():
        view = LiveView(spark, str(tmp_path / "view"))
        return view.drain(folder_topic.subscribe(view.folder, from_newest=True)).select(
            "ccy_couple"
        )

    folder_topic.mirror(
        create_df(spark, [make_message(0, "BACKLOG", 1, "")], TOPIC_RECORD)
    )
    assert consume().collect() == []
    folder_topic.mirror(
        create_df(spark, [make_message(5, "WHILE_AWAY", 1, "")], TOPIC_RECORD)
    )
    assert_same_rows(consume(), [("WHILE_AWAY",)])


def test_late_tick_merges_sessions_across_date_partitions(
    spark, tmp_path, despite_crashes
):
    midnight = 2 * 3_600_000
    batches = [
        [tick(1, midnight - 40_000, "A", 1), tick(2, midnight + 20_000, "A", 1)],
        [tick(3, midnight - 10_000, "A", 1)],
    ]
    result_df = feed(spark, tmp_path, ActiveSessions, batches, TICK, despite_crashes)
    assert_same_rows(
        result_df, [("A", batches[0][0].event_time, batches[0][1].event_time, 3, False)]
    )


@pytest.mark.parametrize("arrival", [mostly_in_time_order, shuffled])
def test_requests_join_ticks_regardless_of_arrival_order(
    spark, odd_dir, tmp_path, despite_crashes, arrival
):
    def run_job():
        lookup_stream = stream_parquet(spark, str(tmp_path / "lookups"), LOOKUP)
        source = union_requests_and_ticks(
            lookup_stream, stream_ticks(spark, str(tmp_path / "ticks"))
        )
        return NextQuotesJob(spark, str(tmp_path / "out")).drain(source)

    tick_batches = split_into_thirds(arrival(read_dataset_rows(odd_dir, "ticks")))
    lookup_batches = reversed(
        split_into_thirds(arrival(read_dataset_rows(odd_dir, "rate_lookups")))
    )
    for n, (ticks, lookups) in enumerate(zip(tick_batches, lookup_batches)):
        deliver(tmp_path / "ticks", ticks)
        deliver(tmp_path / "lookups", lookups, LOOKUP)
        result_df = despite_crashes(run_job) if n == 1 else run_job()
    assert_same_rows(
        result_df, run_sql(odd_dir, load_plan_sql(streams.stream_lookup_next_quote))
    )


def test_files_are_ingested_exactly_once(spark, odd_dir, tmp_path, despite_crashes):
    csv_source = CsvFolder(spark, str(tmp_path / "in"))
    lines = read_dataset_rows(odd_dir, "tick_lines")

    def ingest():
        job = TickIngestJob(spark, str(tmp_path / "out"), csv_source)
        job.drain(csv_source.watch())
        return job

    file_names = sorted({name for name, _, _ in lines})
    for n, name in enumerate(file_names):
        header, *data_lines = [
            text for file_name, _, text in lines if file_name == name
        ]
        write_csv(tmp_path / "in" / f"{n}.csv", data_lines, header)
        job = despite_crashes(ingest) if n == 1 else ingest()

    valid_lines = run_sql(
        odd_dir, with_shared_relations("SELECT * FROM good_lines")
    ).to_pylist()
    expected_ticks = [
        [line[name] for name in TICK.names]
        for line in valid_lines
        if line["copy_no"] == 1
    ]
    assert_same_rows(job.ticks.read(), expected_ticks)
    assert job.quarantine.read().count() == len(lines) - len(file_names) - len(
        expected_ticks
    )

    def get_expected_counts(name):
        copy_numbers = [
            line["copy_no"] for line in valid_lines if line["file_name"] == name
        ]
        total = sum(file_name == name for file_name, _, _ in lines) - 1
        return (
            total,
            copy_numbers.count(1),
            len(copy_numbers) - copy_numbers.count(1),
            total - len(copy_numbers),
        )

    assert_same_rows(
        job.read(),
        [(f"{n}.csv", *get_expected_counts(name)) for n, name in enumerate(file_names)],
    )


def test_each_refresh_reports_on_all_received_ticks(
    spark, odd_dir, tmp_path, despite_crashes
):
    target = CsvReport(spark, str(tmp_path), EVERY_MINUTE)
    received_ticks = []

    def refresh(spec=ReportSpec()):
        tick_stream = stream_ticks(spark, str(tmp_path / "in"))
        start_refresh(
            tick_stream, target, str(tmp_path / "state"), spec, None
        ).awaitTermination()

    for n, batch in enumerate(
        split_into_thirds(shuffled(read_dataset_rows(odd_dir, "ticks")))
    ):
        deliver(tmp_path / "in", batch)
        received_ticks += batch
        if n == 1:
            despite_crashes(refresh)
        refresh()
        assert_same_rows(
            target.read(), rate_change_report(create_df(spark, received_ticks))
        )

    for other_spec in (ReportSpec(lookback_ms=0), ReportSpec(active_ms=0)):
        refresh(other_spec)
        assert_same_rows(
            target.read(),
            rate_change_report(create_df(spark, received_ticks), other_spec),
        )


def test_board_retains_last_row_of_inactive_pair(spark, tmp_path):
    deliver(
        tmp_path / "in",
        [tick(1, 0, "A", 1), tick(2, 0, "B", 1), tick(3, 5_000, "A", 2)],
    )
    deliver(tmp_path / "in", [tick(4, 90_000, "B", 3)])
    board = Board(spark, str(tmp_path / "board"))
    tick_stream = stream_ticks(spark, str(tmp_path / "in"), files_per_batch=1)
    start_refresh(
        tick_stream, board, str(tmp_path / "state"), every=None
    ).awaitTermination()
    assert_same_rows(board.read().drop("rate"), [("A", "100.000%"), ("B", "200.000%")])
