from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CLOSE,
    DAY,
    assert_same_rows,
    deliver,
    create_df,
    generate_uniform_ticks,
    tick,
)
from tickboard.errors import ConcurrentWrite
from tickboard.schemas import TICK
from tickboard.sources import small_folders
from tickboard.sources import table as tables
from tickboard.sources.files import HadoopPath
from tickboard.sources.log import SegmentLog
from tickboard.sources.spans import TimeRanges
from tickboard.sources.table import Table
from tickboard.sources.ticks import stream_ticks, open_tick_table
from tickboard.streaming.clean_quotes import CleanQuotes
from tickboard.streaming.minute_bars import MinuteBars

TICKS = [
    tick(1, 0, "A", 1),
    tick(2, DAY, "A", 2),
    tick(3, None, "A", 3),
    tick(4, -CLOSE - 1, "A", 4),
]


@pytest.fixture
def table(spark, tmp_path):
    tick_table = open_tick_table(spark, str(tmp_path))
    tick_table.replace(create_df(spark, TICKS), origin="test")
    return tick_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = open_tick_table(spark, str(tmp_path / "missing"))
    assert not missing_table.exists and missing_table.read().collect() == []


def test_rows_and_metadata_persist_after_reopening(spark, tmp_path, table):
    table.append(create_df(spark, [tick(5, 0, "B", 5)]), batch_id=3)
    reopened = open_tick_table(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [*TICKS, tick(5, 0, "B", 5)])
    assert reopened.partitions == {date(2024, 2, 20), date(2024, 2, 21), None}
    assert reopened.notes["origin"] == "test"
    assert reopened.has_batch(3) and not reopened.has_batch(4)


def test_partition_overwrite_preserves_other_files_and_earlier_snapshots(spark, table):
    snapshot_df = table.read()
    replacement_df = create_df(spark, [tick(9, 5, "B", 9)])
    table.replace(replacement_df, TimeRanges.of(replacement_df, "event_time"))
    assert_same_rows(table.read(), [*TICKS[1:], tick(9, 5, "B", 9)])
    assert len(set(table.read().inputFiles()) - set(snapshot_df.inputFiles())) == 1
    assert_same_rows(snapshot_df, TICKS)


def test_failed_write_is_rolled_back(spark, tmp_path, table):
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            table.read().withColumn("currency_pair", F.raise_error("disk on fire"))
        )
    assert_same_rows(open_tick_table(spark, str(tmp_path)).read(), TICKS)
    assert [path.name for path in tmp_path.iterdir()] == ["version=0000000001"]


def test_stale_writer_raises_concurrent_write(spark, tmp_path, table):
    open_tick_table(spark, str(tmp_path)).replace(create_df(spark, TICKS[:1]))
    with pytest.raises(ConcurrentWrite):
        table.append(create_df(spark, TICKS))
    assert_same_rows(open_tick_table(spark, str(tmp_path)).read(), TICKS[:1])


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    df = create_df(spark, TICKS[:1])
    Table(spark, str(tmp_path), TICK).replace(df)
    writer = Table(spark, str(tmp_path), TICK)
    for _ in range(4):
        writer.replace(df)
    assert sorted(int(path.name[-2:]) for path in tmp_path.iterdir()) == [1, 2, 4, 5]
    for _ in range(3):
        writer.append(df)
    assert writer.read().count() == 4


def test_later_commits_detect_concurrent_write_without_listing_versions(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 0)
    concurrent_writer = open_tick_table(spark, str(tmp_path))
    df = create_df(spark, TICKS[:1])
    concurrent_writer.replace(df)
    monkeypatch.delattr(HadoopPath, "highest_number")
    for _ in range(2):
        concurrent_writer.replace(df)
    with pytest.raises(ConcurrentWrite):
        table.append(df)


def test_superseded_folders_are_listed(spark, tmp_path, table):
    table.replace(create_df(spark, TICKS[:1]), TimeRanges(((CLOSE, CLOSE),)))
    assert table.superseded_folders() == [
        f"{tmp_path}/version=0000000001/day=2024-02-20"
    ]


def test_source_rewrite_fails_stream_before_double_counting(spark, tmp_path):
    tick_table = open_tick_table(spark, f"{tmp_path}/ticks")
    job = MinuteBars(spark, f"{tmp_path}/bars")
    tick_table.append(create_df(spark, TICKS[:1]))
    tick_stream = stream_ticks(spark, f"{tmp_path}/ticks")
    job.drain(tick_stream)
    tick_table.replace(create_df(spark, TICKS[:1]))
    with pytest.raises(Exception, match="has been rewritten"):
        job.drain(tick_stream)
    assert [bar.n_ticks for bar in job.read().collect()] == [1]


def test_compaction_does_not_duplicate_or_drop_streamed_ticks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(small_folders, "MERGED_AT_ONCE", 3)
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 0)
    path = f"{tmp_path}/ticks"
    ticks = [tick(n, n, "A", n + 1) for n in range(6)]
    writer = open_tick_table(spark, path)
    early_job = MinuteBars(spark, f"{tmp_path}/early")
    for batch_id, row in enumerate(ticks):
        writer.append(create_df(spark, [row]), batch_id=batch_id)
        if batch_id == 1:
            early_job.drain(stream_ticks(spark, path))

    reopened = open_tick_table(spark, path)
    assert_same_rows(reopened.read(), ticks)
    assert len(reopened.read().inputFiles()) == 2
    assert reopened.has_batch(5) and reopened.superseded_folders() == []
    for job in (early_job, MinuteBars(spark, f"{tmp_path}/late")):
        assert (
            sum(bar.n_ticks for bar in job.drain(stream_ticks(spark, path)).collect())
            == 6
        )


def test_compaction_resumes_after_restarts_and_crashes(
    spark, tmp_path, monkeypatch, despite_crashes
):
    monkeypatch.setattr(small_folders, "MERGED_AT_ONCE", 2)
    ticks = [tick(1, 0, "A", 1), tick(2, 1, "A", 2)]
    CleanQuotes(spark, str(tmp_path)).absorb(create_df(spark, ticks[:1]), 0)
    despite_crashes(
        lambda: CleanQuotes(spark, str(tmp_path)).absorb(create_df(spark, ticks), 1)
    )
    stored_df = open_tick_table(spark, f"{tmp_path}/quotes").read()
    assert_same_rows(stored_df, ticks)
    assert len(stored_df.inputFiles()) == 1


def test_compaction_bounds_daily_folder_count_and_write_amplification():
    folder_sizes = {}
    rewritten_bytes = 0
    n_batches = 17_280
    batch_bytes = 20_000
    for batch_id in range(n_batches):
        folder_sizes[f"appended {batch_id}"] = batch_bytes
        compacted_bytes = sum(
            map(
                folder_sizes.pop,
                small_folders.select_folders_to_compact(
                    folder_sizes, lambda _: "one day"
                ),
            )
        )
        rewritten_bytes += compacted_bytes
        if 0 < compacted_bytes < small_folders.SMALL_BYTES:
            folder_sizes[f"merged {batch_id}"] = compacted_bytes
        assert len(folder_sizes) <= 48
    assert rewritten_bytes <= 3 * n_batches * batch_bytes


def test_large_folders_are_not_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(small_folders, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(tables, "SMALL_BYTES", 100)
    writer = Table(spark, str(tmp_path), TICK)
    for _ in range(2):
        writer.append(create_df(spark, TICKS))
    assert writer.version == 2


def test_log_append_is_idempotent_per_segment(spark, tmp_path):
    log = SegmentLog(spark, str(tmp_path / "log"), TICK)
    assert log.read().collect() == []
    for segment in (0, 1, 1):
        log.append(create_df(spark, TICKS), segment)
    log.extend(create_df(spark, TICKS))
    assert log.last_segment() == 2
    assert_same_rows(
        log.read_numbered(), [(*row, n) for row in TICKS for n in range(3)]
    )


def test_table_cannot_be_created_over_unversioned_files(spark, tmp_path):
    deliver(tmp_path, TICKS)
    with pytest.raises(ValueError, match="holds other data"):
        open_tick_table(spark, str(tmp_path)).append(create_df(spark, TICKS))


def test_rewritten_table_cannot_be_streamed(spark, tmp_path, table):
    table.append(create_df(spark, [tick(5, 0, "B", 5)]))
    assert stream_ticks(spark, str(tmp_path)).isStreaming
    table.replace(create_df(spark, TICKS))
    with pytest.raises(ValueError, match="rewritten"):
        stream_ticks(spark, str(tmp_path))


def test_copy_repartitions_to_avoid_small_files(spark, tmp_path):
    round_robin_time = F.col("event_id") % 10 * DAY + CLOSE
    ticks_df = generate_uniform_ticks(spark, 2_000).withColumn(
        "event_time", round_robin_time
    )
    target_table = open_tick_table(spark, str(tmp_path))
    target_table.copy_from(ticks_df)
    assert_same_rows(target_table.read(), ticks_df)
    assert len(target_table.read().inputFiles()) < 20


def test_monotonic_ids_and_timestamps_compress_well(spark, tmp_path):
    ticks_df = generate_uniform_ticks(spark)
    target_table = open_tick_table(spark, str(tmp_path))
    target_table.copy_from(ticks_df)
    assert_same_rows(target_table.read(), ticks_df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 4 * ticks_df.count()
    )


@pytest.mark.parametrize(
    "configured, most_bytes", [("1g", 16 * 2**20), ("2MB", 2 * 2**20)]
)
def test_copy_caps_input_split_size(spark, tmp_path, configured, most_bytes):
    source_path = str(tmp_path / "source")
    target_table = open_tick_table(spark, str(tmp_path / "copy"))
    padding_columns = [
        F.xxhash64("event_id", F.lit(n)).alias(f"ballast_{n}") for n in range(12)
    ]
    generate_uniform_ticks(spark).select("*", *padding_columns).coalesce(
        1
    ).write.parquet(source_path)
    split_size_df = spark.read.parquet(source_path).withColumn(
        "rate", F.col("_metadata.file_block_length")
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", configured)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        target_table.copy_from(split_size_df)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == configured
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert tuple(target_table.read().agg(F.count("*"), F.max("rate")).first()) == (
        200_000,
        most_bytes,
    )
