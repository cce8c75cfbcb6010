"""Tests for tick loading, merging and thinning. CSV data is synthetic; bad lines are intentional."""

import gzip
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.odd_feed import EDGE_CASE_LINES
from tests.support import (
    CLOSE,
    DAY,
    assert_same_rows,
    create_df,
    measure_single_shuffle_bytes,
    collect_rows,
    measure_shuffle_bytes,
    generate_uniform_ticks,
    tick,
    write_csv,
)
from tickboard.errors import ConstraintViolation
from tickboard.jobs.bar_restatement import BarRestatement
from tickboard.jobs.tick_table import (
    load_ticks,
    merge_corrections,
    quarantine_table,
    thin_ticks,
)
from tickboard.operators import joins
from tickboard.operators.bars import minute_bars
from tickboard.operators.closes import get_close_rates
from tickboard.schemas import CSV_LINE
from tickboard.sources.csv_lines import CsvFolder
from tickboard.sources.dataset import read_table, get_table_path
from tickboard.sources.ticks import read_ticks, stream_ticks, open_tick_table


@pytest.fixture
def places(tmp_path):
    return [str(tmp_path / name) for name in ("inbox", "ticks", "quarantine")]


def test_every_line_is_loaded_or_quarantined_with_reasons(spark, tmp_path, places):
    write_csv(tmp_path / "inbox" / "a.csv", EDGE_CASE_LINES)
    write_csv(tmp_path / "inbox" / "b.csv", ["901,1,LATER,1", "905,1,FIRSTGOOD,1"])
    expected = [
        (901, 1_708_466_390_000, 'A,"B', Decimal("1.5")),
        (902, None, None, None),
        (903, -5, "", Decimal("-0.0000000001")),
        (904, 5, "", Decimal("9999999999.9999999999")),
        (905, 1, "FIRSTGOOD", Decimal(1)),
        (910, 5, "𝔸𝔸𝔸𝔸𝔸𝔹𝔹𝔹𝔹𝔹", Decimal(1)),
        (2**63 - 1, 5, "AAABBB", Decimal(1)),
    ]
    for _ in range(2):
        assert_same_rows(load_ticks(spark, *places), expected)
    rejected = quarantine_table(spark, places[2]).read().collect()
    reasons = {line.line_text: line.rules for line in rejected}
    assert len(rejected) == len(EDGE_CASE_LINES) + 2 - len(expected)
    assert reasons[""] == reasons['1,2,"AAA,BBB"'] == ["field_count"]
    assert reasons[",,,"] == ["bad_id", "bad_time", "bad_rate"]
    assert (
        reasons["907, 5,AAABBB,+1"]
        == reasons["908,5.0,AAABBB,1e3"]
        == ["bad_time", "bad_rate"]
    )
    assert reasons["901,1,LATER,1"] == ["repeated_id"]
    assert len(reasons["\\N,soon,MUCH_TOO_LONG_A_PAIR,--"]) == 4


def test_strict_load_writes_nothing_on_constraint_violation(spark, tmp_path, places):
    write_csv(tmp_path / "inbox" / "a.csv", ["1,1,A,1", "1,2,A,2"])
    with pytest.raises(ConstraintViolation, match="a.csv, line 3: repeated_id"):
        load_ticks(spark, *places, strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["inbox"]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "long one+%.csv": [f"line {n}" for n in range(5_000)],
        "day/2.csv": ["", "x"],
    }
    for name, lines in files.items():
        write_csv(tmp_path / name, lines, header="header")
    files["zipped.csv.gz"] = ["y"]
    (tmp_path / "zipped.csv.gz").write_bytes(gzip.compress(b"header\ny"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
    try:
        csv_source = CsvFolder(spark, str(tmp_path))
        assert csv_source.scan().select("file_block_start").distinct().count() > 10
        actual = collect_rows(csv_source.numbered(csv_source.scan()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(["header", *lines], start=1)
    ]
    assert_same_rows(actual, expected)


def test_merge_upserts_across_partitions_and_is_idempotent(spark, places):
    _, ticks_path, quarantine_path = places
    stored_ticks = [tick(1, 0, "A", 1), tick(2, None, "A", 2), tick(3, 5 * DAY, "A", 3)]
    open_tick_table(spark, ticks_path).replace(create_df(spark, stored_ticks))
    files_before = set(read_ticks(spark, ticks_path).inputFiles())
    csv_lines = [
        "header",
        "1,5,A,9",
        f"1,{CLOSE + DAY},A,1",
        f"2,{CLOSE},A,2",
        "4,\\N,B,4",
        "oops",
    ]
    lines_df = create_df(
        spark, [("f", n, text) for n, text in enumerate(csv_lines, start=1)], CSV_LINE
    )

    outcomes_df = merge_corrections(lines_df, ticks_path, quarantine_path)
    assert_same_rows(outcomes_df, [(1, "updated"), (2, "updated"), (4, "inserted")])
    merged_table = open_tick_table(spark, ticks_path)
    expected = [
        tick(1, DAY, "A", 1),
        tick(2, 0, "A", 2),
        stored_ticks[2],
        tick(4, None, "B", 4),
    ]
    assert_same_rows(merged_table.read(), expected)
    assert len(files_before & set(merged_table.read().inputFiles())) == 1

    rerun_df = merge_corrections(lines_df, ticks_path, quarantine_path)
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    assert open_tick_table(spark, ticks_path).version == merged_table.version
    assert quarantine_table(spark, quarantine_path).read().count() == 1


def test_in_place_thinning_preserves_close_rates_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    ticks_df = read_table(spark, odd_dir, "ticks")
    path = str(tmp_path / "ticks")
    open_tick_table(spark, path).replace(ticks_df)
    thinned_df = thin_ticks(spark, path)
    assert thinned_df.count() < ticks_df.count()
    assert_same_rows(
        thinned_df, thin_ticks(spark, get_table_path(odd_dir, "ticks"), f"{path}-copy")
    )
    assert_same_rows(get_close_rates(thinned_df), get_close_rates(ticks_df))
    assert_same_rows(thin_ticks(spark, path), thinned_df)


def test_unversioned_files_cannot_be_thinned_in_place(spark, odd_dir):
    with pytest.raises(ValueError, match="separate target"):
        thin_ticks(spark, get_table_path(odd_dir, "ticks"))


def test_table_remains_streamable_after_repeated_loads(spark, tmp_path, places):
    for name, line in [("a", "1,1,A,1"), ("a", "1,1,A,1"), ("b", "2,\\N,A,2")]:
        write_csv(tmp_path / "inbox" / f"{name}.csv", [line])
        loaded_df = load_ticks(spark, *places)
    assert loaded_df.count() == open_tick_table(spark, places[1]).version == 2
    assert stream_ticks(spark, places[1]).isStreaming


def test_bars_are_restated_exactly_once_despite_crashes(
    spark, tmp_path, places, despite_crashes
):
    input_dir, ticks_path, output_dir = places
    stored_ticks = [
        tick(n, offset_ms, "A", n)
        for n, offset_ms in enumerate([0, 1, DAY, 9 * DAY], start=1)
    ]
    open_tick_table(spark, ticks_path).replace(create_df(spark, stored_ticks))
    write_csv(
        tmp_path / "inbox" / "a.csv", [f"2,{CLOSE + 1},A,0", f"3,{CLOSE},B,3", "oops"]
    )
    expected = [
        ("A", CLOSE, "changed", 1, 2),
        ("B", CLOSE, "added", 1, None),
        ("A", CLOSE + DAY, "removed", None, 1),
    ]
    despite_crashes(
        lambda: BarRestatement(spark, ticks_path, output_dir).run(input_dir)
    )
    job = BarRestatement(spark, ticks_path, output_dir)
    columns = ["currency_pair", "bar_start", "outcome", "n_ticks", "old_n_ticks"]
    assert_same_rows(job.run(input_dir).select(*columns), expected)
    assert job.bars.version == 2 and job.bars.read().count() == 3


def test_large_merge_does_not_shuffle_unchanged_ticks(spark, places, monkeypatch):
    _, ticks_path, quarantine_path = places
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    stored_df = generate_uniform_ticks(spark)
    event_ids = range(0, 220_000, 200)
    open_tick_table(spark, ticks_path).replace(stored_df)
    lines_df = create_df(
        spark, [("f", n + 2, f"{n},{CLOSE},B,5") for n in event_ids], CSV_LINE
    )

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merge_corrections(lines_df, ticks_path, quarantine_path)
    )
    assert shuffle_bytes < measure_single_shuffle_bytes(stored_df) / 4
    expected = collect_rows(stored_df.filter("event_id % 200 != 0")) + [
        tick(n, 0, "B", 5) for n in event_ids
    ]
    assert_same_rows(read_ticks(spark, ticks_path), expected)


def test_incoming_ticks_are_shuffled_once_for_classification(spark, places):
    _, ticks_path, quarantine_path = places
    stored_df = generate_uniform_ticks(spark)
    open_tick_table(spark, ticks_path).replace(stored_df)
    lines_df = stored_df.selectExpr(
        "'f' AS file_name", "event_id + 2 AS line_no", "concat_ws(',', *) AS line_text"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: merge_corrections(lines_df, ticks_path, quarantine_path)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The bound covers the incoming ticks (with their file positions) and the matching stored ticks.
    assert shuffle_bytes < 2.8 * measure_single_shuffle_bytes(stored_df)
    assert open_tick_table(spark, ticks_path).version == 1


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 10_000])
def test_only_restated_bars_are_shuffled_on_write(
    spark, tmp_path, places, monkeypatch, broadcast_bytes
):
    input_dir, ticks_path, output_dir = places
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    one_tick_per_bar_df = generate_uniform_ticks(spark).withColumn(
        "currency_pair", F.expr("string(event_id % 600)")
    )
    open_tick_table(spark, ticks_path).replace(one_tick_per_bar_df)
    job = BarRestatement(spark, ticks_path, output_dir)
    write_csv(tmp_path / "inbox" / "a.csv", [])
    initial_shuffle_bytes = measure_shuffle_bytes(spark, lambda: job.run(input_dir))

    pair_corrections = [f"{n},{CLOSE + 100 * n},B,5" for n in range(300)]
    rate_corrections = [f"{n},{CLOSE + 100 * n},{n},5" for n in range(300, 500)]
    write_csv(tmp_path / "inbox" / "b.csv", pair_corrections + rate_corrections)
    restatement_shuffle_bytes = measure_shuffle_bytes(spark, lambda: job.run(input_dir))
    assert restatement_shuffle_bytes < initial_shuffle_bytes / 2
    outcome_counts_df = job.run(input_dir).groupBy("outcome").count()
    assert_same_rows(
        outcome_counts_df, [("added", 1), ("changed", 200), ("removed", 300)]
    )
    assert_same_rows(job.bars.read(), minute_bars(read_ticks(spark, ticks_path)))
