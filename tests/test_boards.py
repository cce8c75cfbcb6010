from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import assert_same_rows, create_df
from tickboard.errors import ConstraintViolation
from tickboard.operators import board
from tickboard.schemas import BOARD, REPORT
from tickboard.settings import EVERY_MINUTE, HOURLY
from tickboard.sources.boards import Board, read_board, read_database_board
from tickboard.sources.exports import CsvReport

ONE, TWO = Decimal(1), Decimal(2)
EXISTING_ROWS = [("A", ONE, "0.000%"), ("B", ONE, "0.000%")]
VALID_ROWS = [
    ("B", TWO, "100.000%"),
    ("0123456789", Decimal("-99999.99999"), "99999.999%"),
]
INVALID_ROWS_BY_RULE = {
    "rate_too_large": [("A", Decimal("100000"), "0.000%")],
    "change_too_long": [("D", ONE, "100000.000%")],
    "pair_too_long": [("0123456789X", ONE, "0.000%")],
    "null_field": [("E", None, "0.000%")],
    "repeated_pair": [("F", ONE, "0.000%"), ("F", TWO, "0.000%")],
}
MIXED_ROWS = VALID_ROWS + [
    row for rows in INVALID_ROWS_BY_RULE.values() for row in rows
]


def test_reports_each_constraint_violation(spark):
    violations_df = board.find_violations(create_df(spark, MIXED_ROWS, REPORT)).select(
        "ccy_couple", "rule_name"
    )
    assert_same_rows(
        violations_df,
        [(rows[0][0], rule) for rule, rows in INVALID_ROWS_BY_RULE.items()],
    )


def test_refresh_upserts_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    for _ in range(2):
        target = Board(spark, str(tmp_path)).seed(
            create_df(spark, EXISTING_ROWS, BOARD)
        )
        target.deliver(create_df(spark, MIXED_ROWS, REPORT))
        assert_same_rows(
            read_board(spark, str(tmp_path)), [EXISTING_ROWS[0], *VALID_ROWS]
        )
        assert_same_rows(
            target.refused().select("rule_name"),
            [(rule,) for rule in INVALID_ROWS_BY_RULE],
        )


def test_strict_refresh_raises_on_violation_and_leaves_board_unchanged(spark, tmp_path):
    target = Board(spark, str(tmp_path), strict=True).seed(
        create_df(spark, EXISTING_ROWS, BOARD)
    )
    with pytest.raises(ConstraintViolation):
        target.deliver(create_df(spark, MIXED_ROWS, REPORT))
    assert_same_rows(read_board(spark, str(tmp_path)), EXISTING_ROWS)


def test_first_refresh_creates_board(spark, tmp_path):
    Board(spark, str(tmp_path / "new"), strict=True).deliver(
        create_df(spark, VALID_ROWS, REPORT)
    )
    assert_same_rows(read_board(spark, str(tmp_path / "new")), VALID_ROWS)


def test_reads_board_from_jdbc_table(spark):
    # Use an in-memory database embedded in Spark's process, so no port is opened.
    url = "jdbc:derby:memory:boards;create=true"
    create_df(spark, EXISTING_ROWS, BOARD).toDF(
        "CCY_COUPLE", "RATE", "CHANGE"
    ).write.jdbc(url, "board")
    result_df = read_database_board(spark, url, "board")
    assert result_df.dtypes == create_df(spark, [], BOARD).dtypes
    assert_same_rows(result_df, EXISTING_ROWS)


@pytest.mark.parametrize(
    ("cadence", "name", "header"),
    [
        (HOURLY, "currency_rates.csv", "ccy_couple,rate,change\n"),
        (EVERY_MINUTE, "300_currency_couples.csv", "currency_pair,rate,change\n"),
    ],
)
def test_csv_report_overwrites_previous_file(spark, tmp_path, cadence, name, header):
    target = CsvReport(spark, str(tmp_path), cadence)
    target.deliver(
        create_df(
            spark, [(" A ", Decimal("0.00001"), "-0.250%"), ("", TWO, "N/A")], REPORT
        )
    )
    expected = f"{header} A ,0.00001,-0.250%\n,2.00000,N/A\n"
    assert Path(target.path).read_bytes() == expected.encode()
    target.deliver(create_df(spark, [], REPORT))
    assert Path(target.path).read_bytes() == header.encode()
    assert [path.name for path in tmp_path.glob("[!.]*")] == [name]


def test_edge_case_pairs_round_trip_through_csv_report(spark, tmp_path):
    pairs = [
        "",
        " A",
        "A ",
        "A,B",
        '"',
        'A"B',
        "A\\",
        "A\nB",
        "A\rB",
        "#A",
        "ＡＢ",
        "ccy_couple",
    ]
    rows = [(pair, ONE, "0.000%") for pair in pairs]
    target = CsvReport(spark, str(tmp_path), HOURLY)
    target.deliver(create_df(spark, rows, REPORT))
    assert_same_rows(target.read(), rows)


def test_repeated_rejection_is_stored_once(spark, tmp_path):
    report_df = spark.sql(
        "SELECT 'A' AS ccy_couple, 100000.00000 AS rate, '0.000%' AS change"
    )
    for _ in range(2):
        Board(spark, str(tmp_path)).deliver(report_df)
    assert len(list((tmp_path / "refused").iterdir())) == 1
