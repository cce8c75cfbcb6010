"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
import time
from collections import defaultdict, namedtuple
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tickboard.schemas import TICK
from tickboard.sources.dataset import TABLE_SCHEMAS

# The default close: 2024-02-20 17:00 in New York.
CLOSE = 1_708_466_400_000
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000

Tick = namedtuple("Tick", TICK.names)


def tick(event_id, offset_ms, pair, rate) -> Tick:
    """Build a tick whose event time is ``offset_ms`` from the default close."""
    event_time = None if offset_ms is None else CLOSE + offset_ms
    return Tick(
        event_id, event_time, pair, None if rate is None else Decimal(str(rate))
    )


def to_utc_datetime(epoch_ms: int) -> datetime:
    return datetime.fromtimestamp(epoch_ms / 1000, timezone.utc)


def arrow(rows, schema) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema=TICK) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema), schema)


def write_dataset(data_dir: Path, **tables) -> str:
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def deliver(directory: Path, rows, schema=TICK) -> None:
    """Atomically add a Parquet file to ``directory``, ordered after the existing files."""
    directory.mkdir(exist_ok=True)
    file_count = len(list(directory.iterdir()))
    staging_path = directory / "_draft"
    pq.write_table(arrow(rows, schema), staging_path)
    os.utime(staging_path, (time.time() + file_count,) * 2)
    staging_path.rename(directory / f"{file_count:04d}.parquet")


def write_csv(
    path: Path, lines, header: str = "event_id,event_time,ccy_couple,rate"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in [header, *lines]).encode())


def csv_line(row: Tick) -> str:
    rate = None if row.rate is None else f"{row.rate:.15f}"
    return ",".join(
        "\\N" if field is None else str(field) for field in (*row[:3], rate)
    )


def read_dataset_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def read_dataset_ticks(data_dir: str) -> list[Tick]:
    return [Tick(*row) for row in read_dataset_rows(data_dir, "ticks")]


def group_ticks_by_pair(
    ticks, rate_filter=lambda rate: rate != 0
) -> dict[str, list[Tick]]:
    """Group ticks by pair, oldest first, dropping any that have nulls or fail ``rate_filter``."""
    ticks_by_pair = defaultdict(list)
    valid_ticks = [row for row in ticks if None not in row and rate_filter(row.rate)]
    for row in sorted(valid_ticks, key=lambda row: (row.event_time, row.event_id)):
        ticks_by_pair[row.currency_pair].append(row)
    return ticks_by_pair


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 2e-9) -> None:
    """Assert that rows match in any order: floats within ``tolerance``, other values exactly."""

    def sort_rows(result):
        def sort_key(row):
            return repr([None if isinstance(value, float) else value for value in row])

        return sorted(map(normalise_decimals, collect_rows(result)), key=sort_key)

    def normalise_decimals(row):
        return tuple(
            value.normalize() if isinstance(value, Decimal) else value for value in row
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def wait_until(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def measure_shuffle_bytes(spark, job) -> int:
    """Return the total size of the shuffle files that ``job()`` writes in a local session."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_block_manager.localDirsString()))

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    with ThreadPoolExecutor(1) as pool:
        future, is_done = pool.submit(job), False
        # Poll during the job: Spark may delete one step's shuffle files while the next is running.
        while not is_done:
            is_done = bool(wait([future], timeout=0.02).done)
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
    future.result()
    return sum(file_sizes.values())


def generate_uniform_ticks(spark, n_ticks: int = 200_000) -> DataFrame:
    """Generate ten ticks per second for one pair, starting at the default close with event id 0."""
    return spark.range(n_ticks).selectExpr(
        "id AS event_id",
        f"{CLOSE} + id * 100 AS event_time",
        "'A' AS currency_pair",
        "CAST(1 + pmod(hash(id), 1000) / 1000 AS decimal(20,10)) AS rate",
    )


def measure_single_shuffle_bytes(df: DataFrame) -> int:
    """Return the number of bytes written by a single shuffle of ``df``."""
    return measure_shuffle_bytes(df.sparkSession, df.repartition("event_id").toArrow)
