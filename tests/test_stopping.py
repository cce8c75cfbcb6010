"""Tests for stopping a streaming query during a micro-batch."""

import threading

import pytest
from pyspark.errors import StreamingQueryException

from tickboard.streaming.runner import NO_DELAY_INTERVAL, running, start_stream


@pytest.fixture
def beats(spark):
    return spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )


@pytest.fixture
def jvm_errors(spark):
    java = spark._jvm.java
    original = java.lang.System.err
    captured = java.io.ByteArrayOutputStream()
    java.lang.System.setErr(java.io.PrintStream(captured, True))
    yield captured
    java.lang.System.setErr(original)


def test_stop_is_clean_and_interrupted_batch_is_replayed(
    spark, beats, tmp_path, jvm_errors
):
    batch_started = threading.Semaphore(0)
    batch_ids = []

    def process_batch(_batch_df, batch_id):
        batch_ids.append(batch_id)
        batch_started.release()
        spark._jvm.java.lang.Thread.sleep(60_000)

    for _ in range(2):
        with running(
            start_stream(beats, process_batch, str(tmp_path), NO_DELAY_INTERVAL)
        ) as query:
            assert batch_started.acquire(timeout=60)
        assert query.exception() is None
        assert jvm_errors.toString().count("Exception in thread") == 0
    assert batch_ids == [0, 0]


def test_batch_error_propagates_from_running_query(beats, tmp_path):
    def process_batch(*_):
        raise OSError("disk on fire")

    with running(
        start_stream(beats, process_batch, str(tmp_path), NO_DELAY_INTERVAL)
    ) as query:
        with pytest.raises(StreamingQueryException, match="disk on fire"):
            query.awaitTermination(60)
