import pytest


@pytest.fixture
def small_batches(spark):
    """Split even tiny inputs across multiple tasks and Arrow batches."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
