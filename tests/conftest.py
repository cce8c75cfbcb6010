import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_feed import write_edge_case_dataset
from tests.support import write_dataset
from tickboard.session import build_session
from tickboard.sources.files import HadoopPath


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone, since results must not depend on the session zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickboard tests", "local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def despite_crashes(monkeypatch):
    """Retry a job until it succeeds, injecting a crash right after write N on attempt N."""
    original_rename = HadoopPath.rename

    def run(job):
        for crash_after in count(1):
            writes = count(1)

            def rename_and_maybe_crash(
                *args, writes=writes, crash_after=crash_after, **kwargs
            ):
                original_rename(*args, **kwargs)
                if next(writes) == crash_after:
                    raise OSError("simulated crash")

            with monkeypatch.context() as patch:
                patch.setattr(HadoopPath, "rename", rename_and_maybe_crash)
                try:
                    result = job()
                except (OSError, StreamingQueryException) as error:
                    assert "simulated crash" in str(error)
                else:
                    assert crash_after > 1, "the job wrote nothing"
                    return result

    return run
