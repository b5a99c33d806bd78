import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.builders import build_arrow_table
from tickloom.session import build_session
from tickloom.sources.store import Store
from tickloom.sources.tables import read_stream


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The default manager spawns several shell processes for each local checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        # Use a time zone with DST, far from the exchange's, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that adds a Parquet file to a streaming source and returns the streaming DataFrame."""

    def append_file(source, rows, files_per_batch=None):
        source_dir = tmp_path / "inbox" / source
        source_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(source_dir.iterdir()))
        pq.write_table(
            build_arrow_table(source, rows), source_dir / f"{file_index}.parquet"
        )
        # Spark processes files in modification time order, so each file needs a distinct mtime.
        os.utime(source_dir / f"{file_index}.parquet", (10**9 + file_index,) * 2)
        return read_stream(spark, str(source_dir), source, files_per_batch)

    return append_file


@pytest.fixture
def deliver(arrive):
    """Return a function that appends rows to a job's source and waits for the job to process them."""
    return lambda job, rows: job.catch_up(arrive(job.source, rows)).result()


@pytest.fixture(scope="module")
def run_side_by_side(request):
    """Run a function in a thread pool for each ``name`` parameter of the module's selected tests.

    Small Spark jobs are dominated by query planning, so this saves minutes. The runner returns futures keyed by name.
    """

    def run(case_fn):
        tests = [
            item for item in request.session.items if item.module is request.module
        ]
        names = [
            test.callspec.params["name"]
            for test in tests
            if "name" in test.fixturenames
        ]
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(case_fn, name) for name in names}

    return run


@pytest.fixture
def configure(spark):
    """Override Spark configuration values for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
