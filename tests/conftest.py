import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from roadrisk.session import build_session
from tests import awkward
from tests.support import write_tables

# Scheduling overhead dominates on small tables, so run several jobs concurrently.
CONCURRENT_JOBS = 6

# The optimizing JIT compiler costs more than it saves on thousands of tiny queries.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
    " -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="sample tables within TEST_DATA_DIR"
    )


def pytest_sessionstart():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the sample tables"
        )


@dataclass
class JobResult:
    """A job's return value, with access to the output tables it wrote."""

    spark: SparkSession
    result: pa.Table
    out_dir: Path

    def stored(self, table_name):
        return self.spark.read.parquet(str(self.out_dir / table_name))


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to verify that results do not depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(pytestconfig, tmp_path_factory):
    """Return the directories of the sample, edge-case and empty datasets."""
    return {
        "sample": str(
            Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("sample")
        ),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, folders):
    return folders[request.param]


@pytest.fixture(scope="session")
def started_jobs(request, spark, folders, tmp_path_factory):
    """Submit the selected tests' jobs to a thread pool in test order and yield their futures."""

    def run_job(job, data_dir, out_dir):
        writes_output = "out_dir" in inspect.signature(job).parameters
        result_df = (
            job(spark, data_dir, str(out_dir))
            if writes_output
            else job(spark, data_dir)
        )
        return JobResult(spark, result_df.toArrow(), out_dir)

    job_keys = dict.fromkeys(
        (marker.args[0], folders[item.callspec.params["data_dir"]])
        for item in request.session.items
        if (marker := item.get_closest_marker("job"))
    )
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {
        key: pool.submit(run_job, *key, tmp_path_factory.mktemp("out"))
        for key in job_keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, data_dir, started_jobs):
    return started_jobs[
        request.node.get_closest_marker("job").args[0], data_dir
    ].result()
