import os
from contextlib import contextmanager

import pytest

from rollbook import build_session
from rollbook.sources.formats import FileFormat
from tests.support import CLUSTER_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "2g",
        # The suite runs thousands of tiny Spark jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn300m"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "1",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the dataset directory for end-to-end query tests. Set ``TEST_TABLES`` to use a sibling directory."""
    return f"{data_root}/{os.environ.get('TEST_TABLES', 'sf0.01')}"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def like_a_cluster(spark):
    original_conf = {name: spark.conf.get(name) for name in CLUSTER_SETTINGS}
    for name, value in CLUSTER_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def failing_write(monkeypatch):
    """Return a context manager in which writes to paths containing a substring fail after writing their data files."""
    original_write = FileFormat.write

    @contextmanager
    def inject_write_failure(path_substring):
        def write_then_fail(file_format, df, path, split_by=None):
            if path_substring not in path:
                return original_write(file_format, df, path, split_by)
            writer_without_marker = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer_without_marker.save(path, file_format.name, mode="append")
            raise OSError("write failed on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="write failed on purpose"
        ):
            patch.setattr(FileFormat, "write", write_then_fail)
            yield

    return inject_write_failure
