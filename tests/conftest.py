import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from ridegauge.runtime import BROADCAST_BYTES, JOIN_SALTS, ROWS_PER_KEY, build_session
from tests.awkward_data import write_edge_case_extracts

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a fractional-hour UTC offset to catch time zone dependencies.

    Failed tasks are retried, as they would be on a cluster.
    """
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        # Hundreds of tiny jobs run faster without the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session with broadcasting disabled and a low hot-key threshold."""
    session = spark.newSession()
    for limit, value in {BROADCAST_BYTES: 0, JOIN_SALTS: 3, ROWS_PER_KEY: 40}.items():
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the paths passed to batch Parquet reads. Each one triggers a full file listing."""
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        read_paths.extend(paths)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return read_paths


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_extracts(output_dir)
    return str(output_dir)
