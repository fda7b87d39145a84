"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from fieldtally.session import build_session, settings
from fieldtally.warehouse.seeds import company_seed, geography_seed
from tests.awkward import EdgeCaseTableGenerator
from tests.support import CLUSTER_LIKE_SETTINGS, physical_plan

# Test jobs are too short to benefit from the optimizing JIT compiler or a concurrent garbage collector.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {SHORT_JOB_JVM_OPTIONS}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("awkward")
    EdgeCaseTableGenerator(1).write(path, rows=1_200)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("empty")
    EdgeCaseTableGenerator(1).write(path, rows=0)
    return str(path)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield each dataset directory, applying cluster-like settings for the edge-case dataset."""
    with settings(spark, CLUSTER_LIKE_SETTINGS if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def companies(spark: SparkSession) -> DataFrame:
    return company_seed(spark)


@pytest.fixture
def geography(spark: SparkSession) -> DataFrame:
    return geography_seed(spark)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every intermediate DataFrame that a job writes."""
    plans, original_write = [], DataFrame.write

    def capture_plan(df: DataFrame):
        plans.append(physical_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    return plans
