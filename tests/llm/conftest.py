import random
from collections.abc import Iterator

import pytest

from fieldtally.session import settings
from tests.support import CLUSTER_LIKE_SETTINGS

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(0)


@pytest.fixture
def cluster_like(spark) -> Iterator[None]:
    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture
def tiny_batches(spark) -> Iterator[None]:
    """Reduce the Arrow batch size so that small inputs span multiple batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
