"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldtally.session import settings
from fieldtally.sources.files import hadoop_path, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are not read after materialization, so they can be deleted immediately to free disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Matches master URLs whose tasks run in the driver process, which excludes "local-cluster".
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*])?")

_scoped_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("made_in_scope")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fieldtally-", ignore_cleanup_errors=True)


def scratch_prefix(spark: SparkSession) -> str | None:
    """Return the prefix shared by all scratch paths, or None on a cluster with no checkpoint directory configured."""
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir and _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        base_dir = f"file:{Path(_get_local_temp_dir().name).resolve()}"
    return f"{qualify_path(spark, base_dir)}/fieldtally-" if base_dir else None


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted when the enclosing :func:`scratch_scope`, or else the application, exits."""
    prefix = scratch_prefix(spark)
    if prefix is None:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    path = f"{prefix}{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"
    if (cleanup_paths := _scoped_paths.get(None)) is not None:
        cleanup_paths.append((spark, path))
    else:
        file_system, jvm_path = hadoop_path(spark, path)
        file_system.mkdirs(jvm_path)
        file_system.deleteOnExit(jvm_path)
    return f"{path}/data"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage and freezes nondeterministic values. It also gives the optimizer accurate
    size statistics, which determine whether a downstream join can broadcast the result.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch paths created within this scope.

    DataFrames backed by these paths are unusable afterwards, so write or display results before exiting.
    """
    cleanup_paths = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for spark, path in cleanup_paths:
            file_system, jvm_path = hadoop_path(spark, path)
            file_system.delete(jvm_path, True)
