"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import json
from contextlib import suppress

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getFileStatus(jvm_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding the hidden ones that Spark also ignores."""
    file_system, jvm_path = hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in file_system.listStatus(jvm_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return ""
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_state(spark: SparkSession, folder: str) -> dict:
    """Return the latest fully written state in ``folder``, including its ``version`` (0 if no state exists)."""
    states = [{"version": 0}]
    for slot in range(2):
        with suppress(json.JSONDecodeError):
            states.append(
                json.loads(read_text_file(spark, f"{folder}/state-{slot}.json"))
            )
    return max(states, key=lambda state: state["version"])


def write_state(spark: SparkSession, folder: str, state: dict) -> None:
    """Write state to two alternating files, so a partial write preserves the previous state on any file system."""
    version = read_state(spark, folder)["version"] + 1
    write_note(
        spark,
        f"{folder}/state-{version % 2}.json",
        json.dumps({**state, "version": version}),
    )
