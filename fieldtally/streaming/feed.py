"""A streaming file source and helpers for running queries over it."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldtally.sources.files import read_text_file
from fieldtally.sources.scratch import scratch_scope
from fieldtally.sources.store import Store
from fieldtally.tables import Table

# State grows with the data, so it is kept off-heap in RocksDB unless the session config overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet files recursively from ``folder``. Files must arrive fully written.

    ``files_per_batch`` caps the size of a micro-batch; remaining files wait for the next. ``every`` is the trigger
    interval, such as ``"10 minutes"``. If unset, the query processes all available files and stops, which suits
    scheduled runs. ``partitions`` is the number of state partitions and is fixed when a query first starts.
    """

    folder: str
    files_per_batch: int = 1_000
    every: str | None = None
    partitions: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.schema)
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        ).parquet(self.folder)

    def start(
        self,
        rows: DataFrame,
        store: Store,
        name: str,
        write_batch: Callable[[DataFrame, str], object],
        mode: Literal["append", "update", "complete"] = "append",
    ) -> StreamingQuery:
        """Start the query ``name``, or resume it from its checkpoint.

        ``write_batch`` receives each micro-batch and an id that stays unique even if the query is restarted with a
        new checkpoint. It must be idempotent, because a batch can be replayed.
        """
        spark = rows.sparkSession
        checkpoint = f"{store.folder}/checkpoints/{name}"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = json.loads(read_text_file(spark, f"{checkpoint}/metadata"))["id"]
            with scratch_scope():
                write_batch(batch, f"{query_id}/{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with _override_settings(spark, settings):
            return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
