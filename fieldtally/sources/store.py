"""A folder of Parquet tables, optionally registered in a catalog.

Tables are plain partitioned Parquet with merge-on-read updates. A change leaves the base files untouched: it writes
the added rows and deleted record ids once to the hidden ``_changes`` folder, and is committed by updating the table's
small state file. Reads apply the changes to the base rows, and :meth:`Store.compact` merges them into the base files.

An interrupted write leaves either the old content or a table that raises on read, and can be retried.
Each table supports one writer at a time.
"""

import dataclasses
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Literal, Self
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.types import StructType

from fieldtally.operators.joins import lookup_join
from fieldtally.sources import files
from fieldtally.sources.catalog import CatalogEntry
from fieldtally.sources.scratch import scratch_path
from fieldtally.tables import (
    GENERAL_PAYMENTS,
    INT,
    SHORT_NAMES,
    TEXT,
    Table,
    build_schema,
)

SESSION_CATALOG = "spark_catalog"
# Auto-compaction requires both this many changes and this ratio of change bytes to table bytes, so the amortized
# cost of a change stays proportional to its size.
COMPACT_AT_CHANGES = 50
COMPACTION_THRESHOLD = 0.2

CommitMarker = int | str


@dataclass(frozen=True)
class TableState:
    """Table metadata persisted in the state file.

    ``changes`` are numbered from 1. ``removing`` lists those that delete records, and ``clearing`` pairs a partition
    value with a change that truncated it. ``marks`` holds writers' commit markers, such as a stream's last batch id.
    """

    version: int = 0
    unfinished: Literal["", "write", "copy", "rewrite"] = ""
    changes: int = 0
    removing: list[int] = field(default_factory=list)
    clearing: list[tuple[int, int]] = field(default_factory=list)
    marks: dict[str, CommitMarker] = field(default_factory=dict)
    catalog: str | None = None

    def not_cleared(self, table: Table) -> str:
        """Return a SQL predicate that excludes rows whose partition was truncated by a later change."""
        predicates = (
            f"({table.partition_by} <=> {value:d} AND change < {change:d})"
            for value, change in self.clearing
        )
        return f"NOT ({' OR '.join(predicates) or 'false'})"


@dataclass(frozen=True)
class Store:
    """Reads and writes the tables under ``folder``, each stored as a file or directory named ``<name>.parquet``.

    If ``catalog`` is set, written tables are also registered as ``<catalog>.<namespace>.<name>`` for SQL access.
    """

    spark: SparkSession
    folder: str
    catalog: str | None = None
    _being_replaced: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def for_output(
        cls, spark: SparkSession, target: str | None, catalog: str | None = None
    ) -> Self:
        """Return the store at ``target``, or a new one in scratch space for a dry run."""
        return cls(spark, target or scratch_path(spark, "output"), catalog)

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def is_complete(self, *tables: Table) -> bool:
        """Return whether all tables are fully written. Interrupted rewrites lose no data and are completed first."""
        for table in tables:
            self.finish_rewrite(table)
        return all(
            self.exists(table) and not self.state(table).unfinished for table in tables
        )

    def state(self, table: Table) -> TableState:
        return TableState(**files.read_state(self.spark, self._work_folder(table)))

    def create_if_absent(self, *tables: Table) -> None:
        """Create any missing tables as empty tables so that they can be read."""
        for table in tables:
            self.finish_rewrite(table)
            files.make_folder(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema and all changes applied. Raise if it is partially written."""
        state = self.state(table)
        if state.unfinished and table.name not in self._being_replaced:
            raise RuntimeError(
                f"A job that writes {self.path(table)} is running or was stopped; if so, run it again"
            )
        df = self._read(table, self.path(table))
        if not state.changes:
            return df
        added = self._read_changes(
            table, "added", table.schema, list(range(1, state.changes + 1))
        )
        df = (
            df.withColumn("change", lit(0))
            .unionByName(added)
            .filter(state.not_cleared(table))
        )
        if state.removing:
            removed = self._read_changes(
                table, "removed", build_schema(record_id=TEXT), state.removing
            )
            latest_deletes = removed.groupBy("record_id").agg(
                F.max("change").alias("removed_by")
            )
            df = lookup_join(df, latest_deletes, ["record_id"], "left").filter(
                "change >= coalesce(removed_by, 0)"
            )
        return df.select(*table.columns)

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key assigned, or 0. Scan the table only if no change has recorded it."""
        self.finish_rewrite(table)
        marks = self.state(table).marks
        return (
            marks["last_key"]
            if "last_key" in marks
            else _get_max_key(table, self.read(table))
        )

    def replace(self, table: Table, df: DataFrame, **marks: CommitMarker) -> DataFrame:
        """Overwrite the table with ``df``, cast to the declared schema, and return the table as read back."""
        if self._is_read_by(table, df):
            self._rewrite(table, df, marks)
        else:
            with self.replacing(table, **marks):
                _build_writer(table, df).save(self.path(table))
        return self._read(table, self.path(table))

    @contextmanager
    def replacing(self, *tables: Table, **marks: CommitMarker) -> Iterator[None]:
        """Make related tables unavailable to other readers until the block has overwritten all of them."""
        tables = [table for table in tables if table.name not in self._being_replaced]
        for table in tables:
            self._publish(table, TableState(unfinished="write"))
        self._being_replaced.update(table.name for table in tables)
        try:
            yield
        finally:
            self._being_replaced.difference_update(table.name for table in tables)
        for table in tables:
            self._publish(table, TableState(marks=marks))

    def start_from(self, table: Table, source: Self) -> None:
        """Initialize a table for updates by copying it from ``source``, unless an earlier run has stored it here."""
        self.finish_rewrite(table)
        if not self.exists(table) or self.state(table).unfinished == "copy":
            self._publish(table, TableState(unfinished="copy"))
            _build_writer(table, source.read(table)).save(self.path(table))
            self._publish(table, TableState())

    def change(
        self,
        table: Table,
        add: DataFrame,
        remove: DataFrame | None = None,
        clear: int | None = None,
        **marks: CommitMarker,
    ) -> None:
        """Atomically ``remove`` rows by record id, ``clear`` a partition, ``add`` rows and set ``marks``.

        This is a no-op if the given markers are already committed, so a stream can safely replay its last batch.
        """
        if not self.is_complete(table) or not files.is_folder(
            self.spark, self.path(table)
        ):
            raise ValueError(
                f"{self.path(table)} must be a completely written folder to be changed"
            )
        state = self.state(table)
        if marks and marks.items() <= state.marks.items():
            return
        change_id = state.changes + 1
        added_path, removed_path = (
            f"{self._changes_folder(table)}/{subdir}/change={change_id}"
            for subdir in ("added", "removed")
        )
        _build_writer(table, add).save(added_path)
        if remove is not None:
            remove.select("record_id").write.mode("overwrite").parquet(removed_path)
            state.removing.append(change_id)
        if clear is not None:
            state.clearing.append((clear, change_id))
        if table.key:
            marks["last_key"] = max(
                self.last_key(table), _get_max_key(table, self._read(table, added_path))
            )
        self._publish(
            table,
            dataclasses.replace(state, changes=change_id, marks=state.marks | marks),
        )
        if (
            change_id >= COMPACT_AT_CHANGES
            and self._changed_share(table) >= COMPACTION_THRESHOLD
        ):
            self.compact(table)

    def compact(self, table: Table) -> None:
        """Merge the changes into the base files. This invalidates DataFrames previously read from the table."""
        self.finish_rewrite(table)
        state = self.state(table)
        if state.changes:
            self._rewrite(
                table,
                self.read(table).hint("rebalance", *table.partitions),
                state.marks,
            )

    def finish_rewrite(self, table: Table) -> None:
        """Complete any pending rewrite by overwriting the table with its staged rows."""
        state = self.state(table)
        if state.unfinished == "rewrite":
            _build_writer(
                table, self._read(table, self._staging_folder(table, state.version))
            ).save(self.path(table))
            self._publish(table, TableState(marks=state.marks))

    def _rewrite(
        self, table: Table, df: DataFrame, marks: dict[str, CommitMarker]
    ) -> None:
        """Overwrite a table with rows derived from it, staging them first so an interruption cannot lose data."""
        staging_path = self._staging_folder(table, self.state(table).version + 1)
        _conform_to_schema(table, df).write.mode("overwrite").parquet(staging_path)
        self._publish(table, TableState(unfinished="rewrite", marks=marks))
        self.finish_rewrite(table)
        file_system, hadoop_path = files.hadoop_path(self.spark, staging_path)
        file_system.delete(hadoop_path, True)

    def _publish(self, table: Table, state: TableState) -> None:
        """Commit ``state`` and sync the table's entry in the configured or previously recorded catalog."""
        state = dataclasses.replace(
            state, catalog=self.catalog or self.state(table).catalog
        )
        files.write_state(
            self.spark, self._work_folder(table), dataclasses.asdict(state)
        )
        if not (state.catalog and table.namespace):
            return
        entry = CatalogEntry(
            self.spark,
            state.catalog,
            table,
            files.qualify_path(self.spark, self.path(table)),
        )
        if state.unfinished:
            entry.withdraw()
        elif entry.withdraw(even_if_elsewhere=bool(self.catalog)):
            if state.changes:
                entry.enter_as_view(
                    state.changes, state.removing, state.not_cleared(table)
                )
            else:
                entry.enter_as_table()

    def _read(self, table: Table, path: str) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(path).to(table.schema)

    def _read_changes(
        self, table: Table, subdir: str, schema: StructType, change_ids: list[int]
    ) -> DataFrame:
        folder = f"{self._changes_folder(table)}/{subdir}"
        reader = self.spark.read.schema(build_schema(*schema, change=INT)).option(
            "basePath", folder
        )
        return reader.parquet(
            *(f"{folder}/change={change_id}" for change_id in change_ids)
        )

    def _is_read_by(self, table: Table, df: DataFrame) -> bool:
        if not self.exists(table):
            return False
        table_path = urlparse(files.qualify_path(self.spark, self.path(table))).path
        return any(
            f"{unquote(urlparse(uri).path)}/".startswith(f"{table_path}/")
            for uri in df.inputFiles()
        )

    def _changed_share(self, table: Table) -> float:
        return files.size(self.spark, self._changes_folder(table)) / max(
            files.size(self.spark, self.path(table)), 1
        )

    def _changes_folder(self, table: Table) -> str:
        return f"{self.path(table)}/_changes"

    def _work_folder(self, table: Table) -> str:
        return f"{self.folder}/work/{table.name}"

    def _staging_folder(self, table: Table, version: int) -> str:
        return f"{self._work_folder(table)}/staged-{version}"


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from ``folder`` and return them in the given order."""
    store = Store(spark, folder)
    return [store.read(table) for table in tables]


def read_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published disclosures from ``folder`` and apply the library's short column names."""
    return Store(spark, folder).read(GENERAL_PAYMENTS).withColumnsRenamed(SHORT_NAMES)


def _get_max_key(table: Table, df: DataFrame) -> int:
    return df.agg(zeroifnull(F.max(table.key))).first()[0]


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    return df.select(*table.columns).to(table.schema)


def _build_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    """Build an overwrite-mode writer with the table's layout. Sort within partitions to avoid a shuffle."""
    conformed = _conform_to_schema(table, df)
    if table.sort_by:
        conformed = conformed.sortWithinPartitions(*table.partitions, *table.sort_by)
    writer = (
        conformed.write.format("parquet")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    return writer.partitionBy(*table.partitions) if table.partitions else writer
