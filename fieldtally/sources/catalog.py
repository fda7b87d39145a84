"""Catalog registration that makes stored tables queryable from Spark SQL."""

import logging
import posixpath
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from fieldtally.sources import files
from fieldtally.sources.scratch import scratch_prefix
from fieldtally.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogEntry:
    """External table or view ``<catalog>.<namespace>.<name>`` over the qualified ``path``. Never manages the files."""

    spark: SparkSession
    catalog: str
    table: Table
    path: str

    @property
    def name(self) -> str:
        return f"{self.catalog}.{self.table.namespace}.{self.table.name}"

    def withdraw(self, even_if_elsewhere: bool = False) -> bool:
        """Drop the table or view if it points to this path, and return whether the name is now available.

        With ``even_if_elsewhere``, also drop one that points to another location. An entry with a scratch
        path never drops a table or view outside scratch storage.
        """
        if not self.spark.catalog.tableExists(self.name):
            return True
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        source = metadata.get("View Text") or unquote(
            metadata.get("Location", "")
        ).replace(":///", ":/")
        if self.path not in source and not even_if_elsewhere:
            return False
        scratch_path_prefix = scratch_prefix(self.spark)
        if (
            scratch_path_prefix
            and scratch_path_prefix in self.path
            and scratch_path_prefix not in source
        ):
            log.warning(
                "%s is in use, so this trial run leaves it as it is. Name a target to replace it.",
                self.name,
            )
            return False
        self.spark.sql(
            f"DROP {'VIEW' if 'View Text' in metadata else 'TABLE'} {self.name}"
        )
        return True

    def enter_as_table(self) -> None:
        self._create_namespace()
        partition_clause = (
            f"PARTITIONED BY ({self.table.partition_by})"
            if self.table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.table.schema.toDDL()}) USING parquet {partition_clause} LOCATION :path",
            args={"path": self.path},
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(self.name)

    def enter_as_view(
        self, latest_change_id: int, delete_change_ids: list[int], row_filter: str
    ) -> None:
        """Create a view that merges the base table with its changes, using the same logic as ``Store.read``."""
        self._create_namespace()
        columns = ", ".join(self.table.columns)
        change_ids_sql = ", ".join(map(str, [0, *delete_change_ids]))
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.table.schema
        )
        data_queries = [
            f"SELECT {', '.join(null_exprs)}, 0 AS change WHERE false",
            *self._select(f"{columns}, 0", ""),
            *self._select(
                f"{columns}, change", "/_changes/added", f"change <= {latest_change_id}"
            ),
        ]
        tombstone_queries = [
            "SELECT '' AS removed_id, 0 AS removed_by WHERE false",
            *self._select(
                "record_id, change",
                "/_changes/removed",
                f"change IN ({change_ids_sql})",
            ),
        ]
        self.spark.sql(
            f"CREATE VIEW {self.name} AS SELECT {columns} FROM ({' UNION ALL '.join(data_queries)}) "
            f"LEFT ANTI JOIN ({' UNION ALL '.join(tombstone_queries)}) ON record_id = removed_id AND change < removed_by "
            f"WHERE {row_filter}"
        )

    def _select(
        self, columns: str, subfolder: str, condition: str = "true"
    ) -> list[str]:
        """Return a list with one SELECT on the directory, or an empty list if it has no files for schema inference."""
        folder = self.path + subfolder
        if (
            files.exists(self.spark, folder)
            and self.spark.read.schema(self.table.schema).parquet(folder).inputFiles()
        ):
            return [
                f"SELECT {columns} FROM parquet.`{folder.replace('`', '``')}` WHERE {condition}"
            ]
        return []

    def _create_namespace(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.catalog}.{self.table.namespace} LOCATION :folder",
            args={
                "folder": f"{posixpath.dirname(self.path)}/{self.table.namespace}.db"
            },
        )
