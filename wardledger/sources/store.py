"""Parquet tables with atomic multi-table commits.

Parquet has no transactions, so data files are immutable. Every write goes to a new folder,
``<table>/load_id=<id>``, and a versioned manifest lists the folders that make up each table. A commit
atomically adds the next manifest. A job that fails before committing leaves only folders that no reader sees.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping
from copy import deepcopy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from wardledger.session import create_local_dataframe, run_concurrently
from wardledger.sources.filesystem import Folder

log = logging.getLogger(__name__)

LOAD_ID = "load_id"
_MANIFESTS = "_manifests"


def _new_load_id() -> str:
    return f"w{uuid.uuid4().hex}"


def _manifest_name(version: int) -> str:
    return f"{_MANIFESTS}/{version:010d}.json"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Snapshot:
    """A view of the tables at a committed version (default: latest), isolated from later commits.

    ``state`` is a small JSON object in which jobs record their progress; it is committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: Folder, version: int | None = None):
        self.spark = spark
        self._root = root
        latest = max(
            (
                int(entry.name.removesuffix(".json"))
                for entry in root.entries(_MANIFESTS)
            ),
            default=0,
        )
        if version is not None and not 1 <= version <= latest:
            raise LookupError(
                f"{root.path} has no version {version}; its latest is {latest}."
            )
        self._published = (
            root.read_text(_manifest_name(version or latest)) if latest else "{}"
        )
        manifest = json.loads(self._published)
        self.version: int = manifest.get("version", 0)
        self.state: dict = manifest.get("state", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    @property
    def tables(self) -> list[str]:
        return list(self._tables)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def partition_column(self, table: str) -> str | None:
        return self._tables[table]["partition_by"]

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, relative to its base path."""
        return list(self._tables[table]["folders"])

    def location(self, table: str) -> str:
        """Return the table's base path, which contains every write ever made to it."""
        return f"{self._root.path}/{table}"

    def read(self, table: str, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given folders. Supports partition pruning."""
        if table not in self._tables:
            raise LookupError(
                f"{self._root.path} has no table {table}; it has: {', '.join(self._tables) or 'none'}."
            )
        schema = self.schema(table)
        location = self.location(table)
        paths = [
            f"{location}/{name}"
            for name in (self.folders(table) if folders is None else folders)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", location)
            .parquet(*paths)
            .select(schema.names)
        )


class Draft(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them only after commit."""

    def create(
        self, table: str, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        definition = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": partition_by,
            "folders": [],
        }
        self._tables.setdefault(table, definition)

    def drop(self, table: str) -> None:
        """Drop a table. Its files are retained for readers of earlier snapshots."""
        self._tables.pop(table, None)

    def revert_tables(self, snapshot: Snapshot) -> None:
        """Restore all tables to an earlier snapshot of this store."""
        self._tables = deepcopy(snapshot._tables)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``df``, creating the table if needed."""
        self.point(table, self._write(table, df, partition_by))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            (partial(self.replace, table, df) for table, df in tables.items()),
        )

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append ``df`` to the table, creating the table if needed."""
        self.replace_partitions(table, df, partition_by, values=())

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        values: Collection[str] | None = None,
    ) -> None:
        """Drop the partitions listed in ``values`` (default: those present in ``df``) and append ``df``."""
        new_folders = self._write(table, df, partition_by)
        self.drop_partitions(
            table, set(map(_partition_value, new_folders)) if values is None else values
        )
        self.attach(table, new_folders)

    def drop_partitions(self, table: str, values: Collection[str]) -> None:
        """Drop the partitions with the given values, formatted as they appear in folder names."""
        self.point(
            table,
            [
                folder
                for folder in self.folders(table)
                if _partition_value(folder) not in values
            ],
        )

    def write_aside(self, table: str, df: DataFrame, by: str) -> dict[str, list[str]]:
        """Stage ``df`` in a single pass, partitioned by the ``by`` column, and return the folders for each value.

        The table is unchanged; this or a later transaction can ``point`` it at any of the staged folders.
        """
        load_id = f"{_new_load_id()}-"
        schema = self.schema(table)
        partition_by = self.partition_column(table)
        with_load_id = df.select(
            *(col(field.name).cast(field.dataType) for field in schema),
            concat(lit(load_id), by).alias(LOAD_ID),
        )
        partition_cols = [LOAD_ID, partition_by] if partition_by else [LOAD_ID]
        # Rebalance to avoid every task writing a file into every partition.
        with_load_id.hint("rebalance", *partition_cols).write.parquet(
            self.location(table), mode="append", partitionBy=partition_cols
        )
        prefix = f"{LOAD_ID}={load_id}"
        new_folders = (
            entry.name
            for entry in self._root.entries(table)
            if entry.name.startswith(prefix)
        )
        return {
            folder.removeprefix(prefix): self._leaf_folders(table, folder)
            for folder in new_folders
        }

    def point(self, table: str, folders: Iterable[str]) -> None:
        """Replace the table's folder list with the given existing data folders."""
        self._tables[table]["folders"] = list(folders)

    def attach(self, table: str, folders: Iterable[str]) -> None:
        """Add existing data folders to the table."""
        self.point(table, [*self.folders(table), *folders])

    def _write(self, table: str, df: DataFrame, partition_by: str | None) -> list[str]:
        self.create(table, df.schema, partition_by)
        schema = self.schema(table)
        folder = f"{LOAD_ID}={_new_load_id()}"
        writer = df.select(schema.names).to(schema).write
        writer.parquet(
            f"{self.location(table)}/{folder}", partitionBy=self.partition_column(table)
        )
        return self._leaf_folders(table, folder)

    def _leaf_folders(self, table: str, folder: str) -> list[str]:
        if self.partition_column(table) is None:
            return [folder]
        return [
            f"{folder}/{entry.name}"
            for entry in self._root.entries(f"{table}/{folder}")
        ]

    def _manifest(self, version: int) -> str:
        return json.dumps(
            {"version": version, "state": self.state, "tables": self._tables}
        )

    def save(self) -> None:
        """Write the next manifest if anything has changed. Jobs should call ``Store.publish`` instead."""
        if self._manifest(self.version) != self._published:
            manifest = self._manifest(self.version + 1)
            self._root.make(_MANIFESTS)
            self._root.create_text(_manifest_name(self.version + 1), manifest)
            self.version, self._published = self.version + 1, manifest
            log.info("Published version %d of %s", self.version, self._root.path)


class Store:
    """A folder of versioned tables supporting a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version (default: latest)."""
        return Snapshot(self.spark, self._root, version)

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(table)

    def draft(self) -> Draft:
        """Begin a transaction from the latest committed version."""
        return Draft(self.spark, self._root)

    def publish(self, txn: Draft) -> None:
        """Commit the transaction atomically. This is a no-op if it has no changes.

        Raises FileExistsError if another writer has committed since the transaction began. Simultaneous commits
        are only detected on HDFS; on other file systems the scheduler must serialize writers.
        """
        txn.save()
