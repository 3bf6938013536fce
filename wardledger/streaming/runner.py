"""Streaming file sources and a job runner that commits each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardledger.sources.csv_files import CSV_SUFFIX
from wardledger.sources.filesystem import Folder
from wardledger.sources.store import Draft, Store

# By default Spark ignores files over a week older than the newest it has seen, which would drop late-arriving months.
_UNLIMITED_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream rows from the Parquet files that land in a folder or its subfolders.

    Each micro-batch includes all new files, so a delivery moved in as one subfolder is processed in a single batch.
    """
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE)
        .parquet(folder)
    )


def stream_csv_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``file_name`` of each CSV file that lands in a folder, with one row per part file.

    Only the listing is streamed, because a file's rows cannot be parsed without its header.
    """
    prefix = f"{Folder(spark, folder).path}/"
    listing = spark.readStream.load(
        folder,
        format="binaryFile",
        schema="path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
        recursiveFileLookup=True,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )
    file_name = substring_index(substr("path", lit(len(prefix) + 1)), "/", 1)
    return listing.select(file_name.alias("file_name")).filter(
        col("file_name").endswith(CSV_SUFFIX)
    )


class TableSpec(NamedTuple):
    """Definition of a table that a job creates empty before its first micro-batch."""

    name: str
    schema: StructType | str
    partition_by: str | None = None


@dataclass(frozen=True)
class StreamJob:
    """A source stream, its output tables, a micro-batch handler and an optional ``prepare`` hook run on each start."""

    name: str
    stream: DataFrame
    apply: Callable[[Draft, DataFrame], None]
    tables: Sequence[TableSpec] = ()
    prepare: Callable[[Draft], None] | None = None

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with a trigger interval such as ``"5 minutes"``, or ``availableNow`` by default.

        Spark may replay an interrupted micro-batch. The last applied batch ID is committed with the tables,
        so replays of committed batches are skipped. The streaming checkpoint is kept under the store's path.
        """
        txn = store.draft()
        for table in self.tables:
            txn.create(*table)
        if self.prepare:
            self.prepare(txn)
        store.publish(txn)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            txn = store.draft()
            last_batch_ids = txn.state.setdefault("streams", {})
            if batch_id <= last_batch_ids.get(self.name, -1):
                return
            self.apply(txn, batch_df)
            last_batch_ids[self.name] = batch_id
            store.publish(txn)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.option(
                "checkpointLocation", f"{store.path}/_streams/{self.name}"
            )
            .foreachBatch(commit_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, store: Store) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(store).awaitTermination()
