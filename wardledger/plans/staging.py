"""Validate monthly files before they overwrite the staging table."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardledger import schema
from wardledger.functions.months import file_stem
from wardledger.operators.evidence import build_file_evidence
from wardledger.operators.gates import (
    UNREADABLE,
    Batch,
    validate_files,
    collect_batches,
)
from wardledger.operators.returns import drop_totals
from wardledger.plans.progress import Progress
from wardledger.plans.refusals import store_evidence
from wardledger.plans.warehouse import STAGING, Warehouse
from wardledger.session import run_concurrently
from wardledger.sources.csv_files import file_rows
from wardledger.sources.csv_folder import CsvFolder
from wardledger.sources.store import Draft

log = logging.getLogger(__name__)


class Delivery:
    """Some or all CSV files in a folder, validated in one pass. ``batches`` holds the results in file name order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Collection[str] | None = None,
        multiline: bool = False,
    ):
        self._files = files = CsvFolder(spark, folder, file_names, multiline)
        validation_df = validate_files(
            file_rows(files.weighted_lines(), files.headers), files.headers
        )
        batches = collect_batches(validation_df, "file_name") + [
            Batch(name, None, 0, UNREADABLE) for name in files.unreadable
        ]
        self.batches = [
            replace(batch, modified=files.modified[batch.source]) for batch in batches
        ]
        self.batches.sort(key=attrgetter("source"))

    @property
    def passed(self) -> list[Batch]:
        return [batch for batch in self.batches if batch.ok]

    @property
    def refused(self) -> list[Batch]:
        return [batch for batch in self.batches if not batch.ok]

    def staged_rows(self, accepted: Iterable[Batch]) -> DataFrame:
        """Return the provider rows of the accepted files in the staging schema. Only those files are read."""
        df = drop_totals(
            file_rows(
                self._files.body_lines([batch.source for batch in accepted]),
                self._files.headers,
            )
        )
        # Validation has already confirmed that the periods match the month in the file name.
        return df.withColumn("report_month", file_stem("file_name")).select(
            schema.STAGING.names
        )

    def evidence(
        self, rejections_df: DataFrame, file_names: Collection[str]
    ) -> DataFrame:
        """Return the values that caused the named files to be rejected. Only those files are read."""
        headers = self._files.headers
        return build_file_evidence(
            file_rows(self._files.weighted_lines(file_names), headers),
            headers,
            rejections_df,
        )

    def record_refusals(self, txn: Draft) -> None:
        """Log the rejected files and store their evidence in the transaction."""
        store_evidence(txn, self.refused, self.evidence)
        for batch in self.refused:
            Progress(txn).record_refusal(batch)


@dataclass(frozen=True)
class StagingResult:
    """The staged file (if any), the row count read back from staging, and the reason for each rejected file."""

    staged_file: str | None
    rows_in_staging: int
    refused: dict[str, str]


def stage_folder(
    warehouse: Warehouse,
    folder: str,
    file_names: Collection[str] | None = None,
    multiline: bool = False,
) -> StagingResult:
    """Validate and stage a folder's CSV files in name order. Raises FileNotFoundError if there are none.

    Each accepted file would overwrite the previous one, so only the last is written.
    """
    delivery = Delivery(warehouse.spark, folder, file_names, multiline)
    txn = warehouse.draft()
    last_accepted = delivery.passed[-1:]

    def overwrite_staging() -> None:
        if last_accepted:
            txn.replace(STAGING, delivery.staged_rows(last_accepted))

    run_concurrently(
        warehouse.spark, [overwrite_staging, partial(delivery.record_refusals, txn)]
    )
    warehouse.publish(txn)

    result = StagingResult(
        staged_file=last_accepted[0].source if last_accepted else None,
        rows_in_staging=count_staged_rows(warehouse).first().row_count,
        refused={batch.source: batch.verdict for batch in delivery.refused},
    )
    log.info(
        "Staged %s; staging holds %d rows",
        result.staged_file or "no file",
        result.rows_in_staging,
    )
    return result


def stage_file(
    warehouse: Warehouse, folder: str, file_name: str, multiline: bool = False
) -> StagingResult:
    """Overwrite staging with a single file. If the file is rejected, staging is unchanged."""
    return stage_folder(warehouse, folder, [file_name], multiline)


def count_staged_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows in the stored staging table."""
    return warehouse.read(STAGING).agg(count("*").alias("row_count"))
