"""A warehouse's load log and load state, committed atomically with the tables they describe."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.operators.gates import OK, OLDER_MONTH, Batch
from wardledger.operators.scd2 import MergeCounts
from wardledger.session import create_local_dataframe
from wardledger.sources.store import Snapshot

log = logging.getLogger(__name__)

_LOG_COLUMNS = {
    "source": "STRING",
    "report_month": "STRING",
    "verdict": "STRING",
    "row_count": "BIGINT",
    **dict.fromkeys([*MergeCounts._fields, "first_key", "last_key"], "BIGINT"),
}

_DELIVERY_COLUMNS = {
    **dict.fromkeys(["source", "outcome", "verdict"], "STRING"),
    **dict.fromkeys(["opened", "closed", "changed"], "BIGINT"),
}


def _to_dataframe(
    spark: SparkSession, entries: list[dict], column_types: dict[str, str]
) -> DataFrame:
    rows = [[entry.get(name) for name in column_types] for entry in entries]
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


class Progress:
    """Load history and dimension metadata, kept in the committed state so that loads need not scan the dimensions."""

    def __init__(self, snapshot: Snapshot):
        self._state = snapshot.state

    @property
    def highest_key(self) -> int:
        """The highest surrogate key assigned. It never decreases, so keys are not reused after a rollback."""
        return self._state.get("highest_key", 0)

    @property
    def latest_month(self) -> date | None:
        """The latest month in the month dimension. Loads of earlier months are rejected."""
        month = self._state.get("latest_month")
        return month and date.fromisoformat(month)

    @property
    def has_conflicts(self) -> bool:
        """Whether any provider code has multiple current versions. Merges are blocked until this is repaired."""
        return self._state.get("has_conflicts", False)

    @property
    def entries(self) -> list[dict]:
        """The load log entries, oldest first."""
        return self._state.get("loads", [])

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the load log as a DataFrame with one row per entry."""
        return _to_dataframe(spark, self.entries, _LOG_COLUMNS)

    @property
    def deliveries(self) -> list[dict]:
        """The outcome of each new or replaced file found by a folder load, oldest first."""
        return self._state.get("deliveries", [])

    def deliveries_table(self, spark: SparkSession) -> DataFrame:
        """Return the delivery log as a DataFrame with one row per delivery."""
        return _to_dataframe(spark, self.deliveries, _DELIVERY_COLUMNS)

    def applied_sources(self) -> set[str]:
        """Return the files and batches that are already merged and must not be merged again."""
        return {entry["source"] for entry in self.entries if entry["verdict"] == OK}

    def is_merged(self, batch: Batch) -> bool:
        """Return whether the batch's rows match those last merged for its month.

        If no digest was logged, as after a rebuild, a past month counts as unchanged and the latest is merged again.
        """
        if not batch.ok or not (merges := self._merges_of(batch.label)):
            return False
        digest = merges[-1].get("digest")
        return digest == batch.digest if digest else batch.month != self.latest_month

    def has_logged(self, batch: Batch) -> bool:
        """Return whether an identical rejection is already logged."""
        return self._entry(batch) in self.entries

    def record_refusal(self, batch: Batch) -> None:
        """Log a rejected batch, unless an earlier run logged the same rejection."""
        log.warning("Refused %s: %s", batch.source, batch.verdict)
        if not self.has_logged(batch):
            self._state["loads"] = [*self.entries, self._entry(batch)]

    def record_merge(self, batch: Batch, counts: MergeCounts) -> None:
        """Log a merged batch with its merge counts and the surrogate key range it used."""
        log.info("Merged %s: %s", batch.source, counts)
        last_key = self.highest_key + counts.versions_opened
        key_range = (
            {"first_key": self.highest_key + 1, "last_key": last_key}
            if counts.versions_opened
            else {}
        )
        self._state.update(
            loads=[*self.entries, self._entry(batch) | counts._asdict() | key_range],
            highest_key=last_key,
            latest_month=batch.month.isoformat(),
        )

    def record_backfill(self, batch: Batch) -> None:
        """Log a late-arriving batch that was backfilled."""
        self._state["loads"] = [*self.entries, self._entry(batch)]

    def record_delivery(self, file: Batch, is_unchanged: bool = False) -> None:
        """Record a file's outcome after its merge or rejection is logged. Seeing the same file again adds no entry."""
        entry = self._entry(file) | {"opened": 0, "closed": 0, "changed": 0}
        if file.ok and not is_unchanged:
            *earlier_merges, latest_merge = self._merges_of(file.label)
            counts = MergeCounts(*map(latest_merge.get, MergeCounts._fields))
            entry["outcome"] = "corrected" if earlier_merges else "loaded"
            entry.update(
                opened=counts.versions_opened,
                closed=counts.versions_closed,
                changed=counts.changed_opened,
            )
        else:
            entry["outcome"] = {OK: "unchanged", OLDER_MONTH: OLDER_MONTH}.get(
                file.verdict, "invalid"
            )
            last_seen = {
                delivery["source"]: (delivery["modified"], delivery["digest"])
                for delivery in self.deliveries
            }
            if last_seen.get(file.source) == (file.modified, file.digest):
                return
        self._state["deliveries"] = [*self.deliveries, entry]

    def record_rollback(self, month: date) -> None:
        """Mark a month's loads as rolled back, so that their sources can be reloaded."""
        for entry in self.entries:
            if entry["verdict"] == OK and entry["report_month"] == f"{month:%Y-%m}":
                entry["verdict"] = "rolled_back"

    def record_providers(self, highest_key: int | None, has_conflicts: bool) -> None:
        """Record the highest key and conflict status found by a scan of the provider dimension."""
        self._state.update(
            highest_key=max(self.highest_key, highest_key or 0),
            has_conflicts=has_conflicts,
        )

    def record_months(self, months: Iterable[date]) -> None:
        """Record the latest month in the month dimension."""
        self._state["latest_month"] = max(map(date.isoformat, months), default=None)

    def revert_to(self, earlier: "Progress") -> None:
        """Revert to an earlier load state, keeping the highest key so that keys assigned since are not reused."""
        self._state.update(loads=earlier.entries, has_conflicts=earlier.has_conflicts)
        self.record_months(filter(None, [earlier.latest_month]))

    def start_over(self) -> None:
        """Reset the load history for a rebuild."""
        self._state.update(loads=[], latest_month=None, has_conflicts=False)

    def _merges_of(self, report_month: str | None) -> list[dict]:
        return [
            entry
            for entry in self.entries
            if entry["verdict"] == OK and entry["report_month"] == report_month
        ]

    @staticmethod
    def _entry(batch: Batch) -> dict:
        return {
            "source": str(batch.source),
            "report_month": batch.label,
            "verdict": batch.verdict,
            "row_count": batch.row_count,
            "digest": batch.digest,
            "modified": batch.modified,
        }
