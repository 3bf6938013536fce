"""The warehouse: a staging table, the provider and date dimensions, the fact table and the load log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from wardledger import schema
from wardledger.operators.calendar import list_months
from wardledger.operators.scd2 import DEFAULT_RULES, MergeRules
from wardledger.plans.progress import Progress
from wardledger.session import run_concurrently
from wardledger.sources.catalog import quoted_name, register_tables
from wardledger.sources.store import Draft, Store

STAGING = "staging"
DIM_PROVIDER = "dim_provider"
DIM_DATE = "dim_date"
FACTS = "fact_monthly"
PROVIDER_VIEW = "staging_provider"


class OtherRulesError(ValueError):
    """Raised when the configured merge rules differ from those used to build the warehouse's history."""


class Warehouse(Store):
    """A folder-backed warehouse. If ``database`` is set, each publish registers its tables there for SQL access."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        rules: MergeRules = DEFAULT_RULES,
    ):
        super().__init__(spark, path)
        self.database = database
        self.rules = rules

    def draft(self) -> Draft:
        """Start a transaction, creating the staging table and both dimensions if they are missing."""
        txn = super().draft()
        rules = {
            "compare": self.rules.compare.__name__,
            "expiry_gap": self.rules.expiry_gap,
        }
        if txn.state.setdefault("rules", rules) != rules:
            raise OtherRulesError(
                f"{self.path} is kept by the rules {txn.state['rules']}, not {rules}."
            )
        txn.create(STAGING, schema.STAGING)
        # Closed versions never change, so a load rewrites only the current partition and appends to the closed one.
        txn.create(DIM_PROVIDER, schema.DIM_PROVIDER, partition_by="is_current")
        txn.create(DIM_DATE, schema.DIM_DATE)
        return txn

    def publish(self, txn: Draft) -> None:
        """Commit the transaction, then refresh the catalog views if a database is configured."""
        super().publish(txn)
        if self.database:
            register_tables(txn, self.database)
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {quoted_name(self.database, PROVIDER_VIEW)} AS"
                f" SELECT {', '.join(schema.PROVIDER_COLUMNS)} FROM {quoted_name(self.database, STAGING)}"
            )

    def set_up(self) -> None:
        """Create any missing tables and recreate an empty staging table. Dimension history is preserved."""
        txn = self.draft()
        txn.drop(STAGING)
        txn.create(STAGING, schema.STAGING)
        self.publish(txn)

    def import_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite whole tables without validation, e.g. when migrating from another warehouse."""
        txn = self.draft()
        txn.replace_all(tables)
        if DIM_PROVIDER in tables or DIM_DATE in tables:
            self.inspect_dimensions(txn)
        self.publish(txn)

    def inspect_dimensions(self, txn: Draft) -> None:
        """Resync the transaction's progress state after the dimensions were modified outside a merge."""
        key_stats_df = (
            txn.read(DIM_PROVIDER)
            .groupBy(self.rules.compare("org_code"))
            .agg(
                F.max("provider_key").alias("highest_key"),
                count_if("is_current").alias("current"),
            )
            .selectExpr(
                "max(highest_key) AS highest_key",
                "count_if(current > 1) > 0 AS has_conflicts",
            )
        )
        key_stats, months = run_concurrently(
            self.spark, [key_stats_df.first, lambda: list_months(txn.read(DIM_DATE))]
        )
        progress = Progress(txn)
        progress.record_providers(key_stats.highest_key, key_stats.has_conflicts)
        progress.record_months(months)

    def load_log(self) -> DataFrame:
        """Return every submitted batch with its validation result and, if merged, its merge counts and key range."""
        return Progress(self.snapshot()).as_table(self.spark)

    def deliveries(self) -> DataFrame:
        """Return the outcome and affected version counts of each new or replaced file found by a folder load."""
        return Progress(self.snapshot()).deliveries_table(self.spark)

    def versions_with_source(self) -> DataFrame:
        """Return the provider dimension with ``source``, the logged batch that opened each version."""
        loads = self.load_log().selectExpr(
            "source", "CAST(report_month AS DATE) AS month", "first_key", "last_key"
        )
        join_condition = expr(
            "valid_from = month AND provider_key BETWEEN first_key AND last_key"
        )
        return (
            self.read(DIM_PROVIDER)
            .join(loads, join_condition, "left")
            .select(*schema.DIM_PROVIDER.names, "source")
        )
