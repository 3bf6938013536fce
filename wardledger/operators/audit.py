"""Business key audit: detect changes to provider codes between consecutive files.

The audit rules are intentionally independent of the dimension's. Codes are compared with exact, null-safe equality.
A row's *identity* is its normalized name and parent. Time is measured in files, so a "month" in a report is
a file name. Duplicate codes within a file are not an error: the first row is kept.

All file pairs are compared in a single shuffle, using a window partitioned by code. Only the few changed rows
are then matched by identity.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, lit

from wardledger.functions.text import text_differs, first_match, normalized
from wardledger.operators.files import number_files
from wardledger.operators.groups import (
    first_in_group,
    first_per_step,
    find_steps_and_hot_keys,
    with_group_totals,
    with_group_position,
    with_range_no,
)
from wardledger.schema import PROVIDER_COLUMNS
from wardledger.session import checkpointed

# Status values used in the change report.
NAME_CHANGED = "Org name changed"
PARENT_CHANGED = "Parent name changed"
BOTH_CHANGED = "Org name and parent name changed"
RECODED = "Recoded"
RECODED_AMBIGUOUS = "Recoded (ambiguous match — check by eye)"
ADDED = "Added"
REMOVED = "Removed"
REAPPEARED = "Removed then reappeared"
CODE_REUSED = "Reappeared with different identity (possible code reuse)"

# Maps each change report table to its category label in the summary.
CATEGORIES = {
    "Recoded": "Recoded (same org name and parent name, code changed)",
    "Renamed_or_Reparented": "Renamed or reparented (same code, org name and/or parent name changed)",
    "Added": "Added (new code, no matching identity found)",
    "Removed": "Removed (code gone, no matching identity found)",
    "Removed_then_Reappeared": "Removed then reappeared (code came back in a later month)",
}

AUDITED_COLUMNS = ("file_name", "row_id", *PROVIDER_COLUMNS)
IDENTITY_COLUMNS = ("name_key", "parent_key")
_PAIR_IDENTITY_COLUMNS = (*IDENTITY_COLUMNS, "pair_no")


def with_identity_keys(rows: DataFrame) -> DataFrame:
    """Add ``name_key`` and ``parent_key``, the normalized name and parent used for matching."""
    return rows.withColumns(
        {"name_key": normalized("org_name"), "parent_key": normalized("parent_org")}
    )


def deduplicate_codes(rows: DataFrame) -> DataFrame:
    """Keep the first row for each exact code in each file."""
    return first_in_group(rows, ["org_code", "file_name"], "row_id")


class KeyAudit:
    """Audits provider codes across a series of files, reusing intermediate results between reports.

    ``rows`` must contain ``AUDITED_COLUMNS``. Pass ``files``, a DataFrame with ``file_name``, to include empty
    files, in which every code counts as missing. For an incremental audit, pass ``since``: files up to and
    including that name are treated as already audited and only need to contain the previous audit's ``open_rows``.
    """

    def __init__(
        self, rows: DataFrame, files: DataFrame | None = None, since: str = ""
    ):
        self._rows = rows.select(*AUDITED_COLUMNS)
        self._since = since
        self._hot_codes = None
        if files is None:
            files, self._hot_codes = find_steps_and_hot_keys(
                rows, "org_code", "file_name"
            )
        self.files = number_files(files)

    def timeline(self) -> DataFrame:
        """Return one row per file and code, with the code's next occurrence (``next_no``, name and parent)."""
        numbered = self._rows.join(
            self.files.select("file_name", "file_no"), "file_name"
        ).drop("file_name")
        code_window = Window.partitionBy("org_code").orderBy("file_no")
        occurrences = first_per_step(
            numbered, "org_code", "file_no", "row_id", hot=self._hot_codes
        ).select(
            "*",
            lag("file_no").over(code_window).alias("previous_no"),
            lead("file_no").over(code_window).alias("next_no"),
            lead("org_name").over(code_window).alias("next_name"),
            lead("parent_org").over(code_window).alias("next_parent"),
        )
        is_new_in_file = expr(
            "file_no > 1 AND previous_no IS DISTINCT FROM file_no - 1"
        )
        return occurrences.join(self.files, "file_no").withColumns(
            {
                "has_arrived": is_new_in_file & (col("file_name") > self._since),
                "stays": expr("next_no <=> file_no + 1"),
                "goes": expr(
                    "next_file IS NOT NULL AND next_no IS DISTINCT FROM file_no + 1"
                ),
                "name_changes": text_differs("org_name", "next_name", normalized),
                "parent_changes": text_differs("parent_org", "next_parent", normalized),
            }
        )

    @cached_property
    def _changes(self) -> DataFrame:
        has_changed = (
            "has_arrived OR goes OR stays AND (name_changes OR parent_changes)"
        )
        return checkpointed(self.timeline().filter(has_changed))

    def retained(self) -> DataFrame:
        """Return the codes present in both files of each consecutive pair."""
        return (
            self.timeline()
            .filter("stays")
            .selectExpr(
                "file_name AS previous_month", "next_file AS current_month", "org_code"
            )
        )

    def movements(self) -> DataFrame:
        """Return rows whose code is in only one file of a pair. ``pair_no`` is the later file's number."""
        sides = self._changes.selectExpr("*", "explode(array(true, false)) AS is_gone")
        return with_identity_keys(
            sides.filter("IF(is_gone, goes, has_arrived)")
        ).selectExpr(
            "*",
            "IF(is_gone, file_no + 1, file_no) AS pair_no",
            "IF(is_gone, file_name, previous_file) AS previous_month",
            "IF(is_gone, next_file, file_name) AS current_month",
        )

    @cached_property
    def matched_movements(self) -> DataFrame:
        """Movements with ``is_recode`` set where a non-blank identity has both removed and added codes in a pair."""
        with_counts = with_group_totals(
            self.movements(),
            _PAIR_IDENTITY_COLUMNS,
            spread_by="org_code",
            gone_count=(F.sum, expr("CAST(is_gone AS INT)")),
            arrived_count=(F.sum, expr("CAST(NOT is_gone AS INT)")),
        )
        is_recode = "gone_count > 0 AND arrived_count > 0 AND (name_key != '' OR parent_key != '')"
        return checkpointed(with_counts.withColumn("is_recode", expr(is_recode)))

    def pair_counts(self) -> DataFrame:
        """Count the codes retained, retained with a changed identity, removed and added for each file pair."""
        file_counts = (
            self.timeline()
            .groupBy("file_no")
            .agg(
                expr("count(*) AS codes"),
                expr("count_if(stays) AS retained"),
                expr(
                    "count_if(stays AND (name_changes OR parent_changes)) AS identity_changed"
                ),
            )
        )
        next_code_count = lead("codes").over(Window.orderBy("file_no"))
        return (
            self.files.join(file_counts, "file_no", "left")
            .fillna(0)
            .select(
                col("file_name").alias("previous_month"),
                col("next_file").alias("current_month"),
                "retained",
                "identity_changed",
                expr("codes - retained AS gone"),
                (next_code_count - col("retained")).alias("arrived"),
            )
            .filter("current_month IS NOT NULL")
        )

    def identity_groups(self) -> DataFrame:
        """Count removed and added codes per file pair and identity, and classify the change."""
        counts = (
            self.movements()
            .groupBy("current_month", *IDENTITY_COLUMNS)
            .agg(
                expr("count_if(is_gone) AS gone_count"),
                expr("count_if(NOT is_gone) AS arrived_count"),
            )
        )
        shape_rules = {
            "blank": "name_key = '' AND parent_key = ''",
            "removed": "arrived_count = 0",
            "added": "gone_count = 0",
            "one_to_one": "gone_count = 1 AND arrived_count = 1",
            "merge": "gone_count > arrived_count",
            "split": "gone_count < arrived_count",
        }
        return counts.withColumn("shape", first_match(shape_rules, "many_to_many"))

    def renamed(self) -> DataFrame:
        """Return retained codes whose name, parent or both changed."""
        status_rules = {
            BOTH_CHANGED: "name_changes AND parent_changes",
            NAME_CHANGED: "name_changes",
        }
        return (
            self._changes.filter("stays AND (name_changes OR parent_changes)")
            .withColumn("status", first_match(status_rules, PARENT_CHANGED))
            .selectExpr(
                "status",
                "file_name AS previous_month",
                "next_file AS current_month",
                "org_code",
                "org_name AS previous_org_name",
                "next_name AS current_org_name",
                "parent_org AS previous_parent_name",
                "next_parent AS current_parent_name",
            )
        )

    def plain_recodes(self) -> DataFrame:
        """Return one-to-one recodes: identities with exactly one removed and one added code."""
        recodes = self.matched_movements.filter(
            "is_recode AND gone_count + arrived_count = 2"
        )
        return _pair_by_rank(recodes.withColumn("place", lit(1)), RECODED)

    def ambiguous_recodes(self) -> DataFrame:
        """Return recodes of more than two codes, paired in file order with the shorter side padded with ``''``."""
        recodes = self.matched_movements.filter(
            "is_recode AND gone_count + arrived_count > 2"
        )
        return _pair_by_rank(rank_movements_within_identity(recodes), RECODED_AMBIGUOUS)

    def recoded(self) -> DataFrame:
        """Return providers whose code changed but whose identity did not."""
        return self.plain_recodes().unionByName(self.ambiguous_recodes())

    def unexplained_movements(self) -> DataFrame:
        """Return movements that are not part of a recode."""
        return self.matched_movements.filter("NOT is_recode")

    def added_and_removed(self) -> DataFrame:
        """Return added and removed codes, excluding recodes. A code that reappears is reported as added again."""
        return (
            self.unexplained_movements()
            .filter(col("current_month") > self._since)
            .select(
                first_match({REMOVED: "is_gone"}, ADDED).alias("status"),
                "previous_month",
                "current_month",
                "org_code",
                "org_name",
                col("parent_org").alias("parent_name"),
            )
        )

    def added(self) -> DataFrame:
        """Return added codes, excluding recodes."""
        return self.added_and_removed().filter(col("status") == ADDED)

    def removed(self) -> DataFrame:
        """Return removed codes, excluding recodes."""
        return self.added_and_removed().filter(col("status") == REMOVED)

    def reappeared(self) -> DataFrame:
        """Return removed codes that reappear in a later file, flagging a changed identity as possible code reuse."""
        later_files = self.files.selectExpr(
            "file_no AS next_no", "file_name AS reappeared_in_month"
        )
        return (
            self.unexplained_movements()
            .filter("is_gone")
            .join(later_files, "next_no")
            .withColumn(
                "status",
                first_match(
                    {CODE_REUSED: "name_changes OR parent_changes"}, REAPPEARED
                ),
            )
            .selectExpr(
                "status",
                "org_code",
                "org_name AS removed_org_name",
                "parent_org AS removed_parent_name",
                "next_name AS reappeared_org_name",
                "next_parent AS reappeared_parent_name",
                "previous_month AS last_seen_month",
                "current_month AS went_missing_month",
                "reappeared_in_month",
                "next_no - pair_no AS months_missing",
            )
        )

    def report_tables(self) -> dict[str, DataFrame]:
        """Return the five event tables, keyed by their names in ``CATEGORIES``."""
        events = (
            self.recoded(),
            self.renamed(),
            self.added(),
            self.removed(),
            self.reappeared(),
        )
        return dict(zip(CATEGORIES, events, strict=True))

    def summary(self) -> DataFrame:
        """Return the event count for each of the five categories, including zero counts."""
        in_audit_period = col("current_month") > self._since
        flags = self.matched_movements.select(
            # A recoded identity produces max(gone_count, arrived_count) events, so count only the larger side.
            expr("is_recode AND is_gone = (gone_count >= arrived_count) AS Recoded"),
            expr("NOT is_recode AND NOT is_gone AS Added"),
            (expr("NOT is_recode AND is_gone") & in_audit_period).alias("Removed"),
            expr(
                "NOT is_recode AND is_gone AND next_no IS NOT NULL AS Removed_then_Reappeared"
            ),
        ).unionByName(
            self.renamed().selectExpr("true AS Renamed_or_Reparented"),
            allowMissingColumns=True,
        )
        counts = flags.agg(
            *(count_if(table).alias(category) for table, category in CATEGORIES.items())
        )
        return counts.unpivot([], None, "category", "event_count")

    def open_rows(self) -> DataFrame:
        """Return the state for the next incremental audit: the last file's rows and removed codes still missing."""
        last_file = self.files.filter("next_file IS NULL").select("file_name")
        present = deduplicate_codes(self._rows.join(last_file, "file_name"))
        missing = self.unexplained_movements().filter("is_gone AND next_no IS NULL")
        return present.unionByName(missing.select(*AUDITED_COLUMNS))


def rank_movements_within_identity(movements: DataFrame) -> DataFrame:
    """Add ``place``, each movement's rank in file order within its identity, file pair and side (removed or added)."""
    group_cols = [*_PAIR_IDENTITY_COLUMNS, "is_gone"]
    return with_group_position(
        with_range_no(movements, *group_cols, "row_id"),
        group_cols,
        col("range_no"),
        "row_id",
    )


def _pair_by_rank(movements: DataFrame, status: str) -> DataFrame:
    provider_struct = f"struct({', '.join(PROVIDER_COLUMNS)})"
    pairs = movements.groupBy(
        *IDENTITY_COLUMNS, "previous_month", "current_month", "place"
    ).agg(
        expr(f"max(IF(is_gone, {provider_struct}, NULL)) AS gone"),
        expr(f"max(IF(is_gone, NULL, {provider_struct})) AS arrived"),
    )
    return pairs.withColumn("status", lit(status)).selectExpr(
        "status",
        "previous_month",
        "current_month",
        "coalesce(gone, arrived).org_name AS org_name",
        "coalesce(gone, arrived).parent_org AS parent_name",
        "nvl2(gone, gone.org_code, '') AS previous_org_code",
        "nvl2(arrived, arrived.org_code, '') AS current_org_code",
    )
