"""SCD Type 2 provider dimension, with one row per provider version, valid in ``[valid_from, valid_to)``.

The effect of loading month M on a code depends only on that code's history:

========  ======================  ==========================  ===========================================
In load   Dimension state         Condition                   Action
========  ======================  ==========================  ===========================================
yes       no version                                          open as ``New provider``
yes       closed versions only                                open as ``Reappeared``
yes       a current version       name or parent differs      close it at M, open as ``Attribute change``
yes       a current version       both are unchanged          set ``last_seen_month`` to M
no        a current version       last seen 2+ months ago     close it at M
no        a current version       last seen more recently     none (one-month grace period)
========  ======================  ==========================  ===========================================

Any number of loads can therefore be merged with a single shuffle by code. Each observation of a code is
compared with the previous one, starting from the stored current version.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from wardledger.functions.text import Comparison, text_differs, first_match, folded
from wardledger.operators.calendar import EXPIRY_GAP_MONTHS, LoadCalendar
from wardledger.operators.gates import Batch
from wardledger.operators.groups import first_in_group, salt_column, with_group_position
from wardledger.schema import DIM_PROVIDER, OPEN_END_DATE, PROVIDER_COLUMNS
from wardledger.session import broadcast_if_small, checkpointed, create_local_dataframe

# Reasons for opening a version.
NEW_PROVIDER = "New provider"
ATTRIBUTE_CHANGE = "Attribute change"
REAPPEARED = "Reappeared"

# Sentinel load numbers that sort the stored closed and current versions before the first load.
_CLOSED_BEFORE, _CURRENT_BEFORE = -1, 0

# Maximum number of loads for which one merge can return per-load results. Each uses a bit of the ``seen_in`` bitmask.
MAX_SEPARATE_LOADS = 62


@dataclass(frozen=True)
class MergeRules:
    """How codes, names and parents are compared, and after how many months an absent provider expires."""

    compare: Comparison = folded
    expiry_gap: int = EXPIRY_GAP_MONTHS


DEFAULT_RULES = MergeRules()


class MergeCounts(NamedTuple):
    """Affected row counts for one load. Each change closes and opens a version, so the first three are equal."""

    changed_found: int
    changed_closed: int
    changed_opened: int
    new_inserted: int
    reappeared: int
    expired: int
    last_seen_updated: int

    @property
    def versions_opened(self) -> int:
        return self.changed_opened + self.new_inserted + self.reappeared

    @property
    def versions_closed(self) -> int:
        return self.changed_closed + self.expired


def current_versions(dimension: DataFrame) -> DataFrame:
    """Return the current version of each provider."""
    return dimension.filter("is_current")


def filter_closed_versions(dimension: DataFrame) -> DataFrame:
    """Return the closed versions, which later merges never modify."""
    return dimension.filter("NOT is_current")


def assign_surrogate_keys(
    new_versions: DataFrame, highest_key: int, loaded_at: datetime | None = None
) -> DataFrame:
    """Assign new versions consecutive surrogate keys after ``highest_key`` and a shared UTC load timestamp.

    Keys increase with ``load_no``. Within a load they are ordered by a hash of ``code_key``, so assignment
    runs in parallel and is deterministic across task retries.
    """
    utc_time = (loaded_at or datetime.now(UTC)).astimezone(UTC).replace(tzinfo=None)
    ranked = with_group_position(
        new_versions,
        [],
        struct("load_no", salt_column(new_versions, "code_key")),
        "code_key",
    )
    generated_columns = {
        "provider_key": col("place") + highest_key,
        "load_timestamp": expr(f"TIMESTAMP_NTZ '{utc_time.isoformat()}'"),
    }
    return ranked.withColumns(generated_columns).drop("place", "group_size")


class ProviderMerge:
    """SCD Type 2 merge of a sequence of batches into a provider dimension.

    ``rows`` contains the provider columns and a batch identifier column named by ``by``. Rejected batches are
    skipped. Accepted batches must be in month order and already validated to have unique codes. The dimension
    must have at most one current version per code. If no dimension is given, the merge starts from an
    empty one.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: str,
        batches: Sequence[Batch],
        dimension: DataFrame | None = None,
        rules: MergeRules = DEFAULT_RULES,
    ):
        self.accepted = [batch for batch in batches if batch.ok]
        self._rows = rows
        self._by = by
        self._compare = rules.compare
        self._dimension = (
            create_local_dataframe(rows.sparkSession, [], DIM_PROVIDER)
            if dimension is None
            else dimension
        )
        self._calendar = LoadCalendar(
            [batch.month for batch in self.accepted], rules.expiry_gap
        )

    def live_versions(
        self, highest_key: int = 0, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Return the post-merge state of the previously current versions and of all newly opened versions."""
        return self._keyed_spans(highest_key, loaded_at).select(DIM_PROVIDER.names)

    def live_versions_by_load(
        self, highest_key: int = 0, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Return the versions each accepted batch closes or leaves current, with its load number in ``after_load``."""
        if len(self.accepted) > MAX_SEPARATE_LOADS:
            raise ValueError(
                f"One merge gives the separate results of at most {MAX_SEPARATE_LOADS} batches."
            )
        last_load = coalesce("closing_load", lit(len(self.accepted)))
        loads = explode(sequence(greatest("load_no", lit(1)), last_load, lit(1)))
        is_open = expr("after_load IS DISTINCT FROM closing_load")
        last_seen_load = expr(
            "length(bin(nullif(seen_in & (shiftleft(1L, after_load) - 1), 0)))"
        )
        last_seen_month = coalesce(
            self._calendar.month_of(last_seen_load), "first_seen_month"
        )
        snapshot_columns = {
            "valid_to": when(is_open, col("open_until")).otherwise(col("valid_to")),
            "is_current": is_open,
            "last_seen_month": when(is_open, last_seen_month).otherwise(
                col("last_seen_month")
            ),
        }
        snapshots = (
            self._keyed_spans(highest_key, loaded_at)
            .filter(last_load > 0)
            .withColumn("after_load", loads)
        )
        return snapshots.withColumns(snapshot_columns).select(
            "after_load", *DIM_PROVIDER.names
        )

    def dimension(self, loaded_at: datetime | None = None) -> DataFrame:
        """Return the full dimension after the last batch."""
        highest_key = self._dimension.agg(F.max("provider_key")).first()[0] or 0
        return self.live_versions(highest_key, loaded_at).unionByName(
            filter_closed_versions(self._dimension)
        )

    def spans(self) -> DataFrame:
        """Return the live versions before key assignment, with the loads that open, observe and close each."""
        open_until = coalesce("stored.valid_to", lit(OPEN_END_DATE))
        return self._events.filter("NOT is_resent").select(
            "code_key",
            "stored.provider_key",
            *PROVIDER_COLUMNS,
            coalesce("stored.valid_from", "month_start").alias("valid_from"),
            coalesce(self._calendar.month_of("closing_load"), open_until).alias(
                "valid_to"
            ),
            isnull("closing_load").alias("is_current"),
            coalesce("stored.reason_status", "opens_as").alias("reason_status"),
            "stored.load_timestamp",
            "last_seen_month",
            "load_no",
            "closing_load",
            "seen_in",
            open_until.alias("open_until"),
            col("month_start").alias("first_seen_month"),
            isnotnull("expiring_load").alias("is_expired"),
        )

    def opened(self, reason: str) -> DataFrame:
        """Return the spans opened by this merge for the given reason."""
        return self.spans().filter(
            (col("load_no") > 0) & (col("reason_status") == reason)
        )

    def superseded(self) -> DataFrame:
        """Return the spans closed by this merge because the name or parent changed."""
        return self.spans().filter("NOT is_current AND NOT is_expired")

    def expired(self) -> DataFrame:
        """Return the spans closed by this merge because the provider was absent."""
        return self.spans().filter("is_expired")

    def confirmed(self) -> DataFrame:
        """Return the stored versions that remain current with an updated ``last_seen_month``."""
        return self.spans().filter(
            "provider_key IS NOT NULL AND is_current AND last_seen_month != first_seen_month"
        )

    def move_counts(self) -> list[MergeCounts]:
        """Count the rows affected by each merge action, per accepted batch."""
        effects = self._events.selectExpr(
            "stack(2, load_no, coalesce(opens_as, 'resent'), expiring_load, 'expired') AS (load_no, effect)"
        )
        count_rows = (
            effects.filter("load_no > 0").groupBy("load_no", "effect").count().collect()
        )
        counts = Counter(
            {(load_no, effect): row_count for load_no, effect, row_count in count_rows}
        )

        def build_merge_counts(load_no: int, batch: Batch) -> MergeCounts:
            changed, new, reappeared = (
                counts[load_no, reason]
                for reason in (ATTRIBUTE_CHANGE, NEW_PROVIDER, REAPPEARED)
            )
            confirmed = (
                batch.row_count - changed - new - reappeared - counts[load_no, "resent"]
            )
            return MergeCounts(
                changed,
                changed,
                changed,
                new,
                reappeared,
                counts[load_no, "expired"],
                confirmed,
            )

        return [
            build_merge_counts(load_no, batch)
            for load_no, batch in enumerate(self.accepted, 1)
        ]

    def _keyed_spans(self, highest_key: int, loaded_at: datetime | None) -> DataFrame:
        spans = self.spans()
        new_versions = assign_surrogate_keys(
            spans.filter("provider_key IS NULL"), highest_key, loaded_at
        )
        return spans.filter("provider_key IS NOT NULL").unionByName(new_versions)

    def _sightings(self) -> DataFrame:
        """Return one observation per code and load containing it. Only the code is read from closed versions."""
        code_key = self._compare("org_code").alias("code_key")
        sources = [batch.source for batch in self.accepted]
        source_array = lit(sources).cast(
            ArrayType(self._rows.schema[self._by].dataType)
        )
        load_no = (
            array_position(source_array, col(self._by)).cast("int").alias("load_no")
        )
        incoming = (
            self._rows.filter(col(self._by).isin(sources))
            .select(code_key, load_no, *PROVIDER_COLUMNS)
            .withColumn("month_start", self._calendar.month_of("load_no"))
        )
        current = current_versions(self._dimension).select(
            code_key,
            lit(_CURRENT_BEFORE).alias("load_no"),
            col("last_seen_month").alias("month_start"),
            *PROVIDER_COLUMNS,
            struct(
                "provider_key",
                "valid_from",
                "valid_to",
                "reason_status",
                "load_timestamp",
            ).alias("stored"),
        )
        closed = filter_closed_versions(self._dimension).select(
            code_key, lit(_CLOSED_BEFORE).alias("load_no")
        )
        if len(self.accepted) == 1:
            # A single month has few codes without a current version, and only those need a closed-history lookup.
            # For multiple months, scanning the rows twice would cost more than it saves.
            unmatched_codes = incoming.select("code_key").join(
                current, "code_key", "left_anti"
            )
            closed = closed.join(
                broadcast_if_small(unmatched_codes), "code_key", "left_semi"
            )
        stored = current.unionByName(closed.distinct(), allowMissingColumns=True)
        return incoming.unionByName(stored, allowMissingColumns=True)

    def _classified_sightings(self) -> DataFrame:
        """Add ``opens_as`` to each observation, and flag unchanged repeats of a loaded month with ``is_resent``."""
        load_window = Window.partitionBy("code_key").orderBy("load_no")
        unbounded_window = load_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        load_bit = expr(
            f"IF(load_no BETWEEN 1 AND {MAX_SEPARATE_LOADS}, shiftleft(1L, load_no - 1), 0)"
        )
        observations = self._sightings().select(
            "*",
            lag("load_no").over(load_window).alias("previous_load"),
            lag("month_start").over(load_window).alias("previous_month"),
            lag("org_name").over(load_window).alias("previous_name"),
            lag("parent_org").over(load_window).alias("previous_parent"),
            last("month_start").over(unbounded_window).alias("final_month"),
            bit_or(load_bit).over(unbounded_window).alias("seen_in"),
        )
        has_expired = self._calendar.expiring_load("previous_month") < col("load_no")
        reason = first_match(
            {
                NEW_PROVIDER: "previous_load IS NULL",
                REAPPEARED: (col("previous_load") == _CLOSED_BEFORE) | has_expired,
                ATTRIBUTE_CHANGE: text_differs(
                    "org_name", "previous_name", self._compare
                )
                | text_differs("parent_org", "previous_parent", self._compare),
            }
        )
        return observations.withColumn(
            "opens_as", when(col("load_no") > 0, reason)
        ).withColumn(
            "is_resent",
            expr("load_no > 0 AND opens_as IS NULL AND previous_month = month_start"),
        )

    @cached_property
    def _events(self) -> DataFrame:
        """One row per live version, with its closing load, plus one row per resent observation.

        Most observations only confirm an existing version. They are dropped here because the observation that
        opens the next version already records when the code was last seen.
        """
        events = self._classified_sightings().filter(
            "stored IS NOT NULL OR opens_as IS NOT NULL OR is_resent"
        )
        version_window = Window.partitionBy("code_key", "is_resent").orderBy("load_no")
        with_next_load = events.select(
            "*",
            lead("load_no").over(version_window).alias("next_load"),
            coalesce(lead("previous_month").over(version_window), "final_month").alias(
                "last_seen_month"
            ),
        ).withColumn("due_load", self._calendar.expiring_load("last_seen_month"))
        return checkpointed(
            with_next_load.selectExpr(
                "code_key",
                "load_no",
                "month_start",
                *PROVIDER_COLUMNS,
                "stored",
                "opens_as",
                "is_resent",
                "seen_in",
                "last_seen_month",
                "least(next_load, due_load) AS closing_load",
                "IF(is_resent OR next_load <= due_load, NULL, due_load) AS expiring_load",
            )
        )


def diff_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates that turn ``old`` into ``new``, ignoring surrogate keys."""
    attributes = struct(
        *PROVIDER_COLUMNS, "valid_to", "reason_status", "last_seen_month"
    )
    join_keys = ["code_key", "valid_from"]
    joined = old.select(*join_keys, attributes.alias("old")).join(
        new.select(*join_keys, attributes.alias("new")), join_keys, "full"
    )
    return joined.filter("old IS DISTINCT FROM new").select(
        *join_keys,
        first_match({"insert": "old IS NULL", "delete": "new IS NULL"}, "update").alias(
            "repair"
        ),
        col("old.valid_to").alias("old_valid_to"),
        col("new.valid_to").alias("new_valid_to"),
    )


def with_published_keys(
    spans: DataFrame, published: DataFrame, highest_key: int, compare: Comparison
) -> DataFrame:
    """Assign surrogate keys to a rebuilt history, reusing published keys where code and ``valid_from`` match."""
    join_keys = ["code_key", "valid_from"]
    generated_columns = ["provider_key", "load_timestamp"]
    lookup = published.select(
        compare("org_code").alias("code_key"), "valid_from", *generated_columns
    )
    joined = spans.drop(*generated_columns).join(
        first_in_group(lookup, join_keys, desc("provider_key")), join_keys, "left"
    )
    joined = checkpointed(joined)
    new_versions = assign_surrogate_keys(
        joined.filter("provider_key IS NULL"), highest_key
    )
    return (
        joined.filter("provider_key IS NOT NULL")
        .unionByName(new_versions)
        .select(DIM_PROVIDER.names)
    )
