"""Per-group operations that stay parallel on skewed data.

A window sends each group to one task. That is fine for a provider code, which has one row per month, but
not for a file, a parent organisation or a common name. These operations split each group into buckets,
aggregate each bucket to one row, and run the window over the aggregated rows only.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    equal_null,
    every,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    nvl2,
    pmod,
    rand,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from wardledger.functions.text import ColumnOrName
from wardledger.session import checkpointed

Aggregate = Callable[[ColumnOrName], Column]

_SALTS_PER_PARTITION = 4

# The sample fraction, and the sampled row count at which a key is hot (about 1,000 rows in the full table).
_PROBE_SHARE, _HOT_HITS = 1 / 64, 16
# With more hot keys than this, all keys are treated as hot.
MAX_HOT_KEYS = 1000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. The bucket count derives from it, so it scales with the cluster."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_column(df: DataFrame, *spread_by: ColumnOrName) -> Column:
    """Return a salt that spreads a group across all shuffle partitions and is deterministic across task retries."""
    return pmod(
        xxhash64(*spread_by), lit(_SALTS_PER_PARTITION * get_shuffle_partitions(df))
    )


def with_range_no(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition the rows into roughly equal sizes and add the partition id as ``range_no``.

    Spark resamples the range boundaries in every job, so the result is checkpointed to keep them stable.
    """
    return checkpointed(
        df.repartitionByRange(*order_cols).withColumn("range_no", spark_partition_id())
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def first_in_group(
    df: DataFrame, keys: Sequence[str], *order_cols: ColumnOrName
) -> DataFrame:
    """Return the first row of each group. Spark keeps only one row per group in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def lowest_id_in_group(df: DataFrame, keys: Sequence[str], unique_id: str) -> DataFrame:
    """Return the row with the lowest id in each group, avoiding a sort if all non-key columns are fixed-width."""
    value_fields = [field for field in df.schema if field.name not in keys]
    if not all(
        isinstance(field.dataType, NumericType | BooleanType | DateType)
        for field in value_fields
    ):
        return first_in_group(df, keys, unique_id)
    return df.groupBy(*keys).agg(
        *(min_by(field.name, unique_id).alias(field.name) for field in value_fields)
    )


def sample_rows(df: DataFrame) -> DataFrame:
    """Take a small sample for detecting large groups. It affects only the execution strategy, never the result."""
    return df.sample(_PROBE_SHARE, seed=1)


def find_large_groups(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the checkpointed keys of groups that exceed one salt bucket's share of a ``sample_rows`` sample.

    There are fewer such groups than salt values regardless of table size, so the result has a broadcast hint.
    """
    counts = sample.groupBy(*keys).count()
    rows_per_salt = counts.agg(
        F.sum("count") / (_SALTS_PER_PARTITION * get_shuffle_partitions(sample))
    ).scalar()
    return broadcast(
        checkpointed(
            counts.filter(
                col("count") > greatest(rows_per_salt, lit(_HOT_HITS))
            ).select(*keys)
        )
    )


def find_steps_and_hot_keys(
    df: DataFrame, key: str, step: str
) -> tuple[DataFrame, DataFrame]:
    """Return all distinct ``step`` values and the sampled hot keys as two single-column DataFrames, in one scan."""
    counts = checkpointed(
        df.select(key, step, (rand(seed=1) < _PROBE_SHARE).alias("is_probed"))
        .selectExpr(
            "is_probed",
            f"stack(2, true, `{step}`, NULL, false, NULL, `{key}`) AS (is_step, step, key)",
        )
        .filter("is_step OR is_probed")
        .groupBy("is_step", col("step").alias(step), col("key").alias(key))
        .count()
        .filter(col("is_step") | (col("count") >= _HOT_HITS))
    )
    return counts.filter("is_step").select(step), counts.filter("NOT is_step").select(
        key
    )


def first_per_step(
    df: DataFrame,
    key: str,
    step: str,
    unique_id: str,
    max_hot_keys: int = MAX_HOT_KEYS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate on ``key`` and ``step``, keeping the row with the lowest id.

    The result is partitioned by key and sorted by step, so a downstream window per key needs no extra shuffle
    or sort. Hot keys are deduplicated first, so that no single task receives all their rows. The sample that
    detects them affects only the execution strategy, never the result. Pass the keys from
    ``find_steps_and_hot_keys`` as ``hot`` to skip the sampling scan.
    """
    if hot is None:
        hot = (
            df.select(key)
            .sample(_PROBE_SHARE, seed=1)
            .groupBy(key)
            .count()
            .filter(col("count") >= _HOT_HITS)
        )
    hot_keys = [row[key] for row in hot.take(max_hot_keys + 1)]
    if len(hot_keys) > max_hot_keys:
        df = first_in_group(df, [key, step], unique_id)
    elif hot_keys:
        non_null_keys = [value for value in hot_keys if value is not None]
        is_hot = nvl2(key, col(key).isin(non_null_keys), lit(None in hot_keys))
        df = df.filter(~is_hot).unionByName(
            first_in_group(df.filter(is_hot), [key, step], unique_id)
        )
    previous_step = lag(step).over(Window.partitionBy(key).orderBy(step, unique_id))
    return (
        df.withColumn("_is_repeat", equal_null(step, previous_step))
        .filter("NOT _is_repeat")
        .drop("_is_repeat")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    **aggs: tuple[Aggregate, ColumnOrName],
) -> DataFrame:
    """Add group-level aggregates to each row using salted two-stage aggregation, e.g. ``size=(F.sum, F.lit(1))``.

    Each aggregate is applied per bucket and then to the partial results, so it must be a sum, a minimum or a
    maximum. ``spread_by`` determines the salt and should vary within a group.
    """
    salted = df.withColumn("_salt", salt_column(df, spread_by))
    bucket_keys = [*keys, "_salt"]
    bucket_aggs = salted.groupBy(*bucket_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    bucket_aggs = bucket_aggs.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return join_null_safe(salted, bucket_aggs, bucket_keys).drop("_salt")


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_col: ColumnOrName,
    rank_fn: Callable[[], Column] = F.row_number,
) -> DataFrame:
    """Add ``place``, the row's rank in its group by ``bucket`` and then ``order_col``, and ``group_size``.

    Rows are ranked within their bucket, then offset by the row count of the group's preceding buckets.
    """
    df = df.withColumn("_cell", struct(*keys, bucket.alias("_within")))
    group_window = Window.partitionBy(*(f"_cell.{key}" for key in keys))
    offsets = (
        df.groupBy("_cell")
        .count()
        .select(
            "_cell",
            (
                F.sum("count").over(group_window.orderBy("_cell._within"))
                - col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    position = col("_before") + rank_fn().over(
        Window.partitionBy("_cell").orderBy(order_col)
    )
    return (
        df.join(offsets, "_cell").withColumn("place", position).drop("_cell", "_before")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, spread_by: ColumnOrName
) -> DataFrame:
    """Add ``rank``, 1 plus the number of rows in the group with a higher ``value_col``, and ``group_size``.

    Small groups are ranked with a window in one shuffle. Large groups are range-partitioned, with ties salted,
    so that no task holds an entire group. ``df`` is read several times and should be materialized.
    """
    large_groups = find_large_groups(sample_rows(df), keys)
    group_window = Window.partitionBy(*keys)
    ranked = join_null_safe(df, large_groups, keys, "left_anti").withColumns(
        {
            "rank": F.rank().over(group_window.orderBy(desc(value_col))).cast("long"),
            "group_size": count("*").over(group_window),
        }
    )
    return ranked.unionByName(
        _rank_in_ranges(
            join_null_safe(df, large_groups, keys, "left_semi"),
            keys,
            value_col,
            spread_by,
        )
    )


def _rank_in_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str, spread_by: ColumnOrName
) -> DataFrame:
    """Rank a few large groups by offsetting each row's rank in its range by the non-tied rows in higher ranges."""
    partitioned = with_range_no(
        df.withColumn("_salt", salt_column(df, spread_by)), *keys, value_col, "_salt"
    )
    bucket_keys = [*keys, "range_no"]
    ranked = partitioned.withColumn(
        "_place",
        F.rank().over(Window.partitionBy(*bucket_keys).orderBy(desc(value_col))),
    )
    rank = expr(
        f"_place + _above - IF(`{value_col}` <=> _next_value, _next_ties, 0) AS rank"
    )
    # Small enough to broadcast: one bucket per group, plus at most one per shuffle partition.
    offsets = broadcast(_range_offsets(partitioned, keys, value_col))
    return join_null_safe(ranked, offsets, bucket_keys).select(
        *df.columns, rank, "group_size"
    )


def _range_offsets(
    partitioned: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each group and range, return the higher ranges' row count, their minimum value and its tie count."""
    bucket_keys = [*keys, "range_no"]
    # Nulls rank lowest, but ``min`` ignores them.
    min_value = when(every(isnotnull(value_col)), F.min(value_col))
    bucket_stats = partitioned.groupBy(*bucket_keys).agg(
        min_value.alias(value_col), count("*").alias("_size")
    )
    tie_counts = (
        join_null_safe(partitioned, broadcast(bucket_stats), [*bucket_keys, value_col])
        .groupBy(*bucket_stats.columns)
        .count()
        .withColumn(
            "_ties",
            F.sum("count").over(
                Window.partitionBy(*keys, value_col).orderBy(desc("range_no"))
            ),
        )
    )
    group_window = Window.partitionBy(*keys)
    descending_window = group_window.orderBy(desc("range_no"))
    return tie_counts.select(
        *bucket_keys,
        (F.sum("_size").over(descending_window) - col("_size")).alias("_above"),
        lag(value_col).over(descending_window).alias("_next_value"),
        lag("_ties", default=0).over(descending_window).alias("_next_ties"),
        F.sum("_size").over(group_window).alias("group_size"),
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], unique_id: str, *columns: str
) -> DataFrame:
    """Add ``previous``: a struct of the id and ``columns`` of the group's preceding row by id, or null.

    Only the first and last row of each bucket go through the group-level window.
    """
    row_struct = struct(unique_id, *columns)
    bucket_window = Window.partitionBy(*keys, "range_no").orderBy(unique_id)
    neighbours = {
        "previous": lag(row_struct).over(bucket_window),
        "_next_id": lead(unique_id).over(bucket_window),
    }
    lagged = with_range_no(df, *keys, unique_id).withColumns(neighbours)
    bucket_first_rows = (
        lagged.filter("previous IS NULL OR _next_id IS NULL")
        .withColumn(
            "_across",
            lag(row_struct).over(Window.partitionBy(*keys).orderBy(unique_id)),
        )
        .filter("previous IS NULL")
        .select(*df.columns, col("_across").alias("previous"))
    )
    return (
        lagged.filter("previous IS NOT NULL")
        .drop("_next_id", "range_no")
        .unionByName(bucket_first_rows)
    )
