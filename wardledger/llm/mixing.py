"""Mix sources to target weights using whole documents, solving each source's budget as a subset-sum problem.

Each source first contributes as many full passes as fit in its target. For the remainder, documents are counted by
exact length, a knapsack solver sets a quota per length, and documents are sampled in a seeded order. Only ids and sizes
are shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    nvl2,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from wardledger.llm.frames import (
    WORD_PATTERN,
    deduplicate_by_id,
    unique_column_name,
    sanitized_text,
)
from wardledger.llm.knapsack import select_within_budget
from wardledger.operators.groups import (
    join_null_safe,
    get_shuffle_partitions,
    with_group_position,
    with_range_no,
)
from wardledger.session import broadcast_if_small, materialize_to_parquet


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence of weights is instead assigned round-robin
    to the sources in code-point order, nulls last. The total budget is ``budget_share`` times the corpus size, and each
    document appears at most ``max_repeats`` times. The knapsack solver fills the last ``exact_budget`` of each target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_repeats: int = 1
    exact_budget: int = 65_536
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_repeats < 1
        ):
            raise ValueError(
                "A recipe needs weights and a budget that are not negative, and at least one repeat."
            )


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken``, ``copies`` and ``source``.

    Size is the word count unless ``size`` supplies another measure, such as a token count. Null text has size 0, and
    documents of size 0 are never selected. A null source is treated as its own source. Ties between equal-length
    documents depend only on the seed, so results are deterministic on any cluster. Rows with a null id are dropped and
    the rest are deduplicated by id.
    """
    size = (
        regexp_count(sanitized_text(), lit(WORD_PATTERN))
        if size is None
        else greatest(size, lit(0))
    )
    docs = deduplicate_by_id(
        docs.select(
            col("doc_id").cast("long"),
            "text",
            "source",
            size.cast("long").alias("size"),
        )
    )
    doc_sizes = materialize_to_parquet(docs.drop("text")).withColumn(
        "draw", xxhash64(lit(config.seed), "doc_id")
    )

    # Cells are contiguous hash ranges, so ranking preserves the seeded order regardless of the number of cells.
    doc_sizes = doc_sizes.withColumn(
        "cell", shiftright("draw", 64 - get_shuffle_partitions(doc_sizes).bit_length())
    )
    cell_keys = ["source", "size", "cell"]
    size_counts = materialize_to_parquet(doc_sizes.groupBy("source", "size").count())
    offset = F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("cell")
    ) - col("count")
    cells = (
        doc_sizes.groupBy(*cell_keys)
        .count()
        .select(*cell_keys, offset.alias("earlier"))
    )
    cells = join_null_safe(
        cells, _compute_quotas(size_counts, config), ["source", "size"]
    )

    rank = col("earlier") + row_number().over(
        Window.partitionBy(*cell_keys).orderBy("draw", "doc_id")
    )
    copies = col("passes") + (rank <= col("quota")).cast("long")
    plan = join_null_safe(doc_sizes, cells, cell_keys).withColumn("copies", copies)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return each document as many times as the mix plan specifies, with all columns unchanged."""
    join_key = unique_column_name(docs, "planned_id")
    copies_col = unique_column_name(docs, "copies")
    plan = (
        plan_mix(docs, config, size)
        .filter("copies > 0")
        .select("doc_id", col("copies").cast("int"))
    )
    return (
        deduplicate_by_id(docs)
        .join(
            broadcast_if_small(plan.toDF(join_key, copies_col)),
            col("doc_id") == col(join_key),
        )
        .withColumn(copies_col, explode(sequence(lit(1), copies_col)))
        .drop(join_key, copies_col)
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` column to rows of ``source`` and ``source_size``.

    The budget is allocated by weight. Any excess over a source's ``max_repeats`` cap is redistributed to the others.
    """
    sources = materialize_to_parquet(_with_weights(sources, config.weights))
    weight = col("weight")
    capacity = (col("source_size") * config.max_repeats).cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale > capacity
        remaining_budget = F.sum("source_size") * config.budget_share - F.sum(
            when(is_capped, capacity).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source", "source_size", least(weight * scale, capacity).alias("target")
            )
        scale = next_scale


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit([*named_weights]).cast("array<string>"), lit([*named_weights.values()])
        )
        weight = nvl2(
            "source",
            try_element_at(weight_map, "source"),
            lit(float(weights.get(None, 0))),
        )
    else:
        sources = with_range_no(
            sources.withColumn("is_null", isnull("source")), "is_null", "source"
        )
        sources = with_group_position(
            sources, [], col("range_no"), struct("is_null", "source")
        )
        weight = get(
            lit([*map(float, weights)]), ((col("place") - 1) % len(weights)).cast("int")
        )
    return sources.select(
        "source", "source_size", coalesce(weight, lit(0.0)).alias("weight")
    )


def _compute_quotas(size_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute, per source and size, the full ``passes`` and the ``quota`` of documents that get one extra copy.

    Each task receives one row per distinct length in its source, so fewer than sqrt(2n) rows for a source of n words.
    """
    sources = size_counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    size_counts = join_null_safe(
        size_counts,
        broadcast_if_small(compute_source_targets(sources, config)),
        ["source"],
    )

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        sizes = table["size"].to_numpy()
        counts = table["count"].to_numpy()
        passes, remainder = divmod(
            round(table["target"][0].as_py()), max(1, table["source_size"][0].as_py())
        )
        quotas = np.zeros_like(counts)
        non_empty = sizes > 0
        rng = np.random.default_rng(config.seed)
        quotas[non_empty] = select_within_budget(
            sizes[non_empty], counts[non_empty], remainder, config.exact_budget, rng
        )
        return table.append_column(
            "passes", pa.array(passes * non_empty)
        ).append_column("quota", pa.array(quotas))

    return size_counts.groupBy("source").applyInArrow(
        compute_source_quotas, f"{size_counts.schema.toDDL()}, passes LONG, quota LONG"
    )
