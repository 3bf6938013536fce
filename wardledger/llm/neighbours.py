"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cannot cause task skew. Each shard
has its own forest. Queries run against each shard in blocks, leaf candidates are reranked exactly, and Spark keeps the
top k per query across all shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wardledger.llm.batches import sizes_to_offsets, expand_ranges
from wardledger.llm.forest import RandomProjectionForest, ForestSettings
from wardledger.llm.frames import deduplicate_by_id
from wardledger.session import broadcast_if_small

SHARD_ROWS = 16_384

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    forest: ForestSettings | None = ForestSettings(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the top ``k`` neighbours found per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact cosine similarity. A query never matches its
    own id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned. Only vectors of
    the same dimension are compared. Rows with a null id are dropped, as are null or zero vectors and those containing
    null or non-finite values; the rest are deduplicated by id. ``forest=None`` runs an exact brute-force search.
    """
    if k < 1 or shard_rows < 1:
        raise ValueError("Both k and shard_rows must be at least 1.")
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)

    def count_partitions(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("dimensions").agg(
            ceil(count("*") / shard_rows).alias(output_col)
        )

    grid = broadcast_if_small(
        count_partitions(vectors, "shards").join(
            count_partitions(queries, "blocks"), "dimensions"
        )
    )
    shards = vectors.join(grid, "dimensions").withColumns(
        {
            "shard": _hash_partition_id("shards"),
            "block": _explode_partition_ids("blocks"),
        }
    )
    blocks = queries.join(grid, "dimensions").withColumns(
        {
            "shard": _explode_partition_ids("shards"),
            "block": _hash_partition_id("blocks"),
        }
    )
    group_keys = ["dimensions", "shard", "block"]
    shards, blocks = (
        df.select(*group_keys, "vec_id", "embedding").groupBy(*group_keys)
        for df in (shards, blocks)
    )
    search = partial(_search_shard, k, forest)
    candidates = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: search(shard, block),
        "query_id LONG, vec_id LONG, score DOUBLE",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 5
) -> float:
    """Return recall@k of ``results`` against a brute-force search, or 1 if there are no true neighbours."""
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
    ground_truth = find_nearest_neighbours(vectors, queries, k, forest=None).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[
        0
    ]


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("embedding")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = df.filter(is_finite & exists("embedding", lambda value: value != 0))
    return deduplicate_by_id(df, "vec_id", "embedding").withColumn(
        "dimensions", size("embedding")
    )


def _hash_partition_id(partition_count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(partition_count_col))


def _explode_partition_ids(partition_count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(partition_count_col) - 1))


def _read_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id.

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow or underflow when squaring.
    """
    table = table.sort_by("vec_id")
    matrix = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(matrix, -exponents)


def _search_shard(
    k: int, settings: ForestSettings | None, shard: pa.Table, block: pa.Table
) -> pa.Table:
    """Return the shard's top ``k`` for each query in the block. Duplicate vectors are indexed and scored once."""
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    ids, matrix = _read_vectors(shard)
    matrix, inverse, counts = np.unique(
        matrix, axis=0, return_inverse=True, return_counts=True
    )
    ids = ids[np.argsort(inverse, kind="stable")]
    offsets = sizes_to_offsets(counts)
    norms = np.linalg.norm(matrix, axis=1)
    forest = (
        RandomProjectionForest(matrix / norms[:, None], settings) if settings else None
    )

    results = []
    for query_id, query in zip(*_read_vectors(block), strict=True):
        norm = np.linalg.norm(query)
        # Keep k + 1 candidates throughout, since one may be the query itself.
        rows = (
            forest.candidates(query / norm, k + 1) if forest else np.arange(len(matrix))
        )
        scores = np.einsum("ij,j->i", matrix[rows], query) / (norms[rows] * norm)
        is_top = scores >= np.sort(scores)[-k - 1 :][0]
        top_counts = np.minimum(counts[rows[is_top]], k + 1)
        top_ids = ids[expand_ranges(offsets[rows[is_top]], top_counts)]
        scores = np.repeat(scores[is_top], top_counts)
        order = np.lexsort((top_ids, -scores))
        order = order[top_ids[order] != query_id][:k]
        results.append((np.full(len(order), query_id), top_ids[order], scores[order]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=_RESULT_SCHEMA,
    )
