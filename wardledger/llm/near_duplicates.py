"""Near-duplicate clustering with tensored MinHash LSH, verifying every match on the full shingle sets.

Candidate pairs are never materialized as rows. Instead, documents are partitioned into *tiles* of bounded size, and
each task compares the documents in its tile that share an LSH table key.

1. Deduplicate documents with identical shingle sets.
2. Assign each document to a *home* group, keyed by the smallest id in any of its buckets. Large groups are split into
   overlapping tiles. This finds nearly all matches while shuffling each set only once or twice.
3. Compare the remaining candidates, which lie in different home groups or tiles, block by block. An exact upper bound
   first prunes those that only share boilerplate, and blocks of the same duplicate group are not compared.

Bucket sizes are not capped, so the groups are the connected components of all verified candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    nvl2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from wardledger.llm.batches import map_texts
from wardledger.llm.frames import deduplicate_by_id, get_texts_by_id
from wardledger.llm.minhash import TensoredMinHash
from wardledger.operators.graph import connected_components
from wardledger.operators.groups import first_in_group
from wardledger.session import broadcast_if_small, materialize_to_parquet

BLOCK_SHINGLES = 250_000

# Fixed overhead added to each document's shingle count, to bound the number of tiny documents per block.
_DOCUMENT_OVERHEAD_SHINGLES = 128


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: TensoredMinHash = TensoredMinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each document.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle uses its whole word sequence
    as its only shingle. Null or blank text has no shingles and never matches. Rows with a null id are dropped and the
    rest are deduplicated by id. ``block_shingles`` controls task size and does not affect the result.
    """
    docs = get_texts_by_id(docs)
    sketches = materialize_to_parquet(
        map_texts(
            docs, minhash.sketch, "n_shingles LONG, halves ARRAY<LONG>, digest BINARY"
        )
    )
    non_empty_sketches = sketches.filter("n_shingles > 0")

    home_groups = broadcast_if_small(
        _assign_home_groups(first_in_group(non_empty_sketches, ["digest"], "doc_id"))
    )
    sketch_schema = "n_shingles LONG, halves ARRAY<LONG>, shingles ARRAY<LONG>"
    candidates = materialize_to_parquet(
        map_texts(
            docs.join(home_groups, "doc_id"), minhash.sketch_with_sets, sketch_schema
        )
    )
    members = _link_within_homes(candidates, minhash, block_shingles)
    members = _link_across_units(candidates, members, minhash, block_shingles)

    components_by_digest = (
        non_empty_sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .join(members, "doc_id", "left")
        .filter("copies > 1 OR component_id != doc_id")
        .select("digest", coalesce("component_id", "doc_id").alias("component_id"))
    )
    return (
        sketches.join(broadcast_if_small(components_by_digest), "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all columns unchanged."""
    duplicates = (
        find_near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    )
    duplicates = broadcast_if_small(duplicates)
    docs = deduplicate_by_id(docs)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _find_shared_half_keys(sketches: DataFrame, group_col: str) -> DataFrame:
    """Return each document's half keys that also occur under another ``group_col`` value.

    Only documents with shared half keys in both collections are returned. A table key can only be shared if both its
    halves are, so the other documents need no table keys.
    """
    in_first = (col("pos") < col("n_halves") / 2).alias("in_first")
    half_keys = sketches.select(
        "doc_id",
        col(group_col).alias("owner"),
        size("halves").alias("n_halves"),
        posexplode("halves"),
    ).select("doc_id", "owner", in_first, col("col").alias("half"))
    return (
        half_keys.join(
            _find_shared_values(half_keys, "half", "owner"), "half", "left_semi"
        )
        .groupBy("doc_id")
        .agg(
            collect_list(when(col("in_first"), col("half"))).alias("firsts"),
            collect_list(when(~col("in_first"), col("half"))).alias("seconds"),
        )
        .filter("size(firsts) > 0 AND size(seconds) > 0")
    )


def _find_shared_values(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Return values that occur in multiple groups, materialized so Spark can split a skewed join on a hot key."""
    is_shared = (F.min(group_col) != F.max(group_col)).alias("several")
    return materialize_to_parquet(
        df.groupBy(value_col).agg(is_shared).filter("several").select(value_col)
    )


def _assign_home_groups(sketches: DataFrame) -> DataFrame:
    """Assign a ``home`` to each document that shares a table key: the smallest id in any of its shared buckets."""
    buckets = (
        materialize_to_parquet(_find_shared_half_keys(sketches, "doc_id"))
        .select("doc_id", "seconds", explode("firsts").alias("first"))
        .select("doc_id", "first", explode("seconds").alias("second"))
        .select("doc_id", xxhash64("first", "second").alias("table_key"))
    )
    min_ids = buckets.groupBy("table_key").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    min_ids = materialize_to_parquet(min_ids.filter("size > 1").drop("size"))
    return (
        buckets.join(min_ids, "table_key")
        .groupBy("doc_id")
        .agg(F.min("leader").alias("home"))
    )


def _required_block_count(block_shingles: int) -> Column:
    return ceil(
        F.sum(col("n_shingles") + _DOCUMENT_OVERHEAD_SHINGLES) / block_shingles
    ).alias("blocks")


def _with_block_count(
    docs: DataFrame, group_col: str, block_shingles: int
) -> DataFrame:
    """Add the number of ``blocks`` that the document's group requires, or null if it fits in one."""
    large_groups = (
        docs.groupBy(group_col)
        .agg(_required_block_count(block_shingles))
        .filter("blocks > 1")
    )
    return docs.join(broadcast_if_small(large_groups), group_col, "left")


def _assign_block(salt: int) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), coalesce("blocks", lit(1)))


def _link_within_homes(
    candidates: DataFrame, minhash: TensoredMinHash, block_shingles: int
) -> DataFrame:
    """Assign each candidate a provisional ``component_id`` and a ``unit`` that needs no further internal comparisons.

    In a large home group each document is hashed to two tiles, which connects duplicate groups that span many tiles.
    """
    candidates = _with_block_count(candidates, "home", block_shingles).withColumn(
        "component_id", col("doc_id")
    )
    blocks = array_distinct(array(_assign_block(0), _assign_block(1)))
    tiles = candidates.withColumn("block", explode(blocks)).withColumn(
        "tile", array("home", "block")
    )
    members = _merge_components(
        candidates.drop("halves", "shingles"), _verify_candidates(tiles, minhash)
    )
    unit = xxhash64("home", when(col("blocks").isNotNull(), col("component_id")))
    return materialize_to_parquet(members.withColumn("unit", unit).drop("blocks"))


def _link_across_units(
    candidates: DataFrame,
    members: DataFrame,
    minhash: TensoredMinHash,
    block_shingles: int,
) -> DataFrame:
    """Compare candidates across units and assign each its final ``component_id``."""
    cross_unit_docs = _find_cross_unit_candidates(candidates, members, minhash)
    if not cross_unit_docs.isEmpty():
        members = _merge_components(
            members,
            _verify_candidates(
                _build_block_pairs(cross_unit_docs, block_shingles), minhash
            ),
        )
    return members.select("doc_id", "component_id")


def _find_cross_unit_candidates(
    candidates: DataFrame, members: DataFrame, minhash: TensoredMinHash
) -> DataFrame:
    """Return documents that share half keys with other units, and enough shingles to possibly reach the threshold."""
    labels = members.select("doc_id", "component_id", "unit")
    shared_keys = _find_shared_half_keys(
        candidates.select("doc_id", "halves").join(labels, "doc_id"), "unit"
    )
    unresolved = candidates.join(
        broadcast_if_small(labels.join(shared_keys, "doc_id", "left_semi")), "doc_id"
    )

    shingles = unresolved.select(
        "doc_id", "n_shingles", "unit", explode("shingles").alias("shingle")
    )
    below_threshold = (
        shingles.join(
            _find_shared_values(shingles, "shingle", "unit"), "shingle", "left_anti"
        )
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(
            100 * (col("n_shingles") - col("count"))
            < minhash.min_percent * col("n_shingles")
        )
    )
    return materialize_to_parquet(
        unresolved.join(below_threshold, "doc_id", "left_anti")
    )


def _build_block_pairs(docs: DataFrame, block_shingles: int) -> DataFrame:
    """Split documents into blocks and replicate each document to one tile per block that may contain a match.

    Blocks are formed within each ``party``: either a unit larger than one block, or the rest of a home group.
    """
    party_key = nvl2("blocks", "unit", xxhash64("home"))
    docs = (
        _with_block_count(docs, "unit", block_shingles)
        .withColumn("party", party_key)
        .drop("blocks")
    )
    has_multiple_units = (F.min("unit") != F.max("unit")).alias("is_mixed")
    party_stats = materialize_to_parquet(
        docs.groupBy("party").agg(
            _required_block_count(block_shingles), has_multiple_units
        )
    )

    half_keys = docs.select(
        "party", size("halves").alias("n_halves"), posexplode("halves")
    ).distinct()
    party_pairs = (
        half_keys.join(half_keys.select(col("party").alias("other"), "col"), "col")
        .filter("party != other")
        .groupBy("party", "other")
        .agg(expr("any(pos < n_halves / 2) AND any(pos >= n_halves / 2) AS in_both"))
        .filter("in_both")
        .select("party", "other")
    )
    candidate_blocks = (
        party_pairs.union(party_stats.filter("is_mixed").select("party", "party"))
        .join(party_stats.select(col("party").alias("other"), "blocks"), "other")
        .select(
            "party",
            "other",
            explode(sequence(lit(0).cast("long"), col("blocks") - 1)).alias("number"),
        )
        .select("party", xxhash64("other", "number").alias("other_block"))
    )
    return (
        docs.join(
            broadcast_if_small(candidate_blocks.join(party_stats, "party")), "party"
        )
        .withColumn("block", xxhash64("party", _assign_block(0)))
        .withColumn("tile", sort_array(array("block", "other_block")))
    )


def _verify_candidates(tiles: DataFrame, minhash: TensoredMinHash) -> DataFrame:
    tiles = tiles.select(
        "tile", "block", "component_id", "n_shingles", "halves", "shingles"
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: minhash.confirm(tile), "node LONG, root LONG"
    )


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``component_id`` with the smallest one connected to it through ``edges``.

    Each tile's edges already form star graphs, so only the few edges between roots need iterative connected components.
    """
    by_node = edges.groupBy("node")
    parents = materialize_to_parquet(
        by_node.agg(F.min("root").alias("parent"), collect_set("root").alias("roots"))
    )
    roots = parents.select(explode("roots").alias("node"), "parent").distinct()
    roots_with_parents = parents.join(roots, "node", "left_semi").select(
        "node", "parent"
    )
    root_edges = materialize_to_parquet(
        roots.filter("node != parent").union(roots_with_parents).toDF("a", "b")
    )

    members = _relabel_components(members, parents.select("node", "parent"))
    if root_edges.isEmpty():
        return members
    components = materialize_to_parquet(connected_components(root_edges))
    min_ids = broadcast_if_small(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return _relabel_components(
        members, components.join(min_ids, "component").select("node", "smallest")
    )


def _relabel_components(members: DataFrame, id_mapping: DataFrame) -> DataFrame:
    relabelled = members.join(
        id_mapping.toDF("component_id", "new_id"), "component_id", "left"
    )
    return relabelled.withColumn(
        "component_id", coalesce("new_id", "component_id")
    ).drop("new_id")
