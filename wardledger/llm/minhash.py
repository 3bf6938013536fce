"""Shingling, tensored MinHash keys, and exact Jaccard verification of candidates within a task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardledger.llm.batches import (
    chain_hashes,
    hash_texts,
    to_list_array,
    sizes_to_offsets,
    expand_ranges,
    sorted_distinct,
    split_words,
)


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash LSH scheme that defines the near-duplicate threshold and candidate generation.

    Each document gets two collections of ``collection_size`` half keys, each built from ``hashes_per_half`` minhashes.
    Every pair of half keys, one from each collection, forms an LSH table key (Andoni and Indyk, 2006). The defaults
    give 400 tables with six minhashes per key, using 120 minhashes instead of 2,400.
    """

    shingle_words: int = 5
    min_percent: int = 75
    hashes_per_half: int = 3
    collection_size: int = 20
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.hashes_per_half, self.collection_size) < 1
        ):
            raise ValueError(
                "The similarity must be 1 to 100 percent, and all sizes at least 1."
            )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key."""
        collection_miss_prob = (
            1 - similarity**self.hashes_per_half
        ) ** self.collection_size
        return 1 - (1 - collection_miss_prob) ** 2

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's distinct shingle count, half keys and 128-bit shingle set digest."""
        shingle_sets = self._shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        return [
            pa.array(sizes),
            self._half_keys(np.concatenate(shingle_sets), sizes),
            digests,
        ]

    def sketch_with_sets(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's distinct shingle count, half keys and shingle set as 64-bit hashes."""
        shingle_sets = self._shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        return [
            pa.array(sizes),
            self._half_keys(shingles, sizes),
            to_list_array(shingles.view(np.int64), sizes),
        ]

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs by exact Jaccard similarity.

        A tile has one or two blocks; with two, only cross-block pairs are compared. The result maps each merged
        ``component_id`` (``node``) to the smallest one connected to it (``root``), so it has fewer rows than the tile.
        Pairs that are already connected are skipped.
        """
        blocks = tile["block"].to_numpy()
        block_ids, block_sizes = np.unique(blocks, return_counts=True)
        tile = tile.take(
            np.argsort(blocks != block_ids[block_sizes.argmin()], kind="stable")
        )
        n_probes = block_sizes.min()

        nodes = tile["component_id"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        half_keys = (
            pc.list_flatten(tile["halves"])
            .to_numpy()
            .reshape(len(tile), 2, self.collection_size)
        )
        shingles = (
            pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
        )
        codes = shingles.indices.to_numpy()
        offsets = sizes_to_offsets(sizes)
        last_seen_row = np.full(len(shingles.dictionary), -1, np.int32)

        roots = nodes.copy()
        for row in range(n_probes):
            start = row + 1 if len(block_ids) == 1 else n_probes
            candidates = start + np.flatnonzero(roots[start:] != roots[row])
            candidates = candidates[
                (half_keys[candidates] == half_keys[row]).any(axis=2).all(axis=1)
            ]
            if not len(candidates):
                continue
            last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    codes[expand_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= self.min_percent * (sizes[row] + sizes[candidates] - overlap)
            ]
            if len(matches):
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        changed = roots != nodes
        return pa.table({"node": nodes[changed], "root": roots[changed]})

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_texts(words.vocabulary)[words.codes]
        width = self.shingle_words
        count = max(0, len(hashes) - width + 1)
        shingles = chain_hashes(hashes[shift : shift + count] for shift in range(width))

        def get_shingle_set(start: int, stop: int) -> np.ndarray:
            if stop - start >= width:
                return sorted_distinct(shingles[start : stop - width + 1])
            return (
                chain_hashes(hashes[start:stop, None]) if stop > start else hashes[:0]
            )

        offsets = sizes_to_offsets(np.bincount(words.owners, minlength=len(texts)))
        return [
            get_shingle_set(start, stop) for start, stop in pairwise(offsets.tolist())
        ]

    def _half_keys(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Compute the half keys of both collections, in order. Each key's position is included in its hash."""
        n_halves = 2 * self.collection_size
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=(self.hashes_per_half, n_halves), dtype=np.uint32
        )
        values = shingles.astype(np.uint32)
        non_empty = sizes > 0
        offsets = sizes_to_offsets(sizes)[:-1][non_empty]
        minhashes = np.zeros((self.hashes_per_half, len(sizes), n_halves), np.uint64)
        for (hash_index, half_index), multiplier in np.ndenumerate(
            multipliers | np.uint32(1)
        ):
            minhashes[hash_index, non_empty, half_index] = np.minimum.reduceat(
                values * multiplier, offsets
            )
        keys = chain_hashes([np.arange(1, n_halves + 1, dtype=np.uint64), *minhashes])
        return to_list_array(keys.view(np.int64).ravel(), np.full(len(sizes), n_halves))
