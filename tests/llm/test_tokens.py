"""Test that encoder memory usage stays low and bounded, and that caching never changes token IDs."""

import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import psutil
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import random_text
from wardledger.llm import tokens
from wardledger.llm.batches import hash_texts
from wardledger.llm.tokens import TextEncoder, read_tokenizer


def resident_bytes_after_each_task(num_tasks: int) -> list[int]:
    tokenizer_json = read_tokenizer()
    texts = pa.array([random_text(15_000, 1)])
    rss_bytes = []
    for _ in range(num_tasks):
        TextEncoder(tokenizer_json).encode(texts)
        rss_bytes.append(psutil.Process().memory_info().rss)
    return rss_bytes


def measure_retained_bytes(encoder: TextEncoder, texts: list[str]) -> int:
    encoder.encode(pa.array(["warm up"]))
    tracemalloc.start()
    try:
        for text in texts:
            encoder.encode(pa.array([text]))
        return tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()


def test_worker_memory_does_not_grow_with_task_count():
    # Use a fresh process so that reuse of previously freed memory cannot mask a leak.
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        rss_bytes = executor.submit(resident_bytes_after_each_task, 20).result()
    assert rss_bytes[-1] - rss_bytes[3] < 25 << 20


def test_cache_overhead_per_word_is_small():
    text = random_text(50_000, 1)
    assert measure_retained_bytes(TextEncoder(read_tokenizer()), [text]) < 64 * len(
        set(text.split())
    )


def test_word_cache_stays_near_size_limit():
    encoder = TextEncoder(read_tokenizer(), remembered_bytes=200_000)
    assert (
        measure_retained_bytes(
            encoder, [random_text(1_000, seed) for seed in range(40)]
        )
        < 400_000
    )


@pytest.mark.parametrize("remembered_bytes", [0, 20_000, 1 << 20])
@pytest.mark.parametrize("different_hashes", [1, 100, 2**32])
def test_cache_eviction_and_hash_collisions_preserve_token_ids(
    monkeypatch, remembered_bytes, different_hashes
):
    monkeypatch.setattr(
        tokens,
        "hash_texts",
        lambda texts: hash_texts(texts) % np.uint64(different_hashes),
    )
    encoder = TextEncoder(read_tokenizer(), remembered_bytes)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    batches = [
        [""],
        *(
            [random_text(300, seed), "", random_text(300, seed + 1)]
            for seed in range(5)
        ),
        ["", ""],
    ]
    for texts, (ids, offsets) in [
        (texts, encoder.encode(pa.array(texts))) for texts in batches
    ]:
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
