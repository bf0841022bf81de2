"""Memory that a worker takes for large inputs, which are made up for these tests."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa

from fleetflow.llm import language_model, near_duplicates, toxicity


def megabytes(run) -> tuple[float, object]:
    tracemalloc.start()
    try:
        out = run()
        return tracemalloc.get_traced_memory()[1] / 1e6, out
    finally:
        tracemalloc.stop()


def test_a_large_family_is_compared_in_little_memory():
    n = 3000
    sets = [np.array([i // 2, *range(n, n + 9)], np.uint64) for i in range(n)]  # 10 of 10 or 9 of 11 in common
    peak, root = megabytes(lambda: near_duplicates.linked_forest(sets, 85))
    assert root.tolist() == [i // 2 * 2 for i in range(n)]
    assert peak < 150


def test_words_and_pairs_are_counted_in_little_memory():
    texts = [" ".join(f"w{(i * 7919 + k) % 300_000}" for k in range(3000)) for i in range(1500)]
    batches = [pa.RecordBatch.from_arrays([pa.array(texts[i:i + 100])], names=["text"]) for i in range(0, 1500, 100)]
    total = {1: 0, 2: 0}

    def run():
        for part in language_model._partial_counts(batches, 8):
            for size, counts in zip(part["size"].to_pylist(), part["counts"], strict=True):
                total[size] += int(counts.values.to_numpy().sum())

    peak, _ = megabytes(run)
    assert total == {1: 1500 * 3001, 2: 1500 * 3001}
    assert peak < 100


def test_entries_of_one_large_batch_are_counted_in_little_memory():
    texts = [" ".join(f"{i}x{k}" for k in range(100)) for i in range(6000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([i % 2 for i in range(6000)])], names=["text", "toxic"])
    total = [0, 0]

    def run():
        for part in toxicity._entry_counts([batch], lambda text: set(re.findall(r"\S+", text))):
            total[0] += sum(part["clean"].to_pylist())
            total[1] += sum(part["toxic"].to_pylist())

    peak, _ = megabytes(run)
    assert total == [300_000, 300_000]
    assert peak < 50
