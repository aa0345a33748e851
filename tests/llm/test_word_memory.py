import tracemalloc

import numpy as np

from shadowsync.llm.words import WordMemory


def test_words_keep_their_numbers():
    memory, known = WordMemory(limit=5000), {}
    random = np.random.default_rng(1)
    for _ in range(200):
        hashes = np.unique(random.integers(0, 20_000, 150).astype(np.uint64))
        numbers, new, forgotten = memory.new(hashes)
        assert forgotten == (len(known) > 5000)
        if forgotten:
            known = {}
        fresh = [i for i, h in enumerate(hashes.tolist()) if h not in known]
        for i in fresh:
            known[int(hashes[i])] = len(known)
        assert new.tolist() == fresh
        assert numbers.tolist() == [known[h] for h in hashes.tolist()]


def test_a_million_words_take_little_memory():
    memory = WordMemory()
    tracemalloc.start()
    for part in np.array_split(np.arange(1_000_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), 20):
        memory.new(part)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 40_000_000
