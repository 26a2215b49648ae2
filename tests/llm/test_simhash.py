"""SimHash fingerprints, their index and the groups against plain Python; texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from expected_llm import LOWER, WORD

from hitwave.llm import simhash


def expected_groups(rows: dict[int, str | None]) -> dict[int, tuple[str, int]]:
    prints = {}
    for i, text in rows.items():
        words = re.findall(WORD, (text or "").translate(LOWER))
        grams = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(grams))
    root = {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            least = min(root[b] for b in rows if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least != root[a]
            root[a] = least
    return {i: (f"{prints[i]:016x}", root[i]) for i in rows}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE", 5: "two words", 6: "x " * 90_000, 7: "é😀 ß two\x0bthree Four"}
    base = [" ".join(f"w{rng.randrange(400)}" for _ in range(300)) for _ in range(12)]
    for i in range(8, 150):
        own = rng.choice(base).split()
        for _ in range(rng.choice([0, 1, 3, 8])):
            own[rng.randrange(len(own))] = "Edited"
        rows[i] = rng.choice([" ", "\n"]).join(own)
    return rows


def test_groups_equal_those_of_all_pairs(spark, texts):
    rows = [(i, text, "clash", 7) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, component_id int").repartition(6)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert found == expected_groups(texts)


def test_dense_regions_are_dealt_out_without_losing_links(spark, texts, monkeypatch):
    monkeypatch.setattr(simhash, "PART_NODES", 5)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(docs).collect()} == {i: g[1] for i, g in expected_groups(texts).items()}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "other words here")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash.simhash_groups(docs).collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.simhash_groups(docs.filter("doc_id < 0")).count() == 0


def test_index_finds_what_accumulates_few_differences():
    """Regions of very different sizes side by side, some of them with many close values."""
    rng = np.random.default_rng(2)
    region = np.repeat(np.arange(40), rng.choice([1, 2, 9, 70, 700], 40))
    values = rng.integers(0, 1 << 48, len(region)).astype(np.uint64)
    close = rng.random(len(region)) < 0.5
    values[close] = 1 << 20
    for _ in range(3):
        values[close] ^= np.uint64(1) << rng.integers(0, 48, close.sum()).astype(np.uint64)
    index = simhash.GrayIndex(values, region)
    found = [(r, *sorted((int(x), int(y)))) for a, b in index.linked() for r, x, y in zip(index.region[a], index.values[a], index.values[b], strict=True)]
    expected = []
    for r in range(40):
        own = values[region == r]
        for k, x in enumerate(own):
            expected += [(r, *sorted((int(x), int(y)))) for y in own[k + 1 :][simhash.few_differences(own[k + 1 :] ^ x)]]
    assert sorted(found) == sorted(expected)
