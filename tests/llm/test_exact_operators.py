"""Exact corpus operators against plain Python on small made-up texts with odd rows."""

from __future__ import annotations

import random

import pytest
from expected_llm import benchmark_hits, exact_groups, near_groups, without_repeats
from pyspark.sql import functions as F

from hitwave.llm import decontamination, exact_dedup, near_dedup, secret_scan, substring_dedup
from hitwave.llm.personal_data import find_personal_data


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(7)
    words = ["alpha", "beta", "Gamma", "delta", "é", "x1", "ÄÖ", "the", "of", "😀", "zeta", "eta"]
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "one two", 5: "a " * 400, 6: "a " * 401, 7: "w" * 70_000}
    base = [" ".join(rng.choice(words) + str(rng.randrange(9)) for _ in range(rng.randint(5, 90))) for _ in range(25)]
    for i in range(8, 120):
        own = rng.choice(base).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            own[rng.randrange(len(own))] = rng.choice(words)
        rows[i] = rng.choice([" ", " ", "\n", "  "]).join(own + rng.choice(base).split()[: rng.choice([0, 0, 20])])
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those that the operators add."""
    rows = [(i, text, "s", -1, "k") for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, node long, `key` string").repartition(5)


def results(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


def test_exact_duplicates(docs, texts):
    found = exact_dedup.exact_duplicates(docs)
    assert results(found, "keep_id", "group_size", "kept", "text_sha256") == exact_groups(texts)


def test_one_of_the_repeated_rows_is_kept(docs, texts):
    found = exact_dedup.exact_duplicates(docs.unionByName(docs))
    assert found.filter("kept").count() == len({g[3] for g in exact_groups(texts).values()})


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, texts, size, percent):
    found = near_dedup.near_duplicates(docs, shingle_words=size, percent=percent)
    assert results(found, "n_shingles", "component_id", "kept") == near_groups(texts, size, percent)


def test_near_duplicates_in_dense_regions(docs, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "REGION_NODES", 4)
    found = results(near_dedup.near_duplicates(docs), "component_id")
    expected = near_groups(texts, 5, 80)
    assert sum(found[i][0] == expected[i][1] for i in texts) >= 0.95 * len(texts)


def test_all_links_of_a_large_group_of_edited_copies_are_found(spark, monkeypatch):
    """Copies with two edits are similar only to the few that share an edited place."""
    monkeypatch.setattr(near_dedup, "REGION_NODES", 20)
    rng = random.Random(3)
    rows = {}
    for i in range(600):
        own = [f"w{k}" for k in range(100)]
        for place in rng.sample(range(100), rng.choice([1, 2, 2, 3])):
            own[place] = f"edit{i}x{place}"
        rows[i] = " ".join(own)
    sets = [{hash(tuple(w[k : k + 5])) for k in range(96)} for w in (t.split() for t in rows.values())]
    root = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            common = len(one & sets[b])
            if root[a] != root[b] and 100 * common >= 80 * (192 - common):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = results(near_dedup.near_duplicates(spark.createDataFrame([*rows.items()], "doc_id long, text string")), "component_id")
    assert [found[i][0] for i in rows] == root


def test_repeated_passages(docs, texts):
    found = substring_dedup.remove_repeated_passages(docs)
    assert results(found, "n_words", "n_removed", "kept_sha256") == without_repeats(texts, 13)


def test_benchmark_overlap_in_one_and_many_slices(spark, docs, texts, monkeypatch):
    items = {k: " ".join((texts[k * 9] or "").split()[: k * 3]) for k in range(1, 13)} | {50: None, 51: "x1, X1"}
    table = spark.createDataFrame([*items.items(), (3, items[3])], "item_id long, text string")
    expected = benchmark_hits(texts, items, 13)
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert results(decontamination.benchmark_overlap(docs, table), *columns) == expected
    monkeypatch.setattr(decontamination, "SLICE_WORDS", 60)
    assert results(decontamination.benchmark_overlap(docs, table), *columns) == expected


def test_many_items_that_share_a_prompt(spark):
    """Items and texts are made up for the test; the prompt's two windows are in every item."""
    prompt = " ".join(f"p{k}" for k in range(14))
    items = {k: f"{prompt} q{k} r{k}" for k in range(300)}
    rows = {1: prompt, 2: f"x {prompt} q7", 3: prompt.rsplit(" ", 2)[0], 4: "y " * 400 + prompt, 5: items[3]}
    found = decontamination.benchmark_overlap(
        spark.createDataFrame([*rows.items()], "doc_id long, text string"), spark.createDataFrame([*items.items()], "item_id int, text string")
    )
    assert results(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == benchmark_hits(rows, items, 13)


def test_personal_data_spans(spark):
    """All addresses and numbers are made up for the test."""
    rows = {1: "😀 x@y.example.com, 1.2.3.4.5 999.1.1.1", 2: "4111 1111 1111 1111 and +1 (555) 010-0199", 3: None, 4: "a" * 50_000 + "@x", 5: "1" * 50_000}
    found = results(find_personal_data(spark.createDataFrame([*rows.items()], "doc_id long, text string")), "spans")
    assert found == {1: ("email:2:17,ip:19:26",), 2: ("card:0:19,phone:24:41",), 3: ("",), 4: ("",), 5: ("",)}


def test_loose_formats_of_personal_data_are_added(spark):
    """All addresses and numbers are made up for the test."""
    rows = [(i, f"Call +1 555 01{i % 10}-{1000 + i} or mail ann{i}@mail.example.com today") for i in range(300)]
    rows += [(i, f"Order {i * 7919 % 9_000_000 + 1_000_000} of part {i * 104_729 % 10**9:09} has shipped") for i in range(300, 600)]
    odd = {600: "Call (555) 013-1234 or", 601: "or mail bob (at) mail.example.com today", 602: "Call +1 555 014-1234 10.20.30.40", 603: "Order 1234567 of part 123456789 has"}
    found = results(find_personal_data(spark.createDataFrame(rows + [*odd.items()], "doc_id long, text string")), "n_phone", "spans")
    assert [found[i] for i in odd] == [(0, "phone:5:19"), (0, "email:8:33"), (0, "ip:21:32,phone:5:20"), (0, "")]


def test_secrets_of_one_owner_are_live_and_shared_ones_are_examples(spark):
    """All credentials are made up for the test."""
    own, shared = "Zx9Lk2Qw8Er7Ty6Ui5Op4As3", "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8"
    rows = [(1, f"é {own}", "a"), (2, shared, "a"), (3, shared, "b"), (4, "secret:token:abcdef PASSWORD = 'hunter22'", None), (5, None, "a"), (6, "AKIA" + "B" * 16 + " " + "0f" * 12, "b")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert results(found, "spans") == {1: ("live:2:26",), 2: ("",), 3: ("",), 4: ("assign:20:40",), 5: ("",), 6: ("access:0:20,hex:21:45",)}


def test_a_token_in_many_documents_of_one_owner_is_an_example(spark):
    """All credentials are made up for the test."""
    copied, own = "Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8", "Zx9Lk2Qw8Er7Ty6Ui5Op4As3"
    rows = [(i, copied, "a") for i in range(40)] + [(40, own, "a"), (41, own, "a")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert results(found, "spans") == {i: ("live:0:24" if i >= 40 else "",) for i in range(42)}


def test_a_token_may_have_its_first_digit_or_letter_late(spark):
    """All credentials are made up for the test."""
    rows = [(1, "k" * 60 + "7"), (2, "7/" * 30 + "k"), (3, "k" * 61), (4, "7/" * 31)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert results(found, "spans") == {1: ("live:0:61",), 2: ("live:0:61",), 3: ("",), 4: ("",)}


def test_empty_tables(docs):
    none = docs.filter(F.lit(False))
    for operator in (exact_dedup.exact_duplicates, near_dedup.near_duplicates, substring_dedup.remove_repeated_passages, find_personal_data, secret_scan.find_secrets):
        assert operator(none).count() == 0
    assert decontamination.benchmark_overlap(docs, none, item_id_col="doc_id").filter("n_hit > 0").isEmpty()
