"""Spelling variants against plain Python; all texts are made up for the test."""

from __future__ import annotations

import collections
import random
import re

from hitwave.llm.spelling import spelling_variants


def expected_variants(texts: list[str | None]) -> dict[str, tuple]:
    counts = collections.Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(long) == len(short) + 1 and any(short == long[:k] + long[k + 1 :] for k in range(len(long)))

    found = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(found[w], key=lambda v: (-words[v], v)) for w in words if found[w]}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def last(word: str) -> str:
        return last(form[word]) if word in form else word

    return {w: (form.get(w), last(w), n, len(found[w]), words.get(form.get(w))) for w, n in words.items()}


def results(df) -> dict[str, tuple]:
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(9)
    base = ["aabbaab", "abababab", "Ääpfelbaum", "mississippi", "zzzzzzz", "bookkeeper", "straßenbahn"]
    texts: list[str | None] = [None, "", "1 2", "short words only", "q" * 3000, "Q" * 3000 + " " + "q" * 2999, "q" * 2999]
    for word in base:
        texts += [f"{word},"] * rng.choice([3, 25, 300])
    for _ in range(1500):
        word = list(rng.choice(base))
        for _ in range(rng.choice([1, 1, 2])):
            k = rng.randrange(len(word))
            word[k : k + 1] = rng.choice([[], ["a"], ["b"], [word[k]] * 2, ["ÿ"]])
        texts.append("".join(word) + "-x")
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string").repartition(5)
    found = results(spelling_variants(docs))
    assert found == expected_variants(texts)
    assert any(v[0] for v in found.values()) and max(v[3] for v in found.values()) > 5


def test_forms_are_followed_to_the_last(spark):
    chain = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000}
    docs = spark.createDataFrame([(f"{word} " * n,) for word, n in chain.items()], "text string")
    assert {w: v[:2] for w, v in results(spelling_variants(docs)).items()} == {
        "abcdefg": ("abcdefgh", "abcdefghij"), "abcdefgh": ("abcdefghi", "abcdefghij"),
        "abcdefghi": ("abcdefghij", "abcdefghij"), "abcdefghij": (None, "abcdefghij"),
    }


def test_ties_go_to_the_first_word_and_an_empty_table_has_none(spark):
    docs = spark.createDataFrame([("commone " * 20 + "commonf " * 20 + "common " * 9 + "commona " * 2,)], "text string")
    assert results(spelling_variants(docs))["commona"] == ("commone", "commone", 2, 2, 20)
    assert results(spelling_variants(docs.filter("text IS NULL"))) == {}
