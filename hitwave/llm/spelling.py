"""Spelling variants: words that differ by one letter, and the usual form of each.

Every word is a path in a trie of words and in one of reversed words.  A split of a word is
thus a pair of integers, the node of what comes before and the node of what follows.  Words
that differ by one replaced letter have the pair around that letter in common; a word with
one letter more has the pair around it where the other is split.  So neighbours are found by
grouping equal pairs, and a group is never larger than the alphabet.

A node's number is computed from its path, so no task needs the whole trie.  With 64 bits
for each node, a billion words have a chance of a few percent that two differing splits are
taken for one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.llm.storage import WorkFolder, small_side
from hitwave.llm.words import mix

#: Letters, ASCII and Latin-1, and the upper-case ones that are lower-cased.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, RAREST = 7, 2
#: How much more frequent a neighbour must be to count as a word's usual form.
FORM_RATIO = 10

_STEP = np.uint64(0x9E3779B97F4A7C15 | 3)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """Words of all texts with their number of occurrences: (`word`, `n`).

    Words are whole runs of letters with A-Z lower-cased, of at least `shortest` letters.
    """
    runs = F.regexp_extract_all(F.translate(F.col(f"`{text_col}`"), UPPER, LOWER), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= rarest)


def trie_nodes(letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node pairs of all splits of some words whose code points follow each other.

    Returns for each word of length L its L + 1 splits: the word's index, the node of the
    letters before and the node of the reversed letters after.
    """
    powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(letters), factor))) for factor in (_STEP, _BACK))
    numbers = mix(letters.astype(np.uint64) + np.uint64(1 << 40))
    before, after = (np.append(np.uint64(0), np.cumsum(numbers * p[:-1])) for p in (powers, inverse))
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(lengths)), lengths + 1)
    begin, end = (ends - lengths)[word], ends[word]
    at = np.arange(len(word)) - word
    return word, mix((before[at] - before[begin]) * inverse[begin]), mix((after[end] - after[at]) * powers[end] + np.uint64(1))


#: A word in a group of equal pairs is split there, or lacks the letter there.  Only the
#: first of a run of equal letters counts as the one that a longer word has more.
SPLIT, LACKS_FIRST, LACKS = 0, 1, 2


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word, before, after = trie_nodes(letters, lengths)
        skipped = np.flatnonzero(np.append(word[1:] == word[:-1], False)) if len(word) else np.zeros(0, int)
        repeated = np.append(False, letters[1:] == letters[:-1])[: len(letters)]
        repeated[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
        role = np.concatenate([np.full(len(word), SPLIT), np.where(repeated, LACKS, LACKS_FIRST)]).astype(np.int8)
        of = np.concatenate([word, word[skipped]])
        keys = (np.concatenate([before, before[skipped]]), np.concatenate([after, after[skipped + 1]]))
        columns = [*(pa.array(key.view(np.int64)) for key in keys), batch.column("id").take(pa.array(of)), batch.column("n").take(pa.array(of)), pa.array(role)]
        yield pa.RecordBatch.from_arrays(columns, ["before", "after", "id", "n", "role"])


def neighbours(words: DataFrame) -> DataFrame:
    """How many words differ from each by one letter, and the most frequent of them.

    Takes (`id`, `word`, `n`) with ids in the order of the words; returns (`id`, `n_near`,
    `form_n`, `form_id`) for words that have neighbours.
    """
    pairs = words.mapInArrow(_pairs, "before long, after long, id long, n long, role byte")
    groups = pairs.groupBy("before", "after").agg(F.collect_list(F.struct("id", "n", "role")).alias("members")).filter(F.size("members") > 1)

    def near(own, other):
        replaced = (own["role"] != SPLIT) & (other["role"] != SPLIT) & (own["id"] != other["id"])
        return replaced | (own["role"] + other["role"] == LACKS_FIRST)

    each = groups.select("members", F.explode("members").alias("own"))
    others = F.filter("members", lambda other: near(F.col("own"), other))
    found = each.select("own.id", F.transform(others, lambda o: F.struct((-o["n"]).alias("less"), o["id"].alias("id"))).alias("others")).filter(F.size("others") > 0)
    best = found.groupBy("id").agg(F.sum(F.size("others")).cast("long").alias("n_near"), F.min(F.array_min("others")).alias("best"))
    return best.select("id", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.id").alias("form_id"))


def last_forms(forms: DataFrame, work: WorkFolder) -> DataFrame:
    """Follow (`id`, `form_id`) links to their ends: (`id`, `root_id`).

    Each round doubles the reach.  A form is many times as frequent as its word, so chains
    are short and never lead back.
    """
    reached = work.saved(forms.select("id", F.col("form_id").alias("root_id")))
    while True:
        further = reached.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        longer = work.saved(reached.join(small_side(further), "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")))
        reached = longer.select("id", "root_id")
        if longer.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """The usual form of every word of a corpus.

    Returns `word`, `form` (the most frequent word one letter away, if it occurs ten times as
    often, else NULL), `root` (the last form on the way from form to form; the word itself
    without one), `n` (occurrences), `n_near` (words one letter away) and `form_n`
    (occurrences of the form).  Of equally frequent neighbours the first by code point is
    taken.  NULL and empty texts have no words; repeated rows count each time.
    """
    work = WorkFolder(docs.sparkSession, "spelling")
    # Ids rise with the words, so a comparison of ids is one of words.
    counted = work.saved(word_counts(docs, text_col, shortest, rarest))
    words = work.saved(counted.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    near = work.saved(neighbours(words))
    formed = words.join(near, "id").filter(F.col("form_n") >= FORM_RATIO * F.col("n")).select("id", "form_id", "form_n")
    formed = work.saved(formed)
    roots = last_forms(formed, work)

    def named(ids: DataFrame, column: str, name: str) -> DataFrame:
        """Put the word of an id column in its place."""
        spelled = words.select(F.col("id").alias(column), F.col("word").alias(name))
        return ids.join(spelled, column).drop(column)

    spelled = named(named(formed.join(roots, "id"), "form_id", "form"), "root_id", "root")
    rows = words.join(near.select("id", "n_near"), "id", "left").join(spelled, "id", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
