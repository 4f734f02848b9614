"""Groups spelling variants: every word of a corpus that is one letter away from a more frequent one.

The vocabulary is searched with bitsets, one per position and letter, whose bits are
the words with that letter there. A word is looked up by and-ing the sets of its
letters, at their own positions and shifted by one to either side, which follows all
words without an error and with one error at the same time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.common import written
from lacuna.session import ship_package

RUN = r"[A-Za-zÀ-ÿ]+"
#: Two words one error apart share their first or their last three letters if they have six or more.
END = 3
#: Words in one index, that is bits in one set.
INDEX_WORDS = 4096
#: Distinct words that a counting task holds before it passes their counts on.
HELD_WORDS = 200_000


def count_words(docs: DataFrame, least_length: int = 2 * END, least_count: int = 5) -> DataFrame:
    """(word, n): the runs of letters in all texts, with A-Z lower-cased, that are long and frequent enough.

    ``docs`` has a column text; null texts have no words, and repeated rows count as often as they occur.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        held, runs = Counter(), re.compile(RUN)
        for batch in batches:
            for text in batch.column("text"):
                for run, n in Counter(runs.findall(text.as_py() or "")).items():
                    if len(run) >= least_length:
                        held[run.encode().lower().decode()] += n
                if len(held) > HELD_WORDS:
                    yield out()
                    held = Counter()
        yield out()

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


class PositionIndex:
    """Sets of words, as bits of one integer each, by the letter at a position and by length."""

    def __init__(self, words: list[str], lengths: set[int]):
        """Index ``words``; those whose length is more than one off all ``lengths`` match nothing and are left out."""
        self.letters: dict[tuple[int, str], int] = {}
        self.of_length: dict[int, int] = {}
        for i, word in enumerate(words):
            if lengths.isdisjoint((len(word) - 1, len(word), len(word) + 1)):
                continue
            bit = 1 << i
            self.of_length[len(word)] = self.of_length.get(len(word), 0) | bit
            for at in enumerate(word):
                self.letters[at] = self.letters.get(at, 0) | bit

    def near(self, word: str) -> tuple[int, int]:
        """The words that are exactly one inserted, deleted or replaced letter away, and those that start with the same three."""
        letters = self.letters.get
        equal = start = sum(self.of_length.values())
        replaced = shorter = 0
        longer = equal
        for i, letter in enumerate(word):
            here = letters((i, letter), 0)
            replaced = replaced & here | equal & ~here
            shorter = (shorter & letters((i - 1, letter), 0) if i else 0) | equal
            equal &= here
            longer = longer & letters((i + 1, letter), 0) | equal
            if i == END - 1:
                start = equal
            if not (replaced | shorter | longer):
                break
        n, length = len(word), self.of_length.get
        return replaced & length(n, 0) | shorter & length(n - 1, 0) | longer & length(n + 1, 0), start


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each word with near words: how many, and the most frequent (ties: the first in code-point order).

    ``words`` has distinct (word, n) of six letters or more. Words meet in buckets by their
    first and by their last letters; a bucket of more than one index is split, and all
    its words are looked up in every part, so no task grows with a common ending.
    """
    spark = words.sparkSession
    ship_package(spark)
    buckets = -(-words.count() // INDEX_WORDS)
    ends = F.array(F.struct(F.lit(True).alias("start"), F.substring("word", 1, END).alias("end")),
                   F.struct(F.lit(False).alias("start"), F.substring("word", -END, END).alias("end")))
    filed = (words.withColumn("e", F.explode(ends))
             .select("word", "n", "e.start", F.pmod(F.xxhash64("e.end"), F.lit(max(buckets, 1))).alias("bucket")))
    parts = filed.groupBy("start", "bucket").agg(F.ceil(F.count(F.lit(1)) / INDEX_WORDS).cast("int").alias("parts"))
    # Every word is held by one part, for the queries of all parts, and asks all parts.
    roles = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.array(
        F.struct(F.col("own").alias("indexed"), other.alias("asked"), F.lit(True).alias("held")),
        F.struct(other.alias("indexed"), F.col("own").alias("asked"), F.lit(False).alias("held")))))
    placed = (filed.join(parts, ["start", "bucket"])
              .withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
              .select("start", "bucket", "word", "n", F.explode(roles).alias("r")).select("start", "bucket", "word", "n", "r.*"))

    def look_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        held, queries = rows[rows["held"]].sort_values(["n", "word"], ascending=[False, True]), rows[~rows["held"]]
        names, counts = held["word"].tolist(), held["n"].tolist()
        index, found = PositionIndex(names, set(queries["word"].str.len())), []
        for word in queries["word"]:
            near, start = index.near(word)
            # Words that share both ends meet twice and count where their starts do.
            near &= start if key[0] else ~start
            if near:
                best = (near & -near).bit_length() - 1
                found.append((word, near.bit_count(), names[best], counts[best]))
        return pd.DataFrame(found, columns=["word", "n_near", "near", "near_n"])

    found = (placed.groupBy("start", "bucket", "indexed", "asked")
             .applyInPandas(look_up, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("b")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", F.col("b.near").alias("near"), (-F.col("b.n")).alias("near_n")))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of (word, n).

    A word's form is its most frequent near word, if that is at least ``ratio`` times (more than once) as
    frequent as the word; its root is reached by following forms. Counts grow along the way, so
    it has no circle, and each round of joins doubles the steps taken.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 at least")
    words = written(words, "words")
    near = near_words(words)
    common = F.col("near_n") >= ratio * F.col("n")
    formed = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("near")).alias("form"),
        F.when(common, F.col("near_n")).alias("form_n")), "word-forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            break
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
