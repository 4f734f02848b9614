"""Turns a raw document table into a training mix, stage by stage.

Every stage takes the session, the documents its predecessor kept and the folder
of the other tables. ``run`` writes each stage's result below the shared
checkpoint folder and reads it back, so that a lost executor costs one stage's
reread. Where rows repeat a doc_id, each different text is a document of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.common import written
from lacuna.llm.language import UNDETERMINED, fit_languages, identify_languages
from lacuna.llm.leaks import find_leaks
from lacuna.llm.mixing import mix_sources, take
from lacuna.llm.near_duplicates import near_duplicate_groups
from lacuna.llm.queries import ranked_weights, table
from lacuna.llm.substrings import remove_repeats


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` that tells different texts under one id apart; rows without an id come last."""
    return docs.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language, that is null texts and those without letters, also if no labels teach any."""
    model = fit_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest doc_id; equal rows count once."""
    keyed = with_keys(docs)
    first = near_duplicate_groups(keyed).where("doc_id = component_id").select("doc_id").distinct()
    # The number of documents kept follows the corpus, so texts and ids always meet in a sorted join.
    kept = keyed.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.withColumn("doc_id", F.col("doc_id.doc_id")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that earlier documents hold; texts without any stay as they are, emptied documents go."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = with_keys(docs)
    leaks = written(find_leaks(keyed, table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaked")
    return keyed.join(leaks, "doc_id", "left_anti").withColumn("doc_id", F.col("doc_id.doc_id")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents until each source has its share of the words."""
    return take(mix_sources(docs, ranked_weights(docs)))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
