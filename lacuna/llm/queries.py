"""Named jobs over the corpus tables, each a function ``(spark, folder)`` returning a DataFrame.

``folder`` holds the tables ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.ordering import row_index
from lacuna.llm.archive import build_index, read_archive, write_archive
from lacuna.llm.common import crc_bucket, written
from lacuna.llm.language import fit_languages, identify_languages
from lacuna.llm.leaks import find_leaks
from lacuna.llm.mixing import mix_sources
from lacuna.llm.near_duplicates import near_duplicate_groups
from lacuna.llm.quality import fit_quality, score_quality
from lacuna.llm.ranking import rank_documents
from lacuna.llm.search import quantised, top_k
from lacuna.llm.substrings import remove_repeats
from lacuna.llm.toxicity import fit_toxicity, score_toxicity
from lacuna.llm.urls import judge_urls
from lacuna.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(modulus: int, rest: int):
    return F.coalesce(crc_bucket("doc_id", modulus) == rest, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a third of the documents is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").cast("int").alias("label"))
    model = fit_toxicity(docs, labels.where(crc_bucket("doc_id", 3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a fifth of the documents is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    model = fit_quality(docs, labels.where(crc_bucket("doc_id", 5) != 0))
    return score_quality(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    labels = docs.where(crc_bucket("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))
    model = fit_languages(docs, labels)
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"))


def ranked_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in order of name, null last."""
    names = docs.select("source").distinct().withColumn("last", F.col("source").isNull())
    return row_index(names, ["last", "source"], "place").select("source", ((F.col("place") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources have their ranked weights."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, ranked_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


#: Host, path and verdict of the rules that ``url_verdicts`` applies.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides each page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hex and the group of near copies it belongs to."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files, index them, and list the captures as read back through the index."""
    archive, index = fresh_dir(spark, "warc"), fresh_dir(spark, "warc-index")
    write_archive(table(spark, folder, "pages"), archive)
    build_index(spark, archive, index)
    return read_archive(spark, index, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the largest inner product for every fiftieth vector."""
    rows = written(quantised(table(spark, folder, "embeddings")), "vectors")
    return top_k(rows, rows.where("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and the similarity."""
    return find_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
