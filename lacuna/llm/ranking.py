"""Ranked lexical search over whole texts by score intervals, without looking any document up.

Each task holds the postings of its documents, per term from the greatest impact down,
and reads the lists of a query side by side. What it has read of a document is a lower
bound of its score; the next impact of every list it has not met it in makes the upper
one. It reads on until no other document can reach the k-th, and the scores of those
left are exact. The best of all tasks are merged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.common import written
from lacuna.session import ship_package

#: Runs of ASCII letters and digits and of any character beyond ASCII, in UTF-8 with A-Z lower-cased.
TERM = rb"[0-9a-z\x80-\xff]+"
#: Distinct terms of the queries that are searched in one pass over the documents; every task gets them.
PASS_TERMS = 500_000
#: Entries that are read first from each list; every further read is twice as long.
FIRST_READ = 64


def terms_of(text: str | None) -> list[bytes]:
    return re.findall(TERM, text.encode("utf-8", "replace").lower()) if text else []


def weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def impacts(weights: np.ndarray, tf: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document's score: its weight, damped in long documents (whole numbers throughout)."""
    damping = 10 + 90 * length * n_docs // max(n_terms, 1)
    return weights * (1_000_000_000 * tf // (1000 * tf + 8 * damping))


def search_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that can be among the k best with a score of ``floor`` or more, and their exact scores.

    Each list has documents (from 0 to ``n_docs``) and impacts, greatest first.
    """
    lower, met = np.zeros(n_docs), np.zeros((len(lists), n_docs), bool)
    at, size = 0, FIRST_READ
    while True:
        for i, (docs, own) in enumerate(lists):
            read = docs[at:at + size]
            lower[read] += own[at:at + size]
            met[i, read] = True
        at, size = at + size, 2 * size
        # Whole numbers far below 2 ** 53, so that floating point is exact.
        ahead = np.array([own[at] if at < len(own) else 0 for _, own in lists], float)
        upper = lower + ahead.sum() - ahead @ met
        least = max(floor, np.partition(lower, n_docs - k)[n_docs - k] if n_docs > k else 0, 1)
        left = np.flatnonzero(upper >= least)
        if (upper[left] == lower[left]).all():
            return left, lower[left].astype(np.int64)


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, tfs) per document with any term: its length in terms, and those of the vocabulary with their counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, terms, tfs = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                found = terms_of(text.as_py())
                if found:
                    held = {known.value[t]: n for t, n in Counter(found).items() if t in known.value}
                    ids.append(doc_id)
                    lengths.append(len(found))
                    terms.append(list(held))
                    tfs.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.as_py() for i in ids], pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int32()))], ["doc_id", "length", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(
        index, "doc_id long, length long, terms array<int>, tfs array<int>")


def _search(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """(item_id, doc_id, score): for each item, documents among which are its k best."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in items for t in terms}))}
    postings = written(_postings(docs, vocabulary), "postings")
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.sum("length")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One count per term of the queries.
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = weight(n_docs, r["count"])
    held = spark.sparkContext.broadcast(([(item, np.array([vocabulary[t] for t in terms], np.int64)) for item, terms in items], weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = held.value
        best = [np.zeros(0, np.int64)] * len(queries)
        for batch in batches:
            n, counts = batch.num_rows, batch.column("terms").value_lengths().to_numpy()
            doc, term = np.repeat(np.arange(n), counts), batch.column("terms").flatten().to_numpy()
            length, ids = batch.column("length").to_numpy(), batch.column("doc_id").to_numpy()
            own = impacts(weights[term], batch.column("tfs").flatten().to_numpy().astype(np.int64), length[doc], n_docs, n_terms)
            order = np.lexsort((-own, term))
            doc, own = doc[order], own[order]
            ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for q, (item, terms) in enumerate(queries):
                lists = [(doc[a:b], own[a:b]) for a, b in zip(ends[terms], ends[terms + 1]) if a < b]
                if not lists:
                    continue
                # The k-th score of this task's earlier documents rules later ones out; equal ones may win by their id.
                found, scores = search_lists(lists, n, k, best[q][-1] if len(best[q]) == k else 1)
                first = np.lexsort((ids[found], -scores))[:k]
                found, scores = found[first], scores[first]
                best[q] = -np.sort(-np.append(best[q], scores))[:k]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item)), pa.array(ids[found]), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])

    return postings.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the k best documents with a score above 0 for each item.

    ``docs`` has (doc_id, text), ``items`` (item_id, text). Equal scores go by ascending doc_id.
    Rows with a null id are left out; null texts have no terms. Every row of ``docs`` counts as a document, also
    if it repeats another, and rows of ``items`` with one id are one query. Queries are searched in passes of
    a bounded number of terms, each over all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found, terms, held = None, 0, []

    def search(held):
        part = _search(docs, held, k)
        return part if found is None else found.union(part)

    asked = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.collect_set("text").alias("texts")).orderBy("item_id")
    for row in asked.toLocalIterator():
        own = sorted({t for text in row.texts for t in terms_of(text)})
        held.append((row.item_id, own))
        terms += len(own)
        if terms >= PASS_TERMS:
            found, terms, held = search(held), 0, []
    found = search(held) if held or found is None else found
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
