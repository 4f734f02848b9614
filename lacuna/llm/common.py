"""Helpers shared by the corpus operators: samples to fit on, text batches, written tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Cuts lineage, so that a lost executor costs a reread and not a recomputation,
    and gives the planner the table's true size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_bucket(key: str, modulus: int) -> Column:
    """crc32 of a key's text, modulo ``modulus``: the same fold on every run."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def hash_unit(*cols: str | Column, seed: int) -> Column:
    """A number in [0, 1) that depends on nothing but the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, seed: int = 11) -> DataFrame:
    """Texts to fit a classifier on: about ``per_class`` rows of each label, chosen by a hash of the id.

    ``labels`` has (doc_id, label); null ids and labels are left out, and an id
    with several labels counts with the largest. The chosen ids are at most
    ``per_class`` times the number of labels, hence the broadcast. Returns
    (doc_id, text, label, weight), where weights restore the labels' true shares.
    """
    known = (labels.where("doc_id is not null and label is not null")
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return (docs.select("doc_id", "text").limit(0)
                .withColumns({"label": F.lit(None).cast(labels.schema["label"].dataType), "weight": F.lit(1.0)}))
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, per_class / n))])
    chosen = (known.withColumn("share", share[F.col("label")])
              .where(hash_unit("doc_id", seed=seed) < F.col("share"))
              .select("doc_id", "label", (1 / F.col("share")).alias("weight")))
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")


def text_groups(texts: list, most: int = 1 << 20) -> Iterator[slice]:
    """Cut a batch into runs of rows with about ``most`` characters each; one long text is a run of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > start and size + n > most:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))
