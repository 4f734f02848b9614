"""Exact top-k inner-product search that skips blocks of rows by their bounds.

Rows are grouped by the nearest of a few pivots and cut into blocks in that order. A
block's bound for a query is the sum, over the query's terms, of the most that any of
its rows can add. Every query scores its most promising blocks first; afterwards only
blocks whose bound still reaches the k-th score so far are opened. Blocks of similar
rows have narrow bounds; rows spread evenly over many dimensions allow no skipping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.common import written
from lacuna.session import ship_package

QUERY_ROWS = 256
#: Rows that others are grouped around.
PIVOTS = 256
#: Blocks, by falling bound, that a query has opened after each wave; the last wave opens all others in reach.
WAVES = (0, 1, 8, None)
SCORED = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, terms) with terms = floor(scale * component); vectors that are null or hold null or non-finite values are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("terms")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of terms, shorter ones filled up with 0."""
    out = np.zeros((len(column), width), np.int64)
    for i, row in enumerate(column):
        out[i, :len(row)] = row.values.to_numpy()
    return out


def make_blocks(rows: DataFrame, width: int, most: int) -> DataFrame:
    """Similar rows as (block, ids, terms, low, high), numbers packed as 64-bit integers."""
    chosen = rows.orderBy(F.xxhash64("vec_id", "terms")).limit(PIVOTS).select("terms").collect()
    pivots = np.zeros((len(chosen), width))
    for i, r in enumerate(chosen):
        pivots[i, :len(r.terms)] = r.terms

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The least distance; the row's own length is the same for all pivots.
            near = (_matrix(batch.column("terms"), width) @ pivots.T - (pivots ** 2).sum(1) / 2).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32())], ["vec_id", "terms", "pivot"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.flatnonzero(np.diff(batch.column("pivot").to_numpy())) + 1
            for lo, hi in zip([0, *ends], [*ends, batch.num_rows]):
                for i in range(lo, hi, most):
                    part = batch.slice(i, min(most, hi - i))
                    ids, terms = part.column("vec_id").to_numpy(), _matrix(part.column("terms"), width)
                    yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in (ids, terms, terms.min(0), terms.max(0))],
                                                     ["ids", "terms", "low", "high"])

    return (rows.select("vec_id", "terms").mapInArrow(group, "vec_id long, terms array<long>, pivot int")
            .repartitionByRange("pivot", "vec_id").sortWithinPartitions("pivot", "vec_id")
            .mapInArrow(pack, "ids binary, terms binary, low binary, high binary")
            .withColumn("block", F.monotonically_increasing_id()))


def blocks_to_open(terms: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, after: int,
                   until: int | None) -> np.ndarray:
    """Which queries (rows) open which blocks: those from place ``after`` to ``until`` by falling bound that reach ``least``."""
    reach = np.maximum(terms, 0).astype(float) @ high.T + np.minimum(terms, 0).astype(float) @ low.T
    place = (-reach).argsort(1, kind="stable").argsort(1)
    return (place >= after) & (place < (until or len(low))) & ~(reach < least[:, None] - 1e-9 * np.abs(least[:, None]))


def best_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, terms: np.ndarray, k: int) -> list[np.ndarray]:
    """The k best rows of a block for each query, ties to smaller ids, the query's own row left out."""
    exact = np.abs(queries).max(initial=0) * np.abs(terms).max(initial=0) * max(1, terms.shape[1]) < 2.0 ** 52
    scores = ((queries.astype(float) @ terms.T.astype(float)).astype(np.int64) if exact else queries @ terms.T)
    out = [[], [], []]
    for q, own in zip(query_ids, scores):
        other = ids != q
        own, names = own[other], ids[other]
        if len(own) > k:
            near = own >= np.partition(own, len(own) - k)[len(own) - k]
            own, names = own[near], names[near]
        first = np.lexsort((names, -own))[:k]
        for held, column in zip(out, (np.full(len(first), q), names[first], own[first])):
            held.append(column)
    return [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, most_blocks: int = 2000) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best rows by inner product.

    Both tables have (vec_id, terms), terms being integers; shorter vectors count
    as filled up with 0. Ties go to the smaller id, and a query never finds its
    own id. Equal rows count once. The table of bounds that every task gets has a fixed size: the number of blocks is
    at most about ``most_blocks`` plus one per pivot and task.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.select("vec_id", "terms").distinct()
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("terms"))).first()
    width = max(width or 1, queries.agg(F.max(F.size("terms"))).first()[0] or 1)
    blocks = written(make_blocks(rows, width, min(10_000, max(256, -(-n // most_blocks)))), "blocks")
    bounds = blocks.select("block", "low", "high").orderBy("block").collect()
    unpack = lambda name: np.array([np.frombuffer(r[name], np.int64) for r in bounds]).reshape(-1, width)
    held = spark.sparkContext.broadcast((np.array([r.block for r in bounds], np.int64), unpack("low"), unpack("high")))

    def plan(after: int, until: int | None):
        """For each block, the queries that open it in this wave."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, low, high = held.value
            for batch in batches:
                for i in range(0, batch.num_rows if len(names) else 0, QUERY_ROWS):
                    part = batch.slice(i, QUERY_ROWS)
                    ids, terms = part.column("vec_id").to_numpy(), _matrix(part.column("terms"), width)
                    least = part.column("least").to_numpy(zero_copy_only=False)
                    wanted = blocks_to_open(terms, low, high, least, after, until)
                    for b in np.flatnonzero(wanted.any(0)):
                        who = wanted[:, b]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([names[b]]), pa.array([ids[who].tobytes()]), pa.array([terms[who].tobytes()])],
                            ["block", "query_ids", "queries"])
        return run

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda c: np.frombuffer(batch.column(c)[i].as_buffer(), np.int64)
                found = best_rows(get("query_ids"), get("queries").reshape(-1, width), get("ids"),
                                  get("terms").reshape(-1, width), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.createDataFrame([], SCORED + ", rank int")
    for after, until in zip(WAVES, WAVES[1:]):
        least = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
        asked = queries.join(least, "vec_id", "left").select(
            "vec_id", "terms", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("least"))
        opened = asked.mapInArrow(plan(after, until), "block long, query_ids binary, queries binary")
        scored = opened.join(blocks.select("block", "ids", "terms"), "block").mapInArrow(score, SCORED)
        found = written(found.drop("rank").union(scored).distinct().withColumn("rank", F.row_number().over(best))
                        .where(F.col("rank") <= k), "nearest")
    return found.select("query_id", "rank", "vec_id", "score")
