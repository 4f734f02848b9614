"""Benchmark items that leaked into a corpus, by SimHash of item-sized windows.

All of it is DataFrame work. Windows are laid where a document shares enough shingles
with some item, as no other window can be similar to it. Their fingerprints look
up the items through an index of blocks, which finds every item within the
distance, and the weighted similarity of the shingles themselves decides.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.common import written

BITS = 64
BLOCKS = 4
WIDTH = BITS // BLOCKS
#: Bits that may be flipped in an indexed block of an item and of a window. Together they find every item within 19 bits,
#: with some 2,800 index rows per item and 68 per window.
ITEM_FLIPS, WINDOW_FLIPS = 3, 1
REACH = BLOCKS * (ITEM_FLIPS + WINDOW_FLIPS + 1) - 1
#: Item shingles that every task gets at a time; more of them take further passes over the corpus.
PASS_SHINGLES = 1_000_000


def shingle_hashes(text: str, shingle: int) -> Column:
    """Hashes of a text's word shingles, in order; words are lower-cased runs of letters and digits."""
    words = F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)), lambda w: F.xxhash64(w))
    each = lambda held: F.transform(
        F.slice(held, 1, F.greatest(F.size(held) - shingle + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(held, i + k) for k in range(1, shingle)]))
    # As a lambda's argument the words are computed once; as a column they would be for each use.
    return F.get(F.transform(F.array(words), each), 0)


def simhash_of(rows: DataFrame, keys: list[str], hashes: str) -> DataFrame:
    """Add the SimHash of an array of hashes, one sum per bit over the exploded array; ``keys`` identify a row."""
    spread = rows.select(*keys, F.explode(hashes).alias("h"))
    ones = [F.sum(F.shiftrightunsigned("h", b).bitwiseAND(1)).alias(f"b{b}") for b in range(BITS)]
    bit = lambda b: F.when(F.col(f"b{b}") * 2 > F.col("n"), F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0))
    mark = bit(0)
    for b in range(1, BITS):
        mark = mark.bitwiseOR(bit(b))
    marks = spread.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *ones).select(*keys, mark.cast("long").alias("mark"))
    return rows.join(marks, keys)


def block_keys(rows: DataFrame, mark: str, flips: int) -> DataFrame:
    """One row per ``key``: each 16-bit block of the fingerprint with its place, and every value up to ``flips`` bits away."""
    values = np.arange(1 << WIDTH)
    masks = F.lit(values[np.bitwise_count(values) <= flips])
    block = lambda i: F.shiftrightunsigned(mark, WIDTH * i).bitwiseAND((1 << WIDTH) - 1) + (i << WIDTH)
    return (rows.withColumn("block", F.explode(F.array(*[block(i) for i in range(BLOCKS)])))
            .withColumn("mask", F.explode(masks)).withColumn("key", F.col("block").bitwiseXOR(F.col("mask"))).drop("block", "mask"))


def window_starts(similarity: float) -> Column:
    """Where to lay windows for one item in one text, from ``at``, the sorted places of their common shingles.

    A window of the item's ``length`` that is similar enough holds at least ``2s / (1 + s) * length`` of them, and moving
    its start on to the first of them loses none. So windows start there, but early enough to be
    full, and at the end of a text also where only its rest can be similar.
    """
    s, length, size = similarity, F.col("length"), F.col("size")
    need = F.ceil(2 * s / (1 + s) * length - 1e-9).cast("int")
    full = lambda x, i: (size >= length) & (F.get("at", i + need - 1) < x + length)
    rest = lambda x, i: (x > size - length) & ((F.size("at") - i) * (1 + s) >= s * (size - x + length) - 1e-9)
    return F.array_distinct(F.array_compact(F.concat(
        F.transform("at", lambda x, i: F.when(full(x, i), F.least(x, size - length))),
        F.transform("at", lambda x, i: F.when(rest(x, i), x)))))


def find_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8, distance: int = REACH) -> DataFrame:
    """(doc_id, item_id, start, similarity, distance) for every item found in a document, at its best place.

    ``docs`` has (doc_id, text), ``items`` (item_id, text). ``start`` counts words
    from 0. Similarity is the sum of the smaller over the sum of the larger counts
    of each shingle in the window and the item. The best place is a full window if there is one; leaks cut off
    by the end of a text have shorter ones. A fingerprint at most 19 bits away
    has a block with four differing bits at most, so ``distance`` may not exceed 19.
    Items and texts that are null or shorter than a shingle match nothing, and rows
    with a null id are left out. Repeated items are reported under each id, and
    different texts under one id are each looked for and looked at. Further columns are ignored.
    """
    if distance > REACH:
        raise ValueError(f"distance can be {REACH} at most")
    asked = written(items.where("item_id is not null").select("item_id", shingle_hashes("text", shingle).alias("item"))
                    .where(F.size("item") > 0).distinct().withColumn("item_key", F.xxhash64("item_id", "item")), "items")
    parts = written(asked.select("item_key", F.size("item").alias("length"), F.explode("item").alias("h")).distinct(), "item-shingles")
    docs = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    keys, hashed = ["doc_id", "text_key"], shingle_hashes("text", shingle).alias("all")
    spread = docs.select(*keys, hashed).select(*keys, F.size("all").alias("size"), F.posexplode("all").alias("place", "h"))
    passes = max(1, -(-parts.count() // PASS_SHINGLES))
    met = reduce(DataFrame.union, [spread.join(F.broadcast(parts.where(F.pmod(F.xxhash64("h"), F.lit(passes)) == i)), "h")
                                   for i in range(passes)])
    places = (met.groupBy(*keys, "size", "item_key", "length").agg(F.sort_array(F.collect_set("place")).alias("at"))
              .select(*keys, "length", F.explode(window_starts(similarity)).alias("start")))
    places = written(places.groupBy(*keys).agg(F.collect_set(F.struct("start", "length")).alias("places")), "places")
    windows = (docs.join(places, keys).select("doc_id", hashed, F.col("places"))
               .select("doc_id", "all", F.explode("places").alias("p"))
               .select("doc_id", F.col("p.start").alias("start"), F.slice("all", F.col("p.start") + 1, F.col("p.length")).alias("window"))
               .distinct())
    windows = written(windows.withColumn("id", F.xxhash64("doc_id", "start", "window")), "windows")
    marked = simhash_of(windows, ["id"], "window")
    index = simhash_of(asked, ["item_key"], "item").withColumnRenamed("mark", "item_mark")
    near = F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark")))
    pairs = (block_keys(marked.select("id", "mark"), "mark", WINDOW_FLIPS)
             .join(block_keys(index.select("item_key", "item_mark"), "item_mark", ITEM_FLIPS), "key")
             .where(near <= distance).select("id", "item_key", near.alias("distance")).distinct())
    count = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    shared = F.aggregate(F.array_distinct("item"), F.lit(0), lambda n, x: n + F.least(count("window", x), count("item", x)))
    judged = (pairs.join(windows, "id").join(asked, "item_key").withColumn("shared", shared)
              .withColumn("similarity", F.col("shared") / (F.size("window") + F.size("item") - F.col("shared")))
              .where(F.col("similarity") >= similarity))
    best = F.max_by(F.struct("start", "similarity", "distance"), F.struct(F.size("window"), "similarity", -F.col("start")))
    return judged.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.*")
