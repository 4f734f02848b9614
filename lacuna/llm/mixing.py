"""Mix sources to target shares by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.common import WORD, hash_unit, written

#: Cells that the documents of one source and size class are dealt into.
CELLS = 64


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Share all words out by weight, no source beyond ``most`` times its size.

    ``sizes`` has (source, weight, source_size). What a capped source leaves over
    goes to the others by weight, until none is above its cap. Each pass is one
    small aggregate; only the level (words per unit of weight) reaches the driver.
    Adds ``target``; it is 0 where the source has no words.
    """
    capped, cap = F.lit(False), F.col("source_size") * most
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, count = 0.0, -1
    while True:
        r = sizes.agg(F.sum(F.when(capped, cap)).alias("spent"), F.sum(F.when(~capped, F.col("weight"))).alias("free"),
                      F.count(F.when(capped, 1)).alias("n")).first()
        if r.n == count or not r.free:
            break
        count, level = r.n, (total - (r.spent or 0)) / r.free
        capped = F.col("weight") * level > cap
    return sizes.withColumn("target", F.least(F.col("weight") * level, cap).cast("double"))


def mix_sources(docs: DataFrame, weights: DataFrame, most: float = 3.0, seed: int = 23) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` has doc_id, text and source; ``weights`` has one (source, weight) per
    source, null being a source like any other. A source without a weight, or
    with a null one, gets none. A document is taken floor(rate) times, and once
    more with the probability of the rate's fraction; the rate is
    its source's target over its source's size in words. Hashes decide, so reruns agree. They are spread evenly
    over a source's documents in order of size, so that small sources come near their targets too.

    Adds size, source_size, target and copies; columns of those names are
    replaced. Null texts have size 0. Use ``take`` for the mixed rows themselves.
    """
    sized = (docs.drop("size", "source_size", "target", "copies")
             .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")))
    sizes = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    w = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    weighed = written(sizes.join(w, F.col("source").eqNullSafe(F.col("_source")), "left")
                      .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "source-weights")
    targets = written(source_targets(weighed, most).withColumn(
        "rate", F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(most)), F.lit(0.0)))
        .select(F.col("source").alias("_source"), "source_size", "target", "rate"), "source-targets")
    # The fractions are added up along each source's cells, and a cell is due one more copy at each whole number
    # passed. Most cells of a small source hold one document; in others, hashes share the copies out.
    size_class = F.floor(8 * F.log2(F.col("size") + 1)).cast("int")
    cell = F.struct(size_class.alias("class"), F.floor(hash_unit("doc_id", "text", seed=seed) * CELLS).cast("int").alias("slot"))
    placed = sized.withColumn("_cell", cell)
    counts = placed.groupBy("source", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy("_source").orderBy("_cell"))
    passed = lambda n: F.floor(n * (F.col("rate") - F.floor("rate")) + hash_unit("_source", seed=seed + 1))
    cells = written(counts.join(targets, F.col("source").eqNullSafe(F.col("_source")))
                    .withColumn("_upto", so_far)
                    .select("_source", "source_size", "target", F.floor("rate").alias("_whole"), "_cell",
                            ((passed(F.col("_upto")) - passed(F.col("_upto") - F.col("_n"))) / F.col("_n")).alias("_chance")),
                    "source-cells").withColumnRenamed("_cell", "_own")
    extra = hash_unit("doc_id", "text", seed=seed + 2) < F.col("_chance")
    return (placed.join(cells, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_own")), "left")
            .withColumn("copies", (F.col("_whole") + extra.cast("int")).cast("int"))
            .drop("_source", "_cell", "_own", "_whole", "_chance"))


def take(mixed: DataFrame) -> DataFrame:
    """The mixed rows: each document as many times as it was taken, without the working columns."""
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("_copy", "size", "source_size", "target", "copies"))
