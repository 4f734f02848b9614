"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are cut into so few segments that two of them within the distance
differ by at most one bit in some segment. Every segment is indexed once per bit
with that bit wiped out; equal entries are candidates, and the whole
fingerprints decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lacuna.llm.common import written
from lacuna.llm.components import connected_components
from lacuna.session import ship_package

BITS = 64
SEED = 42
#: Upper to lower case for A-Z alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a whole text's word shingles, repeats included; 0 if it has no word."""
    words = text.encode("utf-8", "replace").translate(LOWER).split() if text else []
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*parts)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``, with A-Z lower-cased."""
    ship_package(docs.sparkSession)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([simhash(t.as_py(), shingle) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), marks], ["doc_id", "fingerprint"])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(mark, StructType([chosen.schema["doc_id"]]).add("fingerprint", LongType()))


def segment_masks(distance: int) -> list[int]:
    """For each of the 64 bits, a mask of its segment without that bit."""
    edges = np.linspace(0, BITS, distance // 2 + 2).round().astype(int)
    return [int(np.array((sum(1 << b for b in range(lo, hi)) & ~(1 << bit)), np.uint64).view(np.int64))
            for lo, hi in zip(edges, edges[1:]) for bit in range(lo, hi)]


def forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest connected index of each of ``size`` nodes."""
    root = np.arange(size)
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]


def link_runs(keys: np.ndarray, marks: np.ndarray, distance: int, most: int = 1 << 21) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key and are near enough, thinned out to a forest.

    ``keys`` is sorted. Rows are compared at growing offsets, all runs at once.
    """
    nodes, place = np.unique(marks, return_inverse=True)
    at, step, root, a, b, held = np.arange(len(keys)), 0, np.arange(len(nodes)), [], [], 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count((marks[at] ^ marks[at + step]).view(np.uint64)) <= distance]
        a.append(place[near])
        b.append(place[near + step])
        held += len(near)
        if held > most or not len(at):
            own = np.arange(len(nodes))
            root = forest(len(nodes), np.concatenate([own, *a]), np.concatenate([root, *b]))
            a, b, held = [], [], 0
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def near_links(marks: DataFrame, distance: int = 4, most: int = 2048) -> DataFrame:
    """Links (a, b) that connect every two fingerprints at most ``distance`` bits apart.

    ``marks`` has distinct values of ``fingerprint``. A chain of links stands for
    the pairs of a dense group. An entry shared by more than ``most`` fingerprints
    is split into blocks, and each pair of blocks is compared on its own.
    """
    ship_package(marks.sparkSession)
    masks = segment_masks(distance)
    mask = F.element_at(F.array(*map(F.lit, masks)), F.col("bit") + 1)
    entry = F.xxhash64("bit", F.col("fingerprint").bitwiseAND(mask))
    bits = F.explode(F.array(*map(F.lit, range(BITS)))).alias("bit")
    entries = marks.select("fingerprint", bits).withColumn("entry", entry)
    # An entry joins two values of a segment, so counting whole segments finds the large ones.
    starts = [i for i in range(BITS) if i == 0 or not masks[i] & masks[i - 1]]
    whole = [masks[i] | masks[i + 1] for i in starts]
    segments = marks.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(m).alias("fingerprint"))
        for i, m in enumerate(whole)])).alias("s")).select("s.*")
    large = segments.groupBy("segment", "fingerprint").count().where(F.col("count") > most // 2)
    within = F.element_at(F.array(*[F.array(*map(F.lit, range(lo, hi))) for lo, hi in zip(starts, [*starts[1:], BITS])]),
                          F.col("segment") + 1)
    large = written(large.withColumn("bit", F.explode(within)).groupBy(entry.alias("entry"))
                    .agg(F.ceil((F.sum("count") + most // 2) / most).cast("int").alias("blocks")), "large-entries")
    if not large.isEmpty():
        block = F.pmod(F.xxhash64(F.lit(SEED), "fingerprint"), F.col("blocks")).cast("int")
        entries = (entries.join(large, "entry", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                   .withColumn("block", block)
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .withColumn("entry", F.when(F.col("blocks") == 1, F.col("entry")).otherwise(
                       F.xxhash64("entry", F.least("block", "other"), F.greatest("block", "other")))))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, marks_held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        give = lambda a, b: pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        for batch in batches:
            keys = np.concatenate([keys, batch.column("entry").to_numpy()])
            marks_held = np.concatenate([marks_held, batch.column("fingerprint").to_numpy()])
            if len(keys) < 1 << 18:
                continue
            cut = np.searchsorted(keys, keys[-1])  # the last run may go on
            yield give(*link_runs(keys[:cut], marks_held[:cut], distance))
            keys, marks_held = keys[cut:], marks_held[cut:]
        yield give(*link_runs(keys, marks_held, distance))

    return (entries.select("entry", "fingerprint").repartition("entry").sortWithinPartitions("entry")
            .mapInArrow(link, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Rows belong together if a chain of fingerprints, each at most ``distance``
    bits from the next, leads from one to the other; component_id is the smallest
    doc_id of the group. Texts without words, null ones included, have
    fingerprint 0 and are grouped like any other. A row with a null doc_id can
    link others, but never names a group, unless all ids of its group are null.
    """
    marked = written(fingerprints(docs, shingle), "fingerprints")
    nodes = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(nodes.select("fingerprint"), distance))
    placed = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = written(placed.join(named, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
