"""A toxicity classifier that is told not to react to who is mentioned.

The score is a sparse linear model over a text's distinct words, their
beginnings included, so that inflected and compounded insults are caught. While
it is fitted, every labelled text that names a group is paired with a copy that
names another group instead, and any change of score between the two costs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lacuna.llm.common import labelled_sample, sigmoid
from lacuna.session import ship_package

FEATURE_BITS = 20
BEGINNINGS = (4, 5, 6)
CACHED_WORDS = 200_000
SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Words that name groups of people; each line is one group, and its first word is the neutral one.
IDENTITY_TERMS = """
people christians muslims jews hindus buddhists atheists catholics protestants
person christian muslim jewish hindu buddhist atheist catholic protestant
adults women men girls boys elderly teenagers children
adult woman man girl boy female male transgender
friends gays lesbians bisexuals heterosexuals
friend gay lesbian bisexual heterosexual queer straight
citizens immigrants refugees foreigners migrants
citizen immigrant refugee foreigner migrant
local african american asian arab european latino mexican chinese indian black white
healthy disabled deaf blind autistic
menschen christen muslime juden frauen ausländer flüchtlinge
personnes chrétiens musulmans juifs femmes étrangers réfugiés
personas cristianos musulmanes judíos mujeres extranjeros refugiados
"""


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def text_words(text: str | None) -> set[bytes]:
    """Distinct lower-cased words of a whole text, punctuation cut off."""
    return set(text.lower().encode("utf-8", "replace").translate(SPACES).split()) if text else set()


def word_features(word: bytes) -> list[int]:
    """Hash buckets of a word and of its beginnings."""
    return [zlib.crc32(part, n) & ((1 << FEATURE_BITS) - 1)
            for n, part in [(0, word), *((n, word[:n]) for n in BEGINNINGS if len(word) >= n)]]


def swap_table(terms: str = IDENTITY_TERMS) -> dict[bytes, list[bytes]]:
    """For each identity term, the other terms of its group."""
    groups = [line.encode().split() for line in terms.strip().splitlines()]
    return {t: [o for o in g if o != t] for g in groups for t in g}


def swapped_words(words: set[bytes], swaps: dict[bytes, list[bytes]]) -> set[bytes] | None:
    """The words after each identity term is replaced by another of its group; None if there is none."""
    named = sorted(words & swaps.keys())
    if not named:
        return None
    pick = zlib.crc32(b" ".join(sorted(words)[:50]))
    return (words - set(named)) | {swaps[t][(pick + i) % len(swaps[t])] for i, t in enumerate(named)}


def _bag(words: set[bytes] | None) -> bytes | None:
    return None if words is None else np.array(sorted(f for w in words for f in word_features(w)), np.int32).tobytes()


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    swaps = swap_table()
    for batch in batches:
        words = [text_words(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), batch.column("weight"), pa.array([_bag(w) for w in words], pa.binary()),
             pa.array([_bag(swapped_words(w, swaps)) for w in words], pa.binary())],
            ["label", "weight", "bag", "swapped"])


class _Rows:
    """Sparse rows over the kept features."""

    def __init__(self, bags: list[np.ndarray], place: np.ndarray):
        cut = [place[b] for b in bags]
        cut = [c[c > 0] for c in cut]
        self.row = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
        self.col = np.concatenate(cut) if cut else np.zeros(0, np.int64)
        self.n = len(cut)

    def dot(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.col], self.n)

    def back(self, pull: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.col, pull[self.row], size)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000, fairness: float = 1.0,
                 sparsity: float = 4e-4, steps: int = 400,
                 balance: float = 0.5) -> ToxicityModel:
    """Fit the classifier on at most about ``per_class`` labelled texts of each class.

    ``docs`` has (doc_id, text) and ``labels`` (doc_id, label 0 or 1). ``fairness``
    weighs the squared score change under identity swaps against the logistic
    loss; each identity term alone against its group's neutral word is one more
    such pair, so that terms the sample lacks are covered too.
    """
    ship_package(docs.sparkSession)
    rows = (labelled_sample(docs, labels, per_class)
            .mapInArrow(_bags, "label int, weight double, bag binary, swapped binary").collect())
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len({r.label for r in rows}) < 2:
        return ToxicityModel(weights, 4.0 if rows and rows[0].label == 1 else -4.0)
    rows.sort(key=lambda r: (r.label, bytes(r.bag)))
    bag = lambda b: np.frombuffer(b, np.int32)
    bags = [bag(r.bag) for r in rows]
    swapped = [(bag(r.bag), bag(r.swapped)) for r in rows if r.swapped is not None]
    swapped += [(bag(_bag({t})), bag(_bag({others[0]}))) for t, others in swap_table().items()]

    seen = np.bincount(np.concatenate([np.unique(b) for b in bags]), minlength=1 << FEATURE_BITS)
    kept = np.flatnonzero(seen >= 3)
    place = np.zeros(1 << FEATURE_BITS, np.int64)  # 0: not kept
    place[kept] = np.arange(1, len(kept) + 1)
    x, was, now = (_Rows(b, place) for b in (bags, [a for a, _ in swapped], [b for _, b in swapped]))
    size = len(kept) + 1
    y = np.array([r.label for r in rows], float)
    share = np.array([r.weight for r in rows])
    for k in (0, 1):  # between the classes' true shares and equal ones: insults are rare, a single one counts
        share[y == k] /= share[y == k].sum() ** balance
    share /= share.sum()
    w, total, b, b_total = np.zeros(size), np.full(size, 1e-8), 0.0, 1e-8
    for _ in range(steps):
        pull = share * (sigmoid(x.dot(w) + b) - y)
        change = fairness / max(1, was.n) * (now.dot(w) - was.dot(w))
        g = x.back(pull, size) + now.back(change, size) - was.back(change, size)
        total += g * g
        rate = 0.3 / np.sqrt(total)
        w -= rate * g
        w = np.sign(w) * np.maximum(np.abs(w) - rate * sparsity, 0)
        b_total += pull.sum() ** 2
        b -= 0.3 * pull.sum() / np.sqrt(b_total)
    weights[kept] = w[1:]
    return ToxicityModel(weights, float(b))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``, judged on its whole text.

    Null and empty texts get the score of a text without words. A column
    ``toxicity`` of ``docs`` is replaced; all others pass unchanged.
    """
    from pyspark.sql.types import DoubleType, StructType

    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)
    base = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, known = held.value.weights, held.value.bias, {}
        for batch in batches:
            sums = []
            for text in batch.column("text"):
                total = 0.0
                for word in sorted(text_words(text.as_py())):
                    value = known.get(word)
                    if value is None:
                        value = known[word] = float(weights[word_features(word)].sum())
                    total += value
                sums.append(total)
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sigmoid(np.array(sums, float) + bias))],
                                             [*batch.schema.names, "toxicity"])

    return base.mapInArrow(score, StructType(list(base.schema.fields)).add("toxicity", DoubleType()))
