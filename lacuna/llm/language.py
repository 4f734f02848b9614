"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One linear classifier over hashed
character n-grams predicts each bit, and decoding picks the language whose
codeword loses least against all bits together, so that single bits may err.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lacuna.llm.common import labelled_sample, text_groups
from lacuna.session import ship_package

ORDERS = (2, 3, 4)
BUCKET_BITS = 12
UNDETERMINED = "und"
#: Letters stay, everything else in ASCII becomes a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))

#: Texts whose n-grams are held as a dense matrix at a time while fitting.
BLOCK_ROWS = 512


@dataclass
class LanguageModel:
    """Languages, their codewords (-1/+1, one row each) and a weight per n-gram bucket and bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """Codewords of n languages as rows of -1 and +1.

    Up to five languages use every distinct two-way split, the exhaustive code.
    More languages use 10 log2(n) columns: of 200 seeded random codes, the one
    whose two closest rows differ most.
    """
    if n <= 5:
        splits = range(max(1, 2 ** (n - 1) - 1))
        return np.array([[1.0] * len(splits)] + [[1.0 if s >> (r - 1) & 1 else -1.0 for s in splits]
                                                 for r in range(1, n)])
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    best, apart = None, -1.0
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, width))
        least = ((width - code @ code.T) / 2 + np.eye(n) * width).min()
        if least > apart and (np.abs(code.sum(0)) < n).all():
            best, apart = code, least
    return best


def _buckets(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Start of each text in the joined bytes, and the bucket of the n-gram at each byte, by order."""
    parts = [t.lower().encode("utf-8", "replace").translate(LETTERS) + b"    " for t in texts]
    starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
    data = np.frombuffer(b"".join(parts) + b"    ", np.uint8).astype(np.uint32)
    n, h, out = len(data) - 4, data.copy(), []
    for order in range(2, max(ORDERS) + 1):
        h = h[:-1] * np.uint32(257) + data[order - 1:]
        if order in ORDERS:
            mixed = (h[:n] * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
            out.append(mixed.astype(np.int64) + (ORDERS.index(order) << BUCKET_BITS))
    return starts, out


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of each n-gram bucket in each text, zeros left out."""
    size = len(ORDERS) << BUCKET_BITS
    for batch in batches:
        found, shares = [], []
        for text in batch.column("text").to_pylist():
            _, ids = _buckets([text])
            counts = np.bincount(np.concatenate(ids), minlength=size)
            at = np.flatnonzero(counts)
            found.append(at.astype(np.int32).tobytes())
            shares.append((counts[at] / counts.sum() * len(ORDERS)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("weight"), pa.array(found, pa.binary()),
                                          pa.array(shares, pa.binary())], ["label", "weight", "ids", "shares"])


def fit_languages(docs: DataFrame, labels: DataFrame, per_language: int = 800, steps: int = 150) -> LanguageModel:
    """Fit one logistic classifier per codeword bit.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, label). At most about
    ``per_language`` texts of each language take part, chosen by a hash of the id.
    """
    ship_package(docs.sparkSession)
    rows = (labelled_sample(docs, labels, per_language)
            .mapInArrow(_profiles, "label string, weight double, ids binary, shares binary").collect())
    size = len(ORDERS) << BUCKET_BITS
    languages = sorted({r.label for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((size, 1), np.float32), np.zeros(1))
    rows.sort(key=lambda r: (r.label, bytes(r.ids), bytes(r.shares)))  # sums don't depend on the order of arrival
    code = codewords(len(languages))
    place = np.array([languages.index(r.label) for r in rows])
    y = code[place]
    balance = (1 / np.bincount(place, minlength=len(languages)))[place][:, None].astype(np.float32)
    balance /= balance.sum()
    # Profiles stay sparse; a step fills one block of rows after the other into the same matrix.
    column = [np.frombuffer(r.ids, np.int32) for r in rows]
    share = [np.frombuffer(r.shares, np.float32) for r in rows]
    power = np.zeros(size)
    for c, s in zip(column, share):
        power[c] += s * s
    scale = (1 / np.sqrt(power / len(rows) + 1e-7)).astype(np.float32)
    blocks = []
    for lo in range(0, len(rows), BLOCK_ROWS):
        part = slice(lo, lo + BLOCK_ROWS)
        blocks.append((part, np.concatenate([i * size + c for i, c in enumerate(column[part])]),
                       np.concatenate([s * scale[c] for c, s in zip(column[part], share[part])])))
    del rows, column, share
    x = np.zeros((BLOCK_ROWS, size), np.float32)
    flat = x.reshape(-1)
    w, b = np.zeros((size, code.shape[1]), np.float32), np.zeros(code.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        g, pulled = 1e-5 * w, np.zeros_like(b)
        for part, at, values in blocks:
            flat[at] = values
            own = x[:len(y[part])]
            pull = (-y[part] * balance[part] / (1 + np.exp(np.clip(y[part] * (own @ w + b), -40, 40)))).astype(np.float32)
            g += own.T @ pull
            pulled += pull.sum(0)
            flat[at] = 0
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= (0.02 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)
        b -= 0.5 * pulled
    return LanguageModel(languages, code, w * scale[:, None], b)


def decode(model: LanguageModel, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss-weighted decoding: best language, its share of the likelihood, and its lead over the runner-up."""
    loss = np.logaddexp(0, -model.codewords[None] * outputs[:, None, :]).sum(2)
    like = np.exp(loss.min(1, keepdims=True) - loss)
    like /= like.sum(1, keepdims=True)
    best = loss.argmin(1)
    score = like[np.arange(len(best)), best]
    like[np.arange(len(best)), best] = 0
    return best, score, score - like.max(1)


def label_texts(model: LanguageModel, texts: list, margin: float) -> tuple[list, np.ndarray, np.ndarray]:
    """Language, score and ambiguity of each text."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    ambiguous = np.ones(len(texts), bool)
    if not model.languages:
        return names, scores, ambiguous
    for part in text_groups(texts):
        rows = [i for i in range(part.start, part.stop) if texts[i] and any(map(str.isalpha, texts[i]))]
        if not rows:
            continue
        starts, ids = _buckets([texts[i] for i in rows])
        total = sum(np.add.reduceat(model.weights.take(i, axis=0), starts, axis=0, dtype=np.float64) for i in ids)
        length = np.diff(np.append(starts, len(ids[0])))[:, None]
        best, score, lead = decode(model, total / length + model.bias)
        scores[rows], ambiguous[rows] = score, lead < margin
        for i, k in zip(rows, best):
            names[i] = model.languages[k]
    return names, scores, ambiguous


def identify_languages(docs: DataFrame, model: LanguageModel, margin: float = 0.2) -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_ambiguous to every row of ``docs``.

    Texts that are null or hold no letter are ``und`` with score 0 and count as
    ambiguous, as does everything if nothing was learned. A text is ambiguous
    when the best codeword leads the next by less than ``margin``. Columns of
    ``docs`` with those three names are replaced; all others pass unchanged.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)
    base = docs.drop("lang_pred", "lang_score", "lang_ambiguous")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, ambiguous = label_texts(held.value, batch.column("text").to_pylist(), margin)
            added = [pa.array(names, pa.string()), pa.array(scores), pa.array(ambiguous)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "lang_score",
                                                                        "lang_ambiguous"])

    from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType
    schema = (StructType(list(base.schema.fields)).add("lang_pred", StringType()).add("lang_score", DoubleType())
              .add("lang_ambiguous", BooleanType()))
    return base.mapInArrow(label, schema)
