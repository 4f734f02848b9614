"""Text quality by attention-based multiple-instance learning.

Only whole documents carry labels, while junk often fills just a part of one.
Each passage is encoded on its own, gated attention learns from the document
labels which passages decide, and the weighted passage vector is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lacuna.llm.common import labelled_sample, sigmoid, text_groups
from lacuna.session import ship_package

PASSAGE_WORDS = 48
PAIR_BUCKETS = 128
SURFACE = 8
FEATURES = PAIR_BUCKETS + SURFACE
UPPER, DIGIT, LETTER, MARK = 1, 2, 3, 4
#: Kind of each byte: upper case, digit, other letter, punctuation, or 0 for a space.
KINDS = np.array([UPPER if 65 <= b <= 90 else DIGIT if 48 <= b <= 57 else LETTER if b >= 128 or 97 <= b <= 122
                  else MARK if b > 32 else 0 for b in range(256)], np.uint8)


@dataclass
class QualityModel:
    """Encoder, the two halves of the gated attention, its weights, and the output layer."""

    layers: dict[str, np.ndarray]


def passages(text: str | None) -> list[list[bytes]]:
    """The whole text in runs of words; an empty text is one empty passage."""
    words = text.encode("utf-8", "replace").split() if text else []
    return [words[i:i + PASSAGE_WORDS] for i in range(0, len(words), PASSAGE_WORDS)] or [[]]


def encode(runs: list[list[bytes]]) -> np.ndarray:
    """One row per passage: shares of hashed byte pairs, then eight surface measures."""
    joined = [b" ".join(r) + b"  " for r in runs]
    size = np.array([len(j) for j in joined])
    row = np.repeat(np.arange(len(runs)), size)
    data = np.frombuffer(b"".join(joined), np.uint8)
    pair = (data[:-1].astype(np.uint32) * np.uint32(251) + data[1:]) * np.uint32(2654435761) >> np.uint32(25)
    out = np.zeros((len(runs), FEATURES), np.float32)
    counts = np.bincount(row[:-1] * PAIR_BUCKETS + pair, minlength=len(runs) * PAIR_BUCKETS)
    out[:, :PAIR_BUCKETS] = np.sqrt(counts.reshape(len(runs), PAIR_BUCKETS) / size[:, None])
    kinds = np.bincount(row * 5 + KINDS[data], minlength=len(runs) * 5).reshape(len(runs), 5) / size[:, None]
    words = np.array([len(r) for r in runs])
    held = np.maximum(words, 1)
    out[:, PAIR_BUCKETS:PAIR_BUCKETS + 4] = kinds[:, 1:]
    out[:, PAIR_BUCKETS + 4] = [len(set(r)) for r in runs] / held
    out[:, PAIR_BUCKETS + 5] = [sum(map(bytes.__eq__, r, r[1:])) for r in runs] / held
    out[:, PAIR_BUCKETS + 6] = size / held / 10
    out[:, PAIR_BUCKETS + 7] = np.log1p(words) / 4
    return out


def forward(p: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of documents whose passages are the rows of x from each start on."""
    f = {"h": np.tanh(x @ p["enc"] + p["enc_b"])}
    f["t"], f["s"] = np.tanh(f["h"] @ p["att"]), sigmoid(f["h"] @ p["gate"])
    e = np.clip((f["t"] * f["s"]) @ p["pick"], -30, 30)
    count = np.diff(np.append(starts, len(x)))
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), count))
    f["a"] = e / np.repeat(np.add.reduceat(e, starts), count)
    f["z"] = np.add.reduceat(f["a"][:, None] * f["h"], starts)
    f["score"] = sigmoid(f["z"] @ p["out"] + p["out_b"])
    return f


def _gradients(p: dict, x: np.ndarray, starts: np.ndarray, f: dict, pull: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the loss, given its derivative by each document's output."""
    doc = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    by_z = pull[:, None] * p["out"]
    by_a = (by_z[doc] * f["h"]).sum(1)
    by_e = f["a"] * (by_a - np.add.reduceat(f["a"] * by_a, starts)[doc])
    by_t = by_e[:, None] * p["pick"] * f["s"] * (1 - f["t"] ** 2)
    by_s = by_e[:, None] * p["pick"] * f["t"] * f["s"] * (1 - f["s"])
    by_h = (f["a"][:, None] * by_z[doc] + by_t @ p["att"].T + by_s @ p["gate"].T) * (1 - f["h"] ** 2)
    return {"enc": x.T @ by_h, "enc_b": by_h.sum(0), "att": f["h"].T @ by_t, "gate": f["h"].T @ by_s,
            "pick": (f["t"] * f["s"]).T @ by_e, "out": f["z"].T @ pull, "out_b": pull.sum()}


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [encode(passages(t)).astype(np.float16).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("weight"), pa.array(rows, pa.binary())],
                                         ["label", "weight", "passages"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1200, width: int = 24, steps: int = 250,
                seed: int = 3) -> QualityModel:
    """Learn encoder, attention and output together from document labels.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, label 0 or 1). At most about
    ``per_class`` texts of each class take part, chosen by a hash of the id.
    """
    ship_package(docs.sparkSession)
    rows = (labelled_sample(docs, labels, per_class)
            .mapInArrow(_encoded, "label int, weight double, passages binary").collect())
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    p = {"enc": draw(FEATURES, width), "enc_b": np.zeros(width, np.float32), "att": draw(width, width // 2),
         "gate": draw(width, width // 2), "pick": draw(width // 2), "out": draw(width), "out_b": np.float32(0)}
    if len({r.label for r in rows}) < 2:
        p["out"] = np.zeros(width, np.float32)
        p["out_b"] = np.float32(-4 if rows and rows[0].label == 0 else 4)
        return QualityModel(p)
    rows.sort(key=lambda r: (r.label, bytes(r.passages)))
    bags = [np.frombuffer(r.passages, np.float16).reshape(-1, FEATURES) for r in rows]
    starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
    x = np.concatenate(bags).astype(np.float32)
    centre, spread = x.mean(0), x.std(0) + 0.02
    x = (x - centre) / spread
    y = np.array([r.label for r in rows], np.float32)
    share = np.array([r.weight for r in rows])
    for k in (0, 1):  # both classes weigh the same: junk is rare, and a miss of either kind costs
        share[y == k] /= 2 * share[y == k].sum()
    m = {k: np.zeros_like(v) for k, v in p.items()}
    v = {k: np.zeros_like(v) for k, v in p.items()}
    for t in range(1, steps + 1):
        f = forward(p, x, starts)
        g = _gradients(p, x, starts, f, (share * (f["score"] - y)).astype(np.float32))
        for k in p:
            g[k] = g[k] + 1e-4 * p[k]
            m[k], v[k] = 0.9 * m[k] + 0.1 * g[k], 0.99 * v[k] + 0.01 * g[k] ** 2
            p[k] = (p[k] - 0.01 * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)
    p["enc_b"] = p["enc_b"] - (centre / spread) @ p["enc"]
    p["enc"] = p["enc"] / spread[:, None]
    return QualityModel(p)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row of ``docs``, from all passages of its text.

    Null and empty texts are scored as one empty passage. A column
    ``quality_score`` of ``docs`` is replaced; all others pass unchanged.
    """
    from pyspark.sql.types import DoubleType, StructType

    spark = docs.sparkSession
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)
    base = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores = batch.column("text").to_pylist(), []
            for part in text_groups(texts):
                bags = [passages(t) for t in texts[part]]
                starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
                scores.append(forward(held.value.layers, encode([r for b in bags for r in b]), starts)["score"])
            column = pa.array(np.concatenate(scores).astype(float) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "quality_score"])

    return base.mapInArrow(score, StructType(list(base.schema.fields)).add("quality_score", DoubleType()))
