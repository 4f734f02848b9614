"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from lacuna.llm import ranking


def score_all(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))

    held = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df, out = Counter(t for _, c in held for t in c), set()
    for item in {i for i, _ in items if i is not None}:
        asked, found = {t for i, text in items if i == item for t in terms(text)}, []
        for doc, c in held:
            damping = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damping)) for t in asked if t in c)
            if score > 0:
                found.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)}
    return out


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "PASS_TERMS", 6)
    monkeypatch.setattr(ranking, "FIRST_READ", 2)
    rng = np.random.default_rng(4)
    words = [f"W{i}é" for i in range(30)]
    text = lambda n: " ".join(rng.choice(words, n, p=np.arange(30, 0, -1) / 465))
    # Repeated texts make ties; one text is very long.
    docs = [(i, text(rng.integers(1, 40))) for i in range(300)]
    docs += [(1000 + i, t) for i, t in docs[:50]] + [(7, docs[7][1]), (None, text(5)), (2000, None), (2001, ""), (2002, text(50_000))]
    items = [(i, text(6)) for i in range(8)] + [(3, text(2)), (20, None), (21, "unheard"), (None, text(3))]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, terms string")
    got = ranking.rank_documents(rows, spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert sorted(map(tuple, got.collect())) == sorted(score_all(docs, items, 4))


def test_empty_tables_rank_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), items).isEmpty()
    assert ranking.rank_documents(docs, items.limit(0)).isEmpty()
