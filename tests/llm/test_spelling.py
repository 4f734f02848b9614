"""Spelling variants against a comparison of all word pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lacuna.llm import spelling


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("index_words", [7, 4096])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rng = np.random.default_rng(5)
    # Made-up words over few letters, so that many are near; very long ones, one of them without a near word.
    words = {"".join(rng.choice(list("abé"), rng.integers(6, 9))) for _ in range(250)} | {"a" * 3000, "a" * 3001, "b" * 5000}
    counts = {w: int(5 * 4 ** rng.integers(0, 5)) for w in sorted(words)}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    form = {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if one_error(w, v))
        form[w] = (near[0][1] if near and -near[0][0] >= 5 * n else None, len(near))
    assert len(got) == len(counts)
    for r in got:
        root = r.word
        while form[root][0]:
            root = form[root][0]
        assert (r.n, r.form, r.n_near, r.root, r.form_n) == (counts[r.word], *form[r.word], root, counts.get(r.form))


def test_words_are_counted_over_all_rows(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    texts = [None, "", "Éclair Éclair éclair", "PLANTS plants, plants-plants 7plants", "short", "w" * 20000] * 2
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = {r.word: r.n for r in spelling.count_words(docs, least_count=2).collect()}
    assert got == {"Éclair": 4, "éclair": 2, "plants": 10, "w" * 20000: 2}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).isEmpty()
