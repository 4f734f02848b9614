"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lacuna.llm import archive, leaks, near_duplicates, search, substrings, toxicity, urls
from lacuna.llm.language import codewords, decode, fit_languages, identify_languages
from lacuna.llm.mixing import mix_sources, take
from lacuna.llm.quality import fit_quality, score_quality
from lacuna.session import fresh_dir

DOCS = "doc_id long, text string"


def prose(seed: int, n: int, words: str = "the of and river stone light walk green slow tower field under bird old sea") -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(words.split(), n))


# Made-up odd rows: null and empty texts, a null id, one word, a long run of one word, a repeated row.
ODD = [(None, "lost page without a number"), (900, None), (901, ""), (902, "one"), (903, "again " * 60), (904, prose(7, 40)),
       (904, prose(7, 40))]


def test_repeated_passages_match_brute_force(spark):
    shared = prose(1, 30)
    rows = [(i, f"{prose(10 + i, 20 + i)} {shared[i:]} {prose(50 + i, 15)}") for i in range(12)] + ODD + [(905, "again " * 25), (904, shared)]
    got = substrings.remove_repeats(spark.createDataFrame(rows, DOCS).withColumn("n_words", F.lit("x"))).collect()
    assert len(got) == len(rows)
    starts = {}
    for doc, text in rows:
        w = (text or "").split()
        for i in range(len(w) - 12):
            if doc is not None:
                starts[tuple(w[i:i + 13])] = min(doc, starts.get(tuple(w[i:i + 13]), doc))
    for r in got:
        w = (r.text or "").split()
        gone = {j for i in range(len(w) - 12) if r.doc_id is not None and starts[tuple(w[i:i + 13])] < r.doc_id
                for j in range(i, i + 13)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept_text == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert substrings.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("most", [8, 2048])
def test_near_links_connect_all_within_distance(spark, most):
    rng = np.random.default_rng(2)
    marks = {int(x) for x in rng.integers(-2 ** 62, 2 ** 62, 40)} | {0}
    for m in list(marks)[:10]:
        for _ in range(12):
            m ^= sum({1 << int(b) for b in rng.integers(0, 63, rng.integers(1, 6))})
            marks.add(m)
    marks = np.array(sorted(marks))
    found = near_duplicates.near_links(spark.createDataFrame([(int(m),) for m in marks], "fingerprint long"), 4, most).toPandas()
    a, b = np.nonzero(np.bitwise_count((marks[:, None] ^ marks[None]).view(np.uint64)) <= 4)
    want = near_duplicates.forest(len(marks), a, b)
    got = near_duplicates.forest(len(marks), np.searchsorted(marks, found.a), np.searchsorted(marks, found.b))
    assert (want == got).all() and len(set(want)) < len(marks)


def test_near_duplicate_groups_of_odd_rows(spark):
    rows = ODD + [(5, prose(7, 40).upper())]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert by[904].component_id == 5 and by[901].component_id == 900 and by[900].fingerprint == 0
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [(1, prose(3, 30)), (2, prose(4, 14)), (3, None), (4, "too short"), (5, prose(5, 60))]
    changed = items[4][1].split()
    changed[0] = "other"
    rows = [(1, f"{prose(60, 25)} {items[0][1].upper()}. {prose(61, 9)}"), (2, prose(62, 80)), (3, " ".join(changed)),
            (4, items[1][1])] + ODD
    got = leaks.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start) for r in got.collect()} == {(1, 1, 25), (3, 5, 0), (4, 2, 0)}
    assert leaks.find_leaks(spark.createDataFrame([], DOCS), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_leaks_with_one_changed_word_are_found(spark):
    # Seeds whose fingerprint moves by 16 to 19 bits when the word in the middle changes.
    items = [(i, prose(i, 49 + i % 11)) for i in (95, 273, 438, 499, 576, 693)]
    rows = [(i, " ".join("other" if j == (49 + i % 11) // 2 else w for j, w in enumerate(t.split()))) for i, t in items]
    got = leaks.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i, _ in items}
    assert all(r.similarity >= 0.8 and r.distance > 15 for r in got)


@pytest.mark.parametrize("passes", [1, 3])
def test_leaks_equal_a_scan_of_all_windows(spark, monkeypatch, passes):
    monkeypatch.setattr(leaks, "PASS_SHINGLES", 1_000_000 if passes == 1 else 400)
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: [str(w) for w in rng.choice(vocabulary, n)]
    items = [(i, text(int(rng.integers(30, 110)))) for i in range(12)]
    docs = []
    for i in range(240):
        # Made-up leaks: an item with words changed, put in or taken out, between other words, at times cut off.
        own = list(items[i % 12][1])
        for at in rng.integers(0, len(own), rng.integers(0, 4)):
            at = int(min(at, len(own) - 1))
            own[at:at + 1] = [[], ["new"], [own[at], *text(6)]][rng.integers(3)]
        docs.append((i, text(int(rng.integers(0, 30))) + own[:len(own) - 12 * (i % 5 == 0)] + text(int(rng.integers(0, 30)) * (i % 5 != 0))))
    ends = list(items[0][1])
    ends[0:3], ends[-3:] = ["x"] * 3, ["y"] * 3
    docs.append((240, text(20) + ends[:len(ends) // 2] + text(6) + ends[len(ends) // 2:] + text(20)))
    shingles = lambda w: [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    want = {}
    for doc, words in docs:
        every = shingles(words)
        for item, asked in items:
            own = Counter(shingles(asked))
            size = own.total()
            for start in range(max(1, len(every) - size + 1)):
                window = Counter(every[start:start + size])
                alike = (own & window).total() / max(1, (own | window).total())
                if alike >= 0.8 and len(every) >= size:
                    want[doc, item] = max(alike, want.get((doc, item), 0))
    rows = spark.createDataFrame([(d, " ".join(w), 1, 2) for d, w in docs], "doc_id long, text string, places int, size int")
    got = {(r.doc_id, r.item_id): r.similarity for r in leaks.find_leaks(
        rows, spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")).collect()}
    assert len(want) > 80 and set(want) <= set(got)
    # The best window's fingerprint can lie out of reach while that of the next best does not.
    assert all(got[k] < v + 1e-9 for k, v in want.items()) and sum(got[k] > v - 1e-9 for k, v in want.items()) > 0.95 * len(want)
    # Beyond full windows, only leaks that the end of a text cuts off are found.
    assert all(k[0] % 5 == 0 for k in set(got) - set(want))


def test_leaks_of_different_texts_under_one_item_id(spark):
    texts = [prose(i, 40) for i in range(20, 24)]
    got = leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), DOCS),
                           spark.createDataFrame([(1, t) for t in texts], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.similarity, r.distance) for r in got} == {(i, 1, 1.0, 0) for i in range(4)}


def test_url_rules_by_cascade(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("b.net", "", "block"), ("org", "/x", "block")]
    pages = [f"http://{h}{p}" for h in ("org", "a.example.org", "Example.ORG", "xorg", "b.net", "c.b.net", "o.org:80")
             for p in ("", "/", "/es/1", "/x?y", "?/es/", "#/x")] + [None, "", "no scheme/es/", "://", "http://a://b.net"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id int, url string").withColumn("rule", F.lit("old"))
    got = urls.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    for r in got:
        fit = [(len(h + p), h + p, v) for h, p, v in rules if ("." + r.host).endswith("." + h) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fit)[1:] if fit else (None, "allow")), r
    assert len(got) == len(pages) and {r.host for r in got if r.url in (None, "", "no scheme/es/")} == {""}


def test_cascade_has_no_error_on_its_universe(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = spark.range(0, 5000, 50).select(F.concat(F.lit("k"), "id").alias("key"))
    levels = urls.build_cascade(listed, keys, 5000)
    assert keys.where(urls.is_listed(F.col("key"), levels)).exceptAll(listed).count() == 0
    assert listed.where(~urls.is_listed(F.col("key"), levels)).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 8))
    x[100:140] = x[100]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(700, None), (701, [None] * 8), (702, [float("nan")] * 8)]
    v = search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in search.top_k(v, v.where("vec_id % 50 = 0"), 5, most_blocks=3).orderBy("query_id", "rank").collect()]
    q = np.floor(x * 256).astype(int)
    want = [(i, n + 1, int(j), int(q[i] @ q[j])) for i in range(0, 600, 50)
            for n, j in enumerate([j for j in np.lexsort((np.arange(600), -(q @ q[i]))) if j != i][:5])]
    assert got == want
    assert search.top_k(v.limit(0), v.limit(0)).count() == 0


def test_repeated_rows_count_once_and_far_blocks_stay_closed(spark):
    rng = np.random.default_rng(6)
    centres = np.eye(12) * 4
    x = np.repeat(centres, 40, axis=0) + rng.normal(size=(480, 12)) / 50
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    v = search.quantised(spark.createDataFrame(rows + rows[:5] * 4, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in search.top_k(v, v.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()]
    q = np.floor(x * 256).astype(int)
    assert got == [(i, n + 1, int(j), int(q[i] @ q[j])) for i in range(0, 480, 50)
                   for n, j in enumerate([j for j in np.lexsort((np.arange(480), -(q @ q[i]))) if j != i][:5])]
    # With the k-th score known, a query opens the blocks of its own cluster alone.
    low, high = (np.stack([f(q[i:i + 40], axis=0) for i in range(0, 480, 40)]) for f in (np.min, np.max))
    least = np.array([np.sort(q @ r)[-6] for r in q], float)
    wanted = search.blocks_to_open(q, low, high, least, 0, None)
    assert (wanted == (np.arange(480)[:, None] // 40 == np.arange(12))).all()


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, prose(i, 5 + i % 40), None if i % 7 == 0 else f"s{min(i % 7, 3)}") for i in range(3000)] + [(None, None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s1", 9.0), ("s2", 1.0), ("s3", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    got = mixed.groupBy("source").agg(F.max("target").alias("t"), F.max("source_size").alias("s"),
                                      F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    total = sum(len((t or "").split()) for _, t, _ in rows)
    assert sum(r.t for r in got) == pytest.approx(total) and all(r.t <= 3 * r.s + 1e-6 for r in got)
    assert all(abs(r.taken - r.t) < 0.12 * r.t for r in got) and {r.source: r.t / r.s for r in got}["s1"] == pytest.approx(3)
    small = spark.createDataFrame([(i, "word " * int(1.15 ** (i % 50)), f"s{i // 50}", 1.0, 2) for i in range(1000)],
                                  "doc_id long, text string, source string, rate double, stratum int")
    level = mix_sources(small, small.select("source", F.lit(1.0).alias("weight")).distinct().replace({"s0": "none"}))
    near = level.groupBy("source").agg(F.try_divide(F.sum(F.col("size") * F.col("copies")), F.max("target")).alias("share")).collect()
    assert all(r.share is None or abs(r.share - 1) < 0.2 for r in near) and take(level).columns == small.columns
    assert take(mixed).exceptAll(take(mix_sources(docs.repartition(7), weights))).count() == 0
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_archive_round_trip_and_lookup(spark):
    long = "<p>é\r\n\r\n</p>" * 100
    pages = [(1, "http://www.a.org/x?q", long), (2, "http://b.org/ y\n", long), (3, None, long), (4, "http://a.org", "short"),
             (5, "http://www.a.org/x?q", "short"), (6, "nonsense", None), (None, "http://c.org/", "no id")]
    folder, index = fresh_dir(spark, "warc"), fresh_dir(spark, "index")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, records_per_file=2)
    archive.build_index(spark, folder, index, lines_per_block=2)
    got = {r.page_id: r for r in archive.read_archive(spark, index).collect()}
    assert got.keys() == {p[0] for p in pages}
    for page, _, html in pages:
        body, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page in (1, 2) else ("response", None))
        assert r.payload == (None if page in (1, 2) else html or "")
    assert sorted(r["page_id"] for r in archive.look_up(spark, index, "http://www.a.org/x?q")) == [1, 5]
    assert archive.look_up(spark, index, "http://absent.org/") == []


def test_codewords_survive_a_wrong_bit():
    for n in (4, 9, 30):
        code = codewords(n)
        model = type("M", (), {"codewords": code})
        flipped = code * 4
        flipped[:, 0] *= -1
        assert (decode(model, flipped)[0] == np.arange(n)).all()


def test_languages_are_told_apart(spark):
    kinds = {"aa": "kato mila suno vera tolu", "bb": "schwer kraft stumm brett zwirn", "cc": "ouaix leaux quoi peut deux"}
    rows = [(i * 3 + k, prose(i, 12, w), lang) for i in range(60) for k, (lang, w) in enumerate(kinds.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, docs.where("doc_id % 4 != 0").select("doc_id", F.col("lang").alias("label")))
    held = identify_languages(docs, model).where("doc_id % 4 = 0").collect()
    assert all(r.lang_pred == r.lang and 0 <= r.lang_score <= 1 for r in held)
    odd = identify_languages(spark.createDataFrame(ODD + [(1, "12 !! 34")], DOCS), model).collect()
    assert Counter(r.lang_pred for r in odd)["und"] == 3


def test_texts_without_any_language_label_stay_in_the_corpus(spark):
    docs = spark.createDataFrame(ODD + [(1, "12 !! 34")], DOCS).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["902", "903", "904", "904", "None"]


def test_toxicity_ignores_who_is_named(spark):
    # Made-up sentences; "grobnik" is an invented insult that the sample only aims at one group.
    rows = [(i, f"{prose(i, 12)} women are grobnik" if i % 2 else f"{prose(i, 12)} men are here", i % 2) for i in range(300)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], DOCS), spark.createDataFrame([r[::2] for r in rows], "doc_id long, label int")
    asked = spark.createDataFrame([(1, "women are here"), (2, "men are grobnik"), (3, None), (4, "")], DOCS)
    score = lambda fairness: {r.doc_id: r.toxicity for r in
                              toxicity.score_toxicity(asked, toxicity.fit_toxicity(docs, labels, fairness=fairness)).collect()}
    fair, plain = score(20.0), score(0.0)
    assert fair[2] > 0.7 > fair[1] and fair[1] < plain[1] and fair[3] == fair[4]


def test_quality_finds_junk_passages(spark):
    rows = [(i, prose(i, 100) + (" ### $$$ BUY!! NOW!!" * 15 if i % 3 == 0 else ""), int(i % 3 > 0)) for i in range(240)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], DOCS), spark.createDataFrame([r[::2] for r in rows], "doc_id long, label int")
    scored = score_quality(docs, fit_quality(docs, labels.where("doc_id % 5 != 0"))).join(labels, "doc_id").where("doc_id % 5 = 0")
    assert scored.where((F.col("quality_score") >= 0.5) != (F.col("label") == 1)).count() == 0
    assert score_quality(spark.createDataFrame(ODD, DOCS), fit_quality(docs, labels)).where("quality_score between 0 and 1").count() == len(ODD)


def test_one_of_each_group_of_near_copies_stays(spark):
    text = prose(1, 300)
    rows = [(3, text, "a"), (5, text, "b"), (5, prose(2, 300), "c"), (5, prose(2, 300), "c"), (None, prose(3, 300), "d"),
            (None, text, "e"), (9, None, "f"), (8, "", "g")]
    docs = spark.createDataFrame(rows, DOCS + ", fingerprint string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.fingerprint) for r in kept.collect()) == [(0, "d"), (3, "a"), (5, "c"), (8, "g")]


def test_passages_are_cut_and_leaks_dropped(spark, tmp_path):
    shared, item = prose(4, 40), prose(5, 40)
    rows = [(1, f"{prose(6, 20)} {shared}", 9), (2, f"{shared} {prose(7, 20)}", 9), (3, shared, 9), (4, "two  spaces", 9), (5, None, 9)]
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, DOCS + ", n_chars long"), "").collect()}
    assert set(got) == {1, 2, 4, 5} and got[2].text == prose(7, 20) and got[2].n_chars == len(got[2].text)
    assert (got[1].text, got[4].text) == (rows[0][1], "two  spaces")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"{prose(8, 9)} {item}"), (1, prose(9, 50)), (2, prose(10, 50)), (None, "no number"), (3, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, DOCS), str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted((d or 0, t or "") for d, t in rows[1:])


def test_the_whole_pipeline_mixes_what_the_stages_keep(spark, tmp_path):
    # Made-up corpus: two languages, copies, one leaked item, texts without letters.
    item = prose(5, 60)
    rows = [(i, prose(100 + i, 60) if i % 2 else prose(100 + i, 60, "le et une rivière pierre lumière marche vert tour champ"),
             "en" if i % 2 else "fr", f"s{i % 2}", 1) for i in range(120)]
    rows += [(200, rows[1][1], "en", "s1", 1), (201, f"{prose(8, 9)} {item}", "en", "s1", 1), (202, "12 34", None, "s1", 1), (203, None, None, None, 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in mixed.select("doc_id").distinct().collect()}
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert len(ids) > 80 and not ids & {200, 201, 202, 203}
    assert corpus_pipeline.mix_to_weights(spark, mixed.limit(0), "").isEmpty()
