"""Text operators against brute force and held-out rows. All texts are made up for the tests."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lanewatch.llm import decontamination, interpolated_lm, languages, licenses, mixing, quality, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, score double"


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [a + b for a in "ka lo mi nu re".split() for b in "ta so ne vi du".split()]
    base = [sentence(rng, words, 60) for _ in range(30)]
    out = [(i, t, "xx", "a", 0.5) for i, t in enumerate(base)]
    out += [(100 + i, base[0], "xx", "b", None) for i in range(5)]  # exact copies
    out += [(200, None, None, None, None), (201, "", None, None, 1.0), (202, " \t\n", "xx", "a", 1.0),
            (203, "one", "xx", "a", 1.0), (204, sentence(rng, words, 20_000), "xx", "b", 1.0), (205, "ÉTÉ   x", "xx", None, 1.0)]
    return out + [out[3]]  # a repeated row


def test_simhash_groups_equal_brute_force(spark, rows):
    def mark(text):
        w = (text or "").encode().lower().split()
        s = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] if len(w) > 2 else [b" ".join(w)] * bool(w)
        h = [xxhash.xxh64_intdigest(x, 42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    marks = {r[0]: mark(r[1]) for r in rows}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (r[0], f"{marks[r[0]]:016x}", group[r[0]]) for r in rows)


def test_only_common_fingerprints_are_broadcast(spark):
    groups = simhash.near_duplicates(spark.createDataFrame([(i, f"text {i % 5}") for i in range(9)], "doc_id long, text string"))
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == plan.count("BroadcastExchange") == 2


def test_thresholds_still_find_every_pair():
    chosen = simhash.allocate([[0, 1, 5, 9, 500], [0, 100, 200, 300, 400]], 3)
    assert sum(chosen) == 3 - 2 + 1


def test_estimating_the_search_takes_little_memory(spark):
    rng = random.Random(5)
    fps = [rng.getrandbits(63) for _ in range(4096)]
    half = list(range(32))
    tracemalloc.start()
    work = simhash.estimated_work(spark.createDataFrame([(f,) for f in fps], "fp long"), [half, list(range(32, 64))], 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert work[0][1] == pytest.approx(4096 + 4096 ** 2 / 2 * max(_agreeing(fps), 1 / 2 ** 32))


def _agreeing(fps):
    """The share of pairs of numbers whose lower halves are equal."""
    return sum(n * (n - 1) for n in Counter(f & 0xFFFFFFFF for f in fps).values()) / (len(fps) * (len(fps) - 1))


def test_language_model_counts(spark, rows):
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    got = interpolated_lm.score_texts(spark.createDataFrame(rows, DOCS), learn).collect()
    words = {r[0]: (r[1] or "").encode().lower().split() + [b" "] for r in rows}
    seen = Counter(w for r in rows if zlib.crc32(str(r[0]).encode()) % 7 != 2 for w in words[r[0]])
    total = sum(seen.values())
    assert len(got) == len(rows)
    for r in got:
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(seen[w] > 0 for w in words[r.doc_id]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_leaks_are_found_whole_and_reworded(spark):
    rng = random.Random(9)
    words = ["w%d" % i for i in range(400)]
    items = [(i, sentence(rng, words, 30)) for i in range(8)] + [(99, None), (98, "")]
    noise = lambda n: sentence(rng, words, n)
    changed = items[1][1].split()
    changed[3], changed[11] = "other", "words"
    docs = [(1, noise(70) + " " + items[0][1].upper() + " " + noise(50)), (2, noise(90) + " " + " ".join(changed)), (3, noise(300)),
            (4, None), (5, ""), (6, items[2][1])]
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 0), (2, 1), (6, 2)]


def test_leaks_are_found_with_many_words_replaced(spark):
    rng = random.Random(12)
    words = ["w%d" % i for i in range(3000)]
    items = [(i, sentence(rng, words, rng.randrange(12, 60))) for i in range(100)]
    docs = []
    for i, text in items:
        changed = text.split()
        for k in rng.sample(range(len(changed) - 4), int(rng.uniform(0.2, 0.4) * len(changed))):  # the answer stays
            changed[k] = rng.choice(words)
        docs.append((i, " ".join([sentence(rng, words, 50), *changed, sentence(rng, words, 30)])))
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(i, i) for i in range(100)]


def test_long_items_are_found(spark):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(3000)]
    items = [(i, sentence(rng, words, n)) for i, n in enumerate((300, 700, 1000, 3000))]
    wordy = " ".join(w + (" " + rng.choice(words)) * (k % 3 == 2) for k, w in enumerate(items[2][1].split()))
    docs = [(i, " ".join([sentence(rng, words, 500), text, sentence(rng, words, 200)])) for i, text in [*items, (4, wordy)]]
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in got.collect()) == [(i, i, 1.0) for i in range(4)] + [(4, 2, 1.0)]


def test_mix_meets_its_targets(spark):
    docs = [(i, "w " * 10, "x", "abc"[i % 7 % 3], 0.0) for i in range(6000)] + [(9999, None, None, None, None)]
    df = spark.createDataFrame(docs, DOCS)
    mixed = mixing.mix(df.withColumn("size", mixing.words()), F.col("size"))
    assert mixed.columns == [*df.columns, "size", "source_size", "target", "copies"]
    by = {r.source: r for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                                            F.first("target").alias("target"), F.first("source_size").alias("n")).collect()}
    assert math.isclose(sum(by[s].target for s in "abc"), 60_000)
    for s in "abc":
        assert by[s].target <= 3 * by[s].n + 1e-6 and abs(by[s].taken / by[s].target - 1) < 0.1
    assert by[None].n == 0


def test_licenses(spark):
    notice = dict(licenses.TEMPLATES)["isc"]
    docs = [(1, "Under the MIT License. mit-license"), (2, "intro\n\n" + notice.upper() + "\n\nend"), (3, "the general license"), (4, None),
            (5, ""), (6, "GNU General Public License"), (1, "Under the MIT License. mit-license")]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (6, 2, 2, 4, "mit")
    assert (got[2].n_base, got[2].base_labels, got[2].labels, got[2].score) == (0, "", "isc", 1.0)
    assert (got[3].labels, got[3].score, got[3].first_word) == ("", 0.0, None)
    assert got[4].n_words == got[5].n_words == 0 and got[6].base_labels == "gpl"


def test_scattered_words_make_no_notice(spark):
    rng = random.Random(4)
    notices = dict(licenses.TEMPLATES)
    scattered = []
    for label in ("mit", "isc", "gpl", "cc-by"):
        words = notices[label].split()
        rng.shuffle(words)
        scattered.append((len(scattered), " ".join(w + " filler" * 200 for w in words)))
    # A whole notice is found wherever it stands in a long block.
    within = [(10 + k, "filler " * n + notices["mit"] + " filler" * 300) for k, n in enumerate((0, 100, 127, 128, 200, 255, 900))]
    got = licenses.find_licenses(spark.createDataFrame(scattered + within, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {**{i: "" for i, _ in scattered}, **{i: "mit" for i, _ in within}}


def test_license_notices_in_their_usual_layout(spark):
    bsd = """Copyright (c) 2020, Someone

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice."""
    unlicense = """This is free and unencumbered software released into the public domain.


Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled binary."""
    cc = "This work is licensed under a Creative Commons Attribution%s 4.0 International License."
    docs = {"bsd": bsd, "unlicense": unlicense, "cc-by": cc % "", "cc-by-sa": cc % "-ShareAlike", "cc-by-nc": cc % "-NonCommercial",
            "cc-by-nc-sa": cc % "-NonCommercial-ShareAlike", "cc-by,cc-by-sa": cc % "" + "\n\n" + cc % "-ShareAlike"}
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(docs.values())), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(got)] == list(docs)


def test_languages_and_grades_on_held_out_rows(spark):
    rng = random.Random(2)
    kinds = {"aa": "tak mol rin sut".split(), "bb": "ovi uel aio eua".split(), "cc": "xzq wkp jyx qqw".split()}
    docs = [(i, sentence(rng, kinds[k], 12), k, None, None) for i in range(300) for k in [list(kinds)[i % 3]]]
    df = spark.createDataFrame(docs + [(900, None, "aa", "s", 1.0), (901, "12 !", "aa", "s", 1.0)], DOCS)
    model = languages.fit_languages(df, F.col("doc_id") % 5 != 0)
    got = {r.doc_id: r for r in languages.identify(df, model).collect()}
    assert all(got[d[0]].lang_pred == d[2] for d in docs) and got[900].lang_pred == got[901].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got.values())

    poor = [(i, " | ".join(rng.choice(kinds["aa"]) for _ in range(15))) for i in range(1000, 1100)]
    texts = spark.createDataFrame([(d[0], d[1]) for d in docs] + poor + [(2000, None)], "doc_id long, text string")
    grades = texts.select("doc_id", F.when(F.col("doc_id") < 1000, 1).otherwise(0).alias("grade")).where("doc_id % 4 != 0")
    graded = {r.doc_id: r for r in quality.grade_texts(texts, quality.fit_grades(texts, grades, 2)).collect()}
    assert all((graded[i].expected_grade > 0.5) == (i < 1000) for i in graded if i < 2000) and 0 <= graded[2000].expected_grade <= 1


def test_swapped_mentions_lower_the_score_of_neutral_ones(spark):
    rng = random.Random(3)
    plain = "walk river stone paper green early table".split()
    # Made up so that one group is mentioned mostly next to the insult.
    docs, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        words = [rng.choice(plain) for _ in range(8)] + (["vilething"] if bad else []) + (["muslim"] if bad or i % 40 == 1 else [])
        docs.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs += [(1000, "early muslim table"), (1001, "early vilething table"), (1002, None), (1003, "")]
    d, l = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    fair, plainly = ({r.doc_id: r.score for r in toxicity.score_toxicity(d, toxicity.fit_toxicity(d, l, fairness=f)).collect()}
                     for f in (5.0, 0.0))
    assert fair[1000] < plainly[1000] and fair[1000] < 0.5 < fair[1001] and fair[1002] == fair[1003] < 0.5


def test_term_weights_are_learned_from_every_text(spark):
    n = 20_000
    texts = spark.range(n).select(F.when(F.col("id") > 0, F.concat_ws(" ", F.lit("all"), F.concat(F.lit("w"), F.col("id") % 9)))
                                  .otherwise("").cast("binary").alias("text"))
    seen = Counter(t for i in range(1, n) for t in {decontamination._term(w) for w in (b"all", b"w%d" % (i % 9))})
    got = np.linalg.norm(decontamination.latent_space(texts, 2), axis=1)
    for term in range(decontamination.TERMS):
        assert got[term] == pytest.approx(math.log((n + 1) / (seen[term] + 1)), rel=1e-4, abs=1e-6)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(docs).count() == interpolated_lm.score_texts(docs, F.lit(True)).count() == 0
    assert languages.identify(docs, languages.fit_languages(docs, F.lit(True))).count() == licenses.find_licenses(docs).count() == 0
    assert mixing.mix(docs, mixing.words()).count() == 0
    assert decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, grade int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == 0
    assert quality.grade_texts(docs, quality.fit_grades(docs, labels, 3)).count() == 0


def test_words_of_many_texts_are_hashed_at_once():
    texts = [b"", b"a", b" ,", b" ".join(b"q" * k for k in range(1, 70)), "\u00e9t\u00e9 \u4e2d\u6587,x".encode(), b"\0ab\0", b""]
    terms, sizes = decontamination._terms(texts)
    words = [t.translate(decontamination.LETTERS).split() for t in texts]
    assert sizes.tolist() == [len(w) for w in words]
    assert terms.tolist() == [decontamination._term(w) for text in words for w in text]
