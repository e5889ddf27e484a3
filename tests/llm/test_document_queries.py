"""The corpus queries and the pipeline over whole tables that the tests build."""

import random
import zlib

import corpus_pipeline
from lanewatch.llm import languages, mixing, toxicity
from lanewatch.session import materialize

WORDS = {"aa": "tak mol rin sut pel dor gam".split(), "bb": "ovi uel aio eua iou aeo uia".split()}


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def tables(spark, folder, **rows):
    kinds = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
             "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, values in rows.items():
        spark.createDataFrame(values, kinds[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_held_out_labels_change_no_score(spark, tmp_path):
    rng = random.Random(8)
    toxic = [i % 3 == 0 for i in range(18_000)]
    docs = [(i, text(rng, "aa", 6) + (" vilething" if bad and i % 11 else ""), "aa", "s", 1) for i, bad in enumerate(toxic)]
    marks = lambda flip: [(i, 1, int(bad != (flip and crc(i) % 3 == 1))) for i, bad in enumerate(toxic)]
    folder = tables(spark, tmp_path, documents=docs, labels=marks(False))
    before = sorted(toxicity.document_toxicity(spark, folder).collect())
    tables(spark, tmp_path, labels=marks(True))
    assert sorted(toxicity.document_toxicity(spark, folder).collect()) == before
    held_out = [r for r in before if r.held_out]
    assert {r.held_out == (crc(r.doc_id) % 3 == 1) for r in before} == {True}
    right = [(r.score >= 0.5) == ("vilething" in docs[r.doc_id][1]) for r in held_out]
    assert sum(right) > 0.99 * len(right)


def test_held_out_languages_change_no_prediction(spark, tmp_path):
    rng = random.Random(1)
    docs = [(i, text(rng, "ab"[i % 2] * 2, 12), "ab"[i % 2] * 2, "s", 1) for i in range(500)] + [(900, None, "aa", None, None), (901, "", None, "s", 0)]
    folder = tables(spark, tmp_path, documents=docs)
    before = sorted(map(tuple, languages.document_languages(spark, folder).collect()))
    wrong = [(i, t, "zz" if crc(i) % 5 == 0 else lang, s, n) for i, t, lang, s, n in docs]
    tables(spark, tmp_path, documents=wrong)
    assert sorted(map(tuple, languages.document_languages(spark, folder).collect())) == before
    assert all(lang == (docs[i][2] if i < 500 else "und") for i, _, lang, *_ in before)


def test_sources_come_near_their_targets(spark, tmp_path):
    rng = random.Random(6)
    docs = [(i, text(rng, "aa", int(rng.lognormvariate(4, 1.2)) + 1), "aa", f"source {i * i % 13}", 1) for i in range(1200)]
    folder = tables(spark, tmp_path, documents=docs + [(5000, None, None, None, None), (5001, "", "aa", "source 0", 0)])
    got = mixing.document_mix(spark, folder).collect()
    assert len(got) == 1202 and all(r["taken"] <= 3 * r["size"] for r in got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.document_mix(spark, folder).collect()))
    names = {d[0]: d[3] for d in docs}
    for source in set(names.values()):
        own = [r for r in got if names.get(r["doc_id"]) == source]
        largest = max(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(0.1 * own[0]["target"], largest)


def test_pipeline_stages_take_effect(spark, tmp_path):
    rng = random.Random(7)
    good = [(i, text(rng, "ab"[i % 2] * 2, rng.randint(40, 90)), "ab"[i % 2] * 2, f"s{i % 3}", 1) for i in range(300)]
    poor = [(1000 + i, " | ".join(["#@"] * 30) + text(rng, "aa", 3), "aa", "s0", 1) for i in range(60)]
    item = " ".join(f"quiz{k}" for k in range(25))
    copies = [(2000 + i, good[4][1], "aa", "s1", 1) for i in range(5)]
    leak = [(3000, f"{good[6][1]} {item} {good[8][1]}", "aa", "s2", 1)]
    odd = [(4000, None, None, None, None), (4001, "", "aa", "s0", 0), (4002, "12 34 !", "aa", "s0", 7)]
    docs = [*good, *poor, *copies, *leak, *odd]
    folder = tables(spark, tmp_path, documents=docs, labels=[(d[0], int(d[0] < 1000), 0) for d in good + poor], benchmark=[(1, item), (2, None)])
    frame = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'kept' AS copies", "1 AS target", "'old' AS copy")
    for name, stage in corpus_pipeline.STAGES:
        before, frame = frame, materialize(stage(spark, frame, folder))
        assert name == "mixing" or frame.columns == before.columns
    left = {r.doc_id for r in before.collect()}
    assert left & {d[0] for d in good} == {d[0] for d in good}
    assert not left & {d[0] for d in poor + copies + leak + odd}
    mixed = frame.collect()
    assert {r.copies for r in mixed} == {"kept"} and {r.copy for r in mixed} <= {1, 2, 3} and {r.doc_id for r in mixed} <= left
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} <= left
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
    assert empty.count() == 0
