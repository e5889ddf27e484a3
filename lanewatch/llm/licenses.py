"""License notices in texts: fixed phrases, and an exact set-similarity join with templates."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.license_texts import TEMPLATES
from lanewatch.session import materialize

GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
BLANK_LINES = r"\n[ \t\r]*\n"
STRETCH = 256  # words of a long block that are looked at together; notices are much shorter


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  phrases: Sequence[tuple[str, str]] = PHRASES, threshold: float = 0.9, id_col: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """License phrases and notices of every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word`` and
    ``last_word`` (smallest and largest word at which one starts, else NULL), ``base_labels``,
    ``labels`` (also those of the templates) and ``score``: 1 with a phrase, else the largest
    share of a template's words that one block of the text holds, if it reaches ``threshold``,
    else 0. Blocks end at blank lines, and long ones are cut into overlapping stretches of ``STRETCH``
    words, so that words scattered over a text make no notice; for a template with blank lines of its
    own, as many more neighbouring blocks count as one. If a template has all words of another and some more, those
    must stand in the block, and the other is then not found there. NULL and empty texts have no words. Every input row
    gives one row, repeated ones too; rows without an id are told apart as well. Other columns are
    ignored; an empty table gives an empty result.

    The join is exact. Template words are ordered by how many texts hold them, rarest first;
    a block that reaches the threshold must hold one of the first few (prefix filter), be
    large enough (length filter), and still have enough words from the first common one on
    (positional filter). Only what passes is compared in full.
    """
    sets = [(label, set(re.split(GAPS, t.lower())) - {""}, len(re.split(BLANK_LINES, t))) for label, t in templates]
    vocabulary = sorted(set().union(*(s for _, s, _ in sets)))
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    blocks = F.filter(F.transform(F.split(lower, BLANK_LINES), lambda b: F.array_remove(F.split(b, GAPS), "")), lambda b: F.size(b) > 0)
    known = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    places = [_places(F.col("words"), phrase.split()) for phrase, _ in phrases]
    found = materialize(
        docs.select(F.col(id_col).alias("doc_id"), blocks.alias("blocks"))
        .select("doc_id", "blocks", F.flatten("blocks").alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.array(*places).alias("places"),
                F.flatten(F.transform("blocks", lambda b: _stretches(b, known))).alias("held"))
        .withColumn("row", F.monotonically_increasing_id()))
    common = {r.word: r.n for r in found.select(F.explode(F.array_distinct(F.flatten("held"))).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).collect()}  # at most the words of the templates
    best = _similar_blocks(found, sets, sorted(vocabulary, key=lambda w: (common.get(w, 0), w)), threshold)
    starts = F.flatten("places")
    base = F.filter(F.array(*[F.when(F.size(F.col("places")[i]) > 0, label) for i, (_, label) in enumerate(phrases)]),
                    lambda x: x.isNotNull())
    text_of = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.join(best, "row", "left").select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), text_of(base).alias("base_labels"),
        text_of(F.concat(base, F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _stretches(block: Column, known: Column) -> Column:
    """The known words of every stretch of a block; each half of a stretch is shared with a neighbour."""
    half = STRETCH // 2
    starts = F.sequence(F.lit(1), F.greatest(F.size(block) - half, F.lit(1)), F.lit(half))
    return F.transform(starts, lambda i: F.array_intersect(F.slice(block, i, STRETCH), known))


def _similar_blocks(found: DataFrame, sets: list[tuple[str, set, int]], order: list[str], threshold: float) -> DataFrame:
    """Per ``row``: labels of the templates that a block holds, and the largest share held."""
    rank = {w: i for i, w in enumerate(order)}
    entries = []
    for label, words, parts in sets:
        apart = sorted(set().union(*(words - s for _, s, _ in sets if s < words)))
        larger = [sorted(s - words) for _, s, _ in sets if words < s]
        ranked = sorted(words, key=rank.__getitem__)
        needed = math.ceil(threshold * len(ranked) - 1e-9)
        entries += [(label, parts, w, at, ranked, needed, apart, larger) for at, w in enumerate(ranked[:len(ranked) - needed + 1])]
    templates = found.sparkSession.createDataFrame(
        entries, "label string, parts int, word string, at int, wanted array<string>, needed int, "
                 "apart array<string>, larger array<array<string>>")
    rare = F.array(*map(F.lit, sorted({e[2] for e in entries}))).cast("array<string>")
    in_order = F.array(*map(F.lit, order)).cast("array<string>")
    joined = lambda n: F.transform("held", lambda b, i: F.struct(F.lit(n).alias("joined"), F.array_distinct(
        F.flatten(F.slice("held", i + 1, n))).alias("held")))
    blocks = (found.select("row", F.explode(F.concat(*[joined(n) for n in sorted({p for _, _, p in sets})])).alias("block"))
              .select("row", "block.*").where(F.arrays_overlap("held", rare))
              .select("row", "joined", F.array_intersect(in_order, "held").alias("held")))  # rarest first
    probes = blocks.select("*", F.explode(F.array_intersect("held", rare)).alias("word"))
    # If this is the first common word, no more can be common than it and what follows on either side.
    most = 1 + F.least(F.size("held") - F.array_position("held", F.col("word")), F.size("wanted") - 1 - F.col("at"))
    shared = F.size(F.array_intersect("held", "wanted"))
    holds = lambda words: F.size(F.array_except(words, "held")) == 0
    return (probes.join(F.broadcast(templates), "word")  # a few rows per template
            .where(F.col("joined") == F.col("parts"))
            .where((F.size("held") >= F.col("needed")) & (most >= F.col("needed")))
            .where((shared >= F.col("needed")) & holds(F.col("apart")) & ~F.exists("larger", holds))
            .groupBy("row").agg(F.collect_set("label").alias("found"), F.max(shared / F.size("wanted")).alias("share")))


def _places(words: Column, phrase: list[str]) -> Column:
    """Every index at which the words of ``phrase`` stand one after the other."""
    all_in = reduce(Column.__and__, [F.array_contains(words, w) for w in phrase])
    here = lambda i: reduce(Column.__and__, [F.get(words, i + k) == w for k, w in enumerate(phrase)])
    return F.when(all_in, F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)).otherwise(F.array().cast("array<int>"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
