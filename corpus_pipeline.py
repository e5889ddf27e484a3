"""From raw documents to a training mix: each stage works on what the one before it kept.

``run(spark, folder)`` applies all stages to ``<folder>/documents.parquet``. A stage takes the
session, the documents so far and the folder with the other tables, and returns documents
with the same columns. Rows without an id stay unless their own text rejects them; rows that
share an id stay or go together in the stages that compare documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.decontamination import find_leaks
from lanewatch.llm.languages import UNKNOWN, fit_languages, identify
from lanewatch.llm.mixing import mix, words
from lanewatch.llm.quality import fit_grades, grade_texts, label_grades
from lanewatch.llm.simhash import near_duplicates
from lanewatch.session import materialize_at, release


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poorly written than not."""
    model = fit_grades(docs, label_grades(spark.read.parquet(f"{sf_dir}/labels.parquet")), 3)
    graded = grade_texts(_whole_rows(docs), model, id_col="row")
    return graded.where(F.col("tails")[0] >= 0.5).select("doc_id.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that lie between two languages."""
    found = identify(_whole_rows(docs), fit_languages(docs, F.lit(True)), id_col="row")
    return found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select("doc_id.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    groups = near_duplicates(docs, words=3, distance=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share; ``copy`` counts repeats from 1."""
    whole = F.struct(*[c for c in docs.columns if c.lower() != "copy"]).alias("whole")
    mixed = mix(docs.select(whole, "doc_id", "source", "text"), words()).where("copies > 0")
    return mixed.select("whole.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of all documents.

    Every stage is written to the shared folder and replaces the one before it. The last one is
    removed when the process ends, so write the result to where it shall stay.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        docs, written = materialize_at(stage(spark, docs, sf_dir))
        if before:
            release(spark, before)
        before = written
    return docs


def _whole_rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct(*docs.columns).alias("row"), "text")
