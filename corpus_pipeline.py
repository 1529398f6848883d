"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and returns what goes on: all but the last return
documents with the columns they came with. ``folder`` holds the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm.decontaminate import contaminated
from defectlens.llm.language import UNKNOWN, identify_languages, learn_languages
from defectlens.llm.mixing import mix_sources
from defectlens.llm.near_dedup import near_duplicates
from defectlens.llm.queries import table, tokenized
from defectlens.llm.storage import written


#: Hundredths of common shingles from which documents count as near copies.
NEAR_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without a letter."""
    found = identify_languages(docs, learn_languages(docs))
    return docs.join(found.where(F.col("lang_pred") == UNKNOWN).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, and one row of it."""
    found = near_duplicates(docs, NEAR_PERCENT).groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("copies"))
    found = written(found.where("not kept or copies > 1"))
    single = docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(found.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return single.union(repeated.dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contaminated(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop whole documents, as often as the mix takes their words, rounded."""
    taken = mix_sources(docs).where("taken > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times")).where("_times > 0")
    mixed = docs.join(taken.dropDuplicates(["doc_id"]), "doc_id")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def token_store(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids and return where each document's ids lie."""
    return tokenized(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_source),
    ("tokens", token_store),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each reads what the one before it wrote."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
