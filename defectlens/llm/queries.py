"""Corpus queries over a landing folder: (spark, folder) -> DataFrame.

The folder holds documents (doc_id, text, lang, source), benchmark (item_id, text) and
labels (doc_id, quality, toxic) as Parquet. Each query reads its whole tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm.decontaminate import contaminated
from defectlens.llm.domain_score import domain_scores, learn_domain
from defectlens.llm.filter_audit import audit_flags, filter_orders, subset_survivors
from defectlens.llm.language import identify_languages, learn_languages
from defectlens.llm.mixing import mix_sources
from defectlens.llm.near_dedup import near_duplicates
from defectlens.llm.pseudonyms import pseudonymised
from defectlens.llm.secret_scan import KINDS, find_secrets, learn_randomness
from defectlens.llm.storage import shared_folder, written
from defectlens.llm.token_alignment import align_tokens, link_counts, link_strength
from defectlens.llm.token_store import token_checksums, write_tokens
from defectlens.llm.toxicity import learn_toxicity, toxicity
from defectlens.operators.sizing import broadcast_if_small

TOKENIZER = "word_bpe_49k.json"
#: The two tokenizers whose tokens are aligned.
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Most ids of good documents that are sent to every executor (some 100 MB there).
GOOD_IDS = 4_000_000
#: The setting that holds the key of the pseudonyms; without it, they are for trials only.
KEY_SETTING = "spark.defectlens.pseudonym.key"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenized(documents: DataFrame) -> DataFrame:
    """Write the token store of the documents and describe each from what was written."""
    path = shared_folder(documents.sparkSession)
    write_tokens(documents, path, str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER)))
    return token_checksums(documents.sparkSession, path)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, and describe each from the written store: doc_id, start, n_tokens, ids_crc32."""
    return tokenized(table(spark, folder, "documents")).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; the third of them with crc32(doc_id) % 3 = 1 is held out of training."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(documents, learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known forms, and all spans as kind:start:end."""
    documents = table(spark, folder, "documents")
    found = find_secrets(documents, learn_randomness(documents))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = text(F.filter("spans", lambda x: x["kind"] != KINDS[3]))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(known, 256).alias("base_sha256"), text("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def domain_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document is like those labelled as good than like the whole corpus.

    Up to GOOD_IDS good ids are sent to the texts; more of them meet by a join that moves the texts.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("wanted")).distinct()
    return domain_scores(documents, learn_domain(documents.join(broadcast_if_small(good, GOOD_IDS), "doc_id", "left")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix by source weights takes from every document."""
    return mix_sources(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not, with the chain's probabilities."""
    documents = table(spark, folder, "documents")
    models = learn_toxicity(documents, table(spark, folder, "labels"), ["quality", "toxic"])
    found = toxicity(documents, models)
    return found.where("p_toxic >= 0.5") if models else found.limit(0)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal values, with these replaced by pseudonyms."""
    return pseudonymised(table(spark, folder, "documents"), spark.conf.get(KEY_SETTING, "trial"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common their links are in the corpus."""
    files = [str(Path(os.environ["TOKENIZER_DIR"], name)) for name in ALIGNED]
    found = align_tokens(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = written(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    strong = link_strength(found, link_counts(found), "row")
    return strong.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each of their orders, by language, and how many good or toxic documents go."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = audit_flags(table(spark, folder, "documents")).join(labels, "doc_id", "left")
    lost = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return filter_orders(subset_survivors(flags, "ABCDE", lost), "ABCDE", list(lost))
