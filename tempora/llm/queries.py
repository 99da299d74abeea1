"""Whole-table jobs over the corpus: each applies one operator and returns a row per input row.

Every function takes a session and the folder that holds the tables
``documents``, ``embeddings``, ``pages`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import byte_pairs, decontamination, language, near_vectors, packing, personal_data, shards, simhash, top_vectors, url_templates

# Rules for urls, by host suffix and path prefix; the longest that fits decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a third of them held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(documents.where(~F.coalesce(held_out, F.lit(False))))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and duplicate group of every embedding at a cosine of 0.98 or more."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"), cosine=0.98)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_vectors.top_by_inner_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    return url_templates.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the validated ones."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))

    def spelled(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.BASE_KINDS],
        F.sha2(spelled(base).cast("binary"), 256).alias("base_sha256"),
        spelled(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into 16 shards of equal row counts."""
    placed = shards.shard_documents(read_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document, there and back, as digests."""
    coded = byte_pairs.encode_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), capacity=2048)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and which items they belong to."""
    found = decontamination.find_test_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), width=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
