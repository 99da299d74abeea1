"""From raw documents to packed training sequences, one operator per stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. Between stages the documents are written as
Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import language, packing, personal_data, simhash
from tempora.llm.queries import read_table, tokenizer_path
from tempora.session import remove_at_exit, scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told because they hold no letters; name it where ``lang`` is null.

    If no document is labelled, no language is known and all with letters stay.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(language.normalised(F.col("text")).isNotNull())
    found = docs.select(*docs.columns, language.language_of(F.col("text"), model)["lang_pred"].alias("_predicted"))
    known = found.where(F.col("_predicted") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "_predicted")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if its row is repeated."""
    found = simhash.near_duplicates(docs, shingle=3, max_distance=3)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by what it is."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        remove_at_exit(spark, path)
        docs = spark.read.parquet(path)
    return docs
