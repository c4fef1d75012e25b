"""From crawled documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as a table, and ``sf_dir``, the
folder that also holds ``labels``.  The vocabulary is read from the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.llm.cotraining import classify_quality
from catalog_refinery.llm.mixing import mix_sources
from catalog_refinery.llm.packing import pack_documents
from catalog_refinery.llm.simhash import near_duplicate_groups
from catalog_refinery.llm.substrings import remove_repeated_passages
from catalog_refinery.plans.storage import job_folder, new_token


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifiers accept."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return classify_quality(docs, labels).where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; rows that repeat its id go too, rows without an id stay."""
    dropped = near_duplicate_groups(docs, shingle_words=4, max_bits=4).where("doc_id != component_id").select("doc_id")
    named = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    return named.where("doc_id is not null").dropDuplicates(["doc_id"]).union(named.where("doc_id is null"))


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 20 words that occur earlier; documents left without a word go."""
    cut = remove_repeated_passages(docs).where("n_words = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_passages),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; each result is stored in the shared folder for the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_folder(spark, "corpus", new_token())
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
