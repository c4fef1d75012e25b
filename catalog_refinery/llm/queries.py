"""Each operator applied to its whole table of a data folder: ``(spark, data_dir) -> DataFrame``.

The operators return texts, spans, token ids and files; where a report needs small rows,
digests are derived here.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_refinery.llm.byte_bpe import decode_ids, encode_texts, learn_lexicon
from catalog_refinery.llm.cotraining import classify_quality
from catalog_refinery.llm.divergence import audit_sources
from catalog_refinery.llm.languages import identify_languages, sample_texts
from catalog_refinery.llm.mixing import mix_sources
from catalog_refinery.llm.packing import pack_documents
from catalog_refinery.llm.periodic import collapse_runs
from catalog_refinery.llm.quality_rules import judge_quality
from catalog_refinery.llm.simhash import near_duplicate_groups
from catalog_refinery.llm.substrings import remove_repeated_passages
from catalog_refinery.llm.toxicity import learn_grammar, score_toxicity
from catalog_refinery.llm.vectors import near_duplicate_vectors
from catalog_refinery.llm.warc import read_archives, write_archives
from catalog_refinery.plans.storage import job_folder, new_token


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for held-out checks, the same in every table."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and read every record back."""
    archives = write_archives(_table(spark, data_dir, "pages"), job_folder(spark, "archives", new_token()))
    records = read_archives(spark, archives).drop("payload", "url")
    return records.withColumnRenamed("record_id", "page_id").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, at most four differing fingerprint bits a link."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage of 20 words, and a digest of what is kept."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in five are never learned from."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(F.col("doc_id"), 5) == 0
    grammar = learn_grammar(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by two co-trained views, and whether it is kept."""
    scored = classify_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.select("doc_id", "score", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    mixed = mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.9)


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault counts of every document and the verdict of the weighted rules."""
    return judge_quality(_table(spark, data_dir, "documents")).drop("good_probability").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fold in four is never learned from."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, sample_texts(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 2048 tokens, with a digest of their ids.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    pieces = pack_documents(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one with most periods, and digests of all runs and of the text without them."""
    found = collapse_runs(docs)
    # The quotient of two word counts is exact enough to order them: different ones differ in their first 53 bits.
    rank = lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run"))
    best = F.array_max(F.transform("runs", rank))["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a lexicon of the corpus and decode it again; digests of the ids and of the text.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    docs, vocabulary = _table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(docs, vocabulary, learn_lexicon(docs, vocabulary))
    decoded = decode_ids(encoded.withColumn("ids_sha256", F.sha2("ids", 256)), vocabulary)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language diverge in their words, and which terms mark each one out."""
    return audit_sources(_table(spark, data_dir, "documents"))
