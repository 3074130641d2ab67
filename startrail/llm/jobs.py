"""Corpus jobs: each applies one operator to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from startrail.llm import (benchmark_overlap, exact_duplicates, hard_negatives, language, language_model, near_duplicates, packing,
                           phrases, quality, repeated_passages, token_files, token_totals)
from startrail.llm.storage import Workspace
from startrail.llm.tokens import read_tokenizer


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), read_tokenizer("byte_bpe_50k.json"),
                                  end_id=0, with_ids=False).drop("ids", "loss_tokens", "bears_loss")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share four-word shingles to 80 percent or more."""
    return near_duplicates.find_near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Enter all documents into a new digest index and tell which stay."""
    return exact_duplicates.deduplicate(table(spark, folder, "documents"), exact_duplicates.DigestIndex.new(spark))


def store_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and check them as read back."""
    files = f"{Workspace(spark, 'token-files').root}/tokens"
    token_files.write_token_files(table(spark, folder, "documents"), read_tokenizer("word_bpe_49k.json"),
                                  end_id=2, folder=files)
    return token_files.with_checksums(token_files.read_token_files(spark, files))


def find_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark passages in all documents."""
    return benchmark_overlap.find_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents the passages that an earlier one has."""
    return repeated_passages.remove_repeats(table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents, learning from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = quality.fit(docs, table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       quality.quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def count_tokens(docs: DataFrame, version: str = "byte_bpe_50k") -> DataFrame:
    """Every document's number of tokens under one tokenizer, as totals take it."""
    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"),
                       token_totals.token_count(F.col("text"), read_tokenizer(f"{version}.json")).alias("n_tokens"))


def mine_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives for every fiftieth vector among all ``embeddings``."""
    rows = embeddings.select(F.col("vec_id").alias("row_id"), "label",
                             hard_negatives.quantized(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("row_id") % 50 == 0)


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Mine the phrases of each language whose words keep together."""
    return phrases.mine_phrases(table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a language model learned from four fifths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = language_model.fit(docs.where(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
