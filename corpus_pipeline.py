"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that
it keeps, with the columns they came with; the last returns packed pieces.
``run`` writes every stage's result to shared storage before the next begins.

Stages tell documents apart by row or by text, so repeated, missing and shared
doc_ids do no harm.  Null texts count as empty.  Empty texts are copies of each other, but
near copies of nothing and free of benchmark passages.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from startrail.llm import benchmark_overlap, exact_duplicates, near_duplicates, packing, quality
from startrail.llm.jobs import table
from startrail.llm.storage import Workspace
from startrail.llm.tokens import read_tokenizer


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drop the rows that ``find`` returns.  It gets the texts with the number of
    their row as doc_id; numbers are stored first, so they never change."""
    space = Workspace(docs.sparkSession, "numbered")
    rows = space.save(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    found = find(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"))
    return rows.join(found, "row", "left_anti").select("doc.*")


def without_texts(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drop the texts that ``find`` returns.  It gets each text with its hash as
    doc_id, so rows of one text stay or go together and nothing is stored."""
    key = F.xxhash64(docs["text"])
    found = find(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("_found"))
    return docs.join(found, key == found["_found"], "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_score(docs["text"], model) >= quality.KEEP_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, the last row, by an index of digests."""
    index = exact_duplicates.DigestIndex.new(spark)
    return without(docs, lambda texts: exact_duplicates.deduplicate(texts, index).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one text of each group of near-duplicates; exact copies are gone by now."""
    return without_texts(docs, lambda texts: near_duplicates.find_near_duplicates(texts).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    benchmark = table(spark, folder, "benchmark")
    return without_texts(docs, lambda texts: benchmark_overlap.find_overlap(texts, benchmark).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens, with their ids."""
    return packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    space = Workspace(spark, "corpus")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
