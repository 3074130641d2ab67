"""Token ids of a corpus as Parquet files that can be read selectively.

Files hold documents in ascending order of doc_id.  Ids are a list column with
a dictionary, which takes two bytes an id or less; the other columns are
stored as differences.  Small pages with a page index let a reader fetch the
ids of a few documents, or only the counts, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from startrail.llm.tokens import encoder
from startrail.llm.words import lists

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2000

FILE_SQL = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``folder``, which must be new.

    ``tokenizer`` is the text of a tokenizer's JSON file; ``end_id`` ends each
    document.  ``shard`` numbers the files in order, ``shard_start`` counts the
    ids before a document in its file.  Texts are shuffled before they are
    encoded, so ids never are.

    Null and empty texts consist of the end id.  Rows without doc_id come
    first, repeated rows are written as often as they occur.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("shard_start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, sizes, ids in encoder(tokenizer).encode_texts(batch.column(1)):
                counts = sizes + 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(counts)), pa.array(np.full(len(counts), shard, np.int32)),
                    pa.array(before + np.cumsum(counts) - counts), pa.array(counts),
                    lists(pa.array(np.insert(ids, np.cumsum(sizes), end_id)), counts)], schema=schema)
                before += int(counts.sum())

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(run, FILE_SQL).write
     .option("compression", "zstd")
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true")
     .option("parquet.dictionary.page.size", 1 << 20)
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files: doc_id, start (ids of all documents before), n_tokens, ids.

    The number of ids in each file is summed over the files before it; there is
    one such row for each file.
    """
    rows = spark.read.schema(FILE_SQL).parquet(folder)
    files = rows.groupBy("shard").agg(F.sum("n_tokens").alias("in_file"))
    before = files.select("shard", (F.sum("in_file").over(Window.orderBy("shard")) - F.col("in_file"))
                          .alias("before_file"))
    return rows.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before_file") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit values."""

    @F.arrow_udf("long")
    def crc32(ids: pa.Array) -> pa.Array:
        flat, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())

    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
