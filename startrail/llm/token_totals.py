"""Token counts by source, language and tokenizer version, kept up by deltas.

Totals are sums of signed changes: a new document adds its count, a deleted
one takes it off, and a revised one does both.  Each batch of changes is
summed and committed once under its own key; a batch that is sent again
changes nothing.  Reading adds up a few rows for each batch, never documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from startrail.llm.tokens import encoder
from startrail.sources.store import VersionedTable

KEYS = ["source", "lang", "tokenizer"]
TOTALS = StructType([StructField(k, StringType()) for k in KEYS]
                    + [StructField("documents", LongType()), StructField("tokens", LongType())])


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of token ids of each whole text; null and empty texts have none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *[
            sizes for _, sizes, _ in encoder(tokenizer).encode_texts(texts)]]))

    return count(text.cast("string"))


def changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Signed rows that turn the counts ``before`` into those ``after``.

    Both have doc_id, source, lang, tokenizer and n_tokens.  Rows that are in
    both cancel out when summed; without ``before`` all rows are new.
    """
    columns = ["doc_id", *KEYS, "n_tokens"]
    new = after.select(*columns, F.lit(1).alias("sign"))
    return new if before is None else new.unionByName(before.select(*columns, F.lit(-1).alias("sign")))


class TokenTotals:
    """Committed totals in ``folder`` on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = VersionedTable(spark, folder, TOTALS)
        self.spark = spark

    def commit(self, batch: str, signed: DataFrame) -> None:
        """Apply one batch of signed changes, unless that batch has been applied.

        Null keys form groups of their own; a null n_tokens counts as 0.  Groups
        whose changes cancel out are not stored.
        """
        delta = signed.groupBy(*KEYS).agg(
            F.sum(F.col("sign").cast("long")).alias("documents"),
            F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("tokens"))
        self.store.write(delta.where("documents != 0 or tokens != 0").coalesce(1), batch)

    def totals(self) -> DataFrame:
        """Current totals: source, lang, tokenizer, documents, tokens."""
        rows = self.store.read_all()
        if rows is None:
            return self.spark.createDataFrame([], TOTALS)
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
            "documents != 0 or tokens != 0")
