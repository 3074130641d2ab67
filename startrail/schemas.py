"""Declared schemas of every persisted table.

Tables are always read with these schemas instead of inferring one, so a
producer that changes a column type fails the job at read time.
"""

from pyspark.sql import types as T

TS = T.TimestampNTZType()

SEARCH_QUERIES = T.StructType([
    T.StructField("query_id", T.IntegerType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("created_at", TS),
])

SEARCH_HITS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("query_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("loaded_at", TS),
    T.StructField("landed_at", TS),
])

RAW_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("query_id", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("loaded_at", TS),
    T.StructField("landed_at", TS),
    T.StructField("payload", T.StringType()),
])

LANDED_PAYLOADS = T.StructType(RAW_PAYLOADS.fields + [T.StructField("load_date", T.DateType())])

HISTORY = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("start_date", TS),
    T.StructField("end_date", TS),
    T.StructField("is_current", T.BooleanType()),
])

STAGING = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("loaded_at", TS),
])

SNAPSHOT = T.StructType(STAGING.fields + [
    T.StructField("dbt_valid_from", TS),
    T.StructField("dbt_valid_to", TS),
])

TRENDS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("current_stars", T.LongType()),
    T.StructField("prev_stars", T.LongType()),
    T.StructField("star_growth", T.LongType()),
    T.StructField("growth_pct", T.DecimalType(27, 2)),
    T.StructField("last_updated", TS),
])

# Input tables by name, as a collector or a previous system delivers them.
TABLES = {
    "search_queries": SEARCH_QUERIES,
    "search_hits": SEARCH_HITS,
    "raw_repo_payloads": RAW_PAYLOADS,
    "repo_history": HISTORY,
    "staging_cleaned": STAGING,
}

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
STAGING_COLUMNS = [f.name for f in STAGING.fields]
TREND_COLUMNS = [f.name for f in TRENDS.fields]
# The attributes whose change opens a new history version.
TRACKED_COLUMNS = ["stars", "description", "language", "topic"]

# Typed search hits parsed from raw payloads.
PARSED_HITS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("query_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("loaded_at", TS),
    T.StructField("landed_at", TS),
])
