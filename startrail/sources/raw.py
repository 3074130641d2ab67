"""The raw layer: search payloads stored unchanged, and their typing.

Payloads are landed byte for byte in a store partitioned by load date, so
history can always be rebuilt from what the collector received.  Each landing
is one new folder with a partition per date, complete once Spark commits it.
Readers take every date from the newest landing that has it.  So landing a
date again replaces only that date, nothing is deleted, and a failed landing
leaves the old one readable.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from startrail.schemas import LANDED_PAYLOADS, RAW_PAYLOADS
from startrail.sources.store import committed_dirs, format_key, list_dirs, unsorted_partitions

_LANDING = "landing="

REASON_INVALID_JSON = "invalid_json"
REASON_MISSING_ID = "missing_id"
REASON_BAD_ID = "bad_id"


def with_load_date(raw: DataFrame) -> DataFrame:
    """Add ``load_date``, the calendar date of ``loaded_at``."""
    return raw.withColumn("load_date", F.to_date("loaded_at"))


def land_raw(raw: DataFrame, path: str, landing_key: str | None = None) -> None:
    """Land payloads unchanged under ``path``, partitioned by load date.

    Every date in ``raw`` is replaced by exactly the input rows of that date,
    all of them at once when the write commits; other dates are untouched.
    One write lands any number of dates.  Rows are gathered by date, so a date
    gets few files, and a date with very many rows is split among tasks.
    """
    key = landing_key or format_key(datetime.now(timezone.utc).replace(tzinfo=None))
    landed = with_load_date(raw.select(*RAW_PAYLOADS.fieldNames())).hint("rebalance", F.col("load_date"))
    target = f"{path.rstrip('/')}/{_LANDING}{key}-{uuid.uuid4().hex[:12]}"
    with unsorted_partitions(raw.sparkSession):
        landed.write.mode("errorifexists").partitionBy("load_date").parquet(target)


def landed_paths(spark: SparkSession, path: str) -> dict[str, str]:
    """For every landed date (as ISO text) its folder in the newest landing that has it."""
    newest = {}
    # Keys sort by landing time.
    for landing in committed_dirs(spark, path, _LANDING):
        for date_dir in list_dirs(spark, f"{path.rstrip('/')}/{landing}"):
            newest[date_dir.removeprefix("load_date=")] = f"{path.rstrip('/')}/{landing}/{date_dir}"
    return newest


def read_landed(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """The landed store: every payload of the newest landing of each date, or of ``dates`` only."""
    wanted = None if dates is None else {d.isoformat() for d in dates}
    paths = [p for d, p in landed_paths(spark, path).items() if wanted is None or d in wanted]
    schema = StructType(LANDED_PAYLOADS.fields + [StructField("landing", StringType())])
    if not paths:
        return spark.createDataFrame([], LANDED_PAYLOADS)
    df = spark.read.schema(schema).option("basePath", path.rstrip("/")).parquet(*paths)
    return df.select(*LANDED_PAYLOADS.fieldNames())


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def parse_columns(v: Column, payload: Column) -> dict[str, Column]:
    """Typed fields of one parsed payload ``v`` (a VARIANT, NULL when the
    text ``payload`` is not JSON) and the reason it is refused, if any.

    ``reason`` is NULL for an accepted payload: one JSON object whose ``id``
    is a JSON integer.  Otherwise it is the first of ``invalid_json``,
    ``missing_id`` (no id or a null id) and ``bad_id`` (any other id,
    a string of digits included).  Text fields keep the decoded JSON string
    unchanged and are NULL when absent, null or not a string; ``stars`` is
    NULL unless ``stargazers_count`` is an integer.
    """
    idv = F.variant_get(v, "$.id", "variant")
    id_type = _json_type(idv)
    # Valid JSON whose first token is "{" is an object; this avoids
    # describing the type of the whole document.
    is_object = F.regexp_like(payload, F.lit(r"^[ \t\r\n]*\{"))
    reason = (F.when(v.isNull() | ~is_object, F.lit(REASON_INVALID_JSON))
              .when(idv.isNull() | F.is_variant_null(idv), F.lit(REASON_MISSING_ID))
              .when(id_type != F.lit("BIGINT"), F.lit(REASON_BAD_ID)))

    def typed(field: str, json_type: str, spark_type: str) -> Column:
        fv = F.variant_get(v, f"$.{field}", "variant")
        return F.when(_json_type(fv) == F.lit(json_type), F.variant_get(fv, "$", spark_type))

    return {
        "reason": reason,
        "repo_id": F.when(id_type == F.lit("BIGINT"), F.variant_get(idv, "$", "bigint")),
        "name": typed("name", "STRING", "string"),
        "description": typed("description", "STRING", "string"),
        "language": typed("language", "STRING", "string"),
        "stars": typed("stargazers_count", "BIGINT", "bigint"),
    }


PARSED_COLUMNS = ["payload_id", "repo_id", "query_id", "name", "description", "language",
                  "stars", "topic", "loaded_at", "landed_at"]
REJECTED_COLUMNS = ["payload_id", "loaded_at", "landed_at", "payload", "reason"]


def parse_raw(raw: DataFrame) -> DataFrame:
    """Payload rows with their typed fields and refusal ``reason`` in one pass.

    Split with ``accepted`` and ``rejected``; store the result first when both
    halves are used, so each payload is parsed once.
    """
    keep = [c for c in raw.columns if c != "load_date"]
    # Parsed once per payload in its own projection; every field reads it.  The parser
    # ignores text after a value, so the payload is parsed as the first of two elements,
    # of which the second is its length: text after the object breaks or adds to the list.
    size = F.length("payload").cast("long")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(","), size.cast("string"), F.lit("]")))
    whole = (F.try_variant_get("_pair", "$[1]", "bigint") == size) & F.variant_get("_pair", "$[2]", "variant").isNull()
    with_v = raw.select(*keep, pair.alias("_pair")).select(
        *keep, F.when(whole, F.variant_get("_pair", "$[0]", "variant")).alias("_v"))
    cols = parse_columns(F.col("_v"), F.col("payload"))
    return with_v.select(*keep, *[c.alias(n) for n, c in cols.items()])


def accepted(parsed: DataFrame, *more: str) -> DataFrame:
    """Typed search hits of the accepted payloads, with ``more`` columns."""
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS, *more)


def rejected(parsed: DataFrame) -> DataFrame:
    """Refused payloads, copied exactly, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)
