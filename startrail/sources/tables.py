"""Reading input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from startrail.schemas import TABLES


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def check_schema(actual: StructType, declared: StructType, where: str) -> None:
    got = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in got:
            problems.append(f"missing column {f.name}")
        elif got[f.name] != f.dataType:
            problems.append(f"{f.name} is {got[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, name: str, path: str,
                schema: StructType | None = None, strict: bool = True) -> DataFrame:
    """Scan a stored table with its declared schema.

    With ``strict`` the file footers are checked first, so a column of the
    wrong type or a missing column fails the job instead of reading as NULL.
    """
    declared = schema or TABLES[name]
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, f"{name} at {path}")
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read input table ``name`` from a folder holding ``<name>.parquet``."""
    return read_source(spark, name, table_path(base_dir, name), strict=strict)


def publish_views(models: dict[str, DataFrame]) -> None:
    """Make every model queryable by name in Spark SQL."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
