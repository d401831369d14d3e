"""Helpers for plain Parquet table I/O and for creating and collecting small DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_type_hints

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitcast.functions.sql import literal, quoted
from visitcast.sources import schemas
from visitcast.sources.files import Folder, get_shared_folder

MAX_DAYS = 100_000
_SPARK_TYPES = {str: "string", bool: "boolean", int: "int", float: "double"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to the named table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` using its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_sessions(
    spark: SparkSession, path: str, visitor_id_column: str = "clientid"
) -> DataFrame:
    """Read a session table, optionally partitioned by `table_suffix`, and rename the visitor ID to `clientid`."""
    schema = schemas.sessions(visitor_id_column)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .withColumnRenamed(visitor_id_column, "clientid")
    )


def filter_by_day(df: DataFrame, day: date, column: str = "target_date") -> DataFrame:
    """Filter to a single run date. Partition pruning applies if the table is partitioned by `column`."""
    return df.where(f"{quoted(column)} = {literal(day)}")


def collect_distinct_days(df: DataFrame, column: str = "target_date") -> list:
    """Return the sorted distinct dates in `column`. Dates have low cardinality, so they are safe to collect."""
    return sorted(
        day
        for (day,) in collect_at_most(
            df.select(column).distinct(), MAX_DAYS, f"days in {column}"
        )
    )


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite the table and read it back."""
    writer = (
        materialize_before_overwrite(df, path)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*map(quoted, df.columns)) if partition_by else stored_df


def materialize_before_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Materialize `df` if `path` exists, so a failed computation leaves the existing data intact."""
    return materialise(df) if Folder(df.sparkSession, path).exists() else df


def materialise(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = Folder(spark, get_shared_folder(spark)).new_temporary_subfolder()
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can optimize without running a task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_report_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    row_type: type[tuple],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Create a small DataFrame from named tuples, with a schema from their type hints. `counts` columns are bigint."""
    columns = []
    for name, annotation in get_type_hints(row_type).items():
        python_type = (
            get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
        )
        columns.append(
            f"{name} {'bigint' if name in counts else _SPARK_TYPES[python_type]}"
        )
    return create_local_df(spark, rows, ", ".join(columns))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ValueError rather than truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit:,} {description}")
    return rows
