"""CSV audience exports for downstream systems."""

from datetime import date

from pyspark.sql import DataFrame

from visitcast.functions.sql import literal, alias_exprs, quoted, explode_records
from visitcast.functions.times import shard_name
from visitcast.sources.tables import collect_at_most, materialize_before_overwrite

DESTINATION_KEYS = ("account_id", "web_property_id", "custom_data_source_id")
MAX_DESTINATIONS = 1_000

# Use RFC 4180 quoting and disable trimming so IDs round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_audience(audience_df: DataFrame, output_dir: str, today: date) -> DataFrame:
    """Overwrite only `audience_<today>` under `output_dir` and read the exported rows back."""
    return _overwrite_csv(audience_df, f"{output_dir}/audience_{shard_name(today)}")


def export_uploads(
    audience_df: DataFrame, destinations_df: DataFrame, output_dir: str, day: date
) -> DataFrame:
    """Write one copy of the audience per destination under `uploads_<day>` and read the rows back.

    Output is partitioned by the URL-encoded destination keys. Destinations with a null key are skipped.
    """
    valid_destinations_df = (
        destinations_df.select(*DESTINATION_KEYS).dropna().distinct()
    )
    targets = sorted(
        collect_at_most(valid_destinations_df, MAX_DESTINATIONS, "upload destinations")
    )
    if not targets:
        audience_df, targets = audience_df.limit(0), [[""] * len(DESTINATION_KEYS)]
    explode_expr = explode_records(
        {
            key: f"url_encode({literal(value)})"
            for key, value in zip(DESTINATION_KEYS, target)
        }
        for target in targets
    )
    exported_df = _overwrite_csv(
        audience_df.selectExpr("*", explode_expr),
        f"{output_dir}/uploads_{shard_name(day)}",
        *DESTINATION_KEYS,
    )
    return exported_df.selectExpr(
        *alias_exprs({key: f"url_decode({key})" for key in DESTINATION_KEYS}),
        *map(quoted, audience_df.columns),
    )


def _overwrite_csv(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write CSV and read it back, restoring empty strings that Spark reads as null. Assumes no null strings."""
    writer = materialize_before_overwrite(df, path).write.options(
        **_CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.mode("overwrite").partitionBy(*partition_by).csv(path)
    stored_df = (
        df.sparkSession.read.schema(df.schema)
        .options(**_CSV_OPTIONS, multiLine="true")
        .csv(path)
    )
    exprs = {
        name: f"nvl({quoted(name)}, '')" if dtype == "string" else quoted(name)
        for name, dtype in df.dtypes
    }
    return stored_df.selectExpr(*alias_exprs(exprs))
