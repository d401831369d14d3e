"""Ingest the daily session exports into the session table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from visitcast.functions.sql import literal_list, alias_exprs, alias_columns
from visitcast.operators.hits import HAS_VISITOR_ID, filter_identified_visitors
from visitcast.sources.stored import KeyedTable, PartitionedTable, list_partition_values
from visitcast.sources.tables import read_sessions


def load_shards(
    spark: SparkSession,
    export_path: str,
    table_path: str,
    reload: Collection[str] = (),
    shards_per_step: int = 92,
    visitor_id_column: str = "clientid",
) -> DataFrame:
    """Incrementally load the export's `table_suffix=` partitions, and return the load report for all shards.

    Rows without a visitor ID are rejected; the rest are loaded unchanged. Shards listed in `reload` are
    reloaded and overwrite only their own partitions. An interrupted load resumes from the incomplete batch.
    The report is saved with the table so that a daily run reads only its new shards.
    """
    source_df = read_sessions(spark, export_path, visitor_id_column)
    table = PartitionedTable(spark, table_path, "table_suffix")
    source_shards = list_partition_values(spark, export_path, "table_suffix")
    if unknown_shards := sorted(set(reload) - set(source_shards)):
        raise ValueError(f"the export has no shards {unknown_shards}")
    if not source_shards:
        return build_shard_report(source_df, filter_identified_visitors(source_df))

    valid_df = filter_identified_visitors(source_df).withColumnRenamed(
        "clientid", visitor_id_column
    )
    pending_shards = sorted({*table.unfinished(source_shards), *reload})
    for start in range(0, len(pending_shards), shards_per_step):
        shards = pending_shards[start : start + shards_per_step]
        # The export is already partitioned by shard, so the write needs no shuffle.
        table.replace(
            valid_df.where(f"table_suffix IN ({literal_list(shards)})"), shards
        )

    report_table = KeyedTable(spark, f"{table_path}/_report", ["table_suffix"])
    reported_shards = set(report_table.notes().get("shards", ())) - set(pending_shards)
    if shards := sorted(set(source_shards) - reported_shards):
        loaded_df = table.read(shards).withColumnRenamed(visitor_id_column, "clientid")
        report_df = build_shard_report(
            source_df.where(f"table_suffix IN ({literal_list(shards)})"), loaded_df
        )
        report_table.upsert(
            report_df, notes={"shards": sorted(reported_shards.union(shards))}
        )
    return report_table.read()


def build_shard_report(source_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return per-shard counts of rows read and rejected, with summary statistics for the loaded data."""
    source_stats_df = source_df.groupBy("table_suffix").agg(
        *alias_columns(
            {
                "rows_read": "count(*)",
                "rows_rejected": f"count(*) - count_if({HAS_VISITOR_ID})",
            }
        )
    )
    hit_count_expr = "coalesce(array_size(hits.hitnumber), 0)"
    visitor_aggs = {
        "rows_loaded": "count(*)",
        "visitors": "1L",
        "visits": "count(DISTINCT visitid)",
        "hit_count": f"sum({hit_count_expr})",
        "rows_without_hits": f"count_if({hit_count_expr} = 0)",
        "late_rows": "count_if(visitdate < table_suffix)",
    }
    loaded_stats_df = (
        loaded_df.groupBy("table_suffix", "clientid")
        .agg(*alias_columns(visitor_aggs))
        .groupBy("table_suffix")
        .agg(*alias_columns({name: f"sum({name})" for name in visitor_aggs}))
    )
    return source_stats_df.join(loaded_stats_df, "table_suffix", "left").selectExpr(
        *source_stats_df.columns,
        *alias_exprs({name: f"coalesce({name}, 0)" for name in visitor_aggs}),
    )
