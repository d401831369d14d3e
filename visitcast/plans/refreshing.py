"""Incrementally merge new shards into the visitor rollup table."""

import re
import zlib
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from visitcast.functions.sql import literal_list, quoted
from visitcast.operators.identity import prefilter_to_cohort, filter_to_visitors
from visitcast.operators.journeys import JourneySpec
from visitcast.operators.visitors import visitor_rollup
from visitcast.sources.stored import KeyedTable
from visitcast.sources.tables import MAX_DAYS, collect_at_most, materialise


def refresh_rollup(
    sessions_df: DataFrame, path: str, journey: JourneySpec = JourneySpec()
) -> DataFrame:
    """Refresh the rollup at `path` from the shards in `sessions_df`, and return it.

    Late-arriving data can shift a visitor's conversion point or lookback window, so visitors in a new shard
    are recomputed from their full history. Only changed rollup rows are written, in the same commit as the
    merged shard versions. If a shard has been reloaded or removed, its previous visitors are unknown, so
    all visitors are recomputed and compared.
    """
    table = KeyedTable(sessions_df.sparkSession, path, ["clientid"])
    if table.notes().get("journey", repr(journey)) != repr(journey):
        raise ValueError(
            f"{path} was built for {table.notes()['journey']}; a changed journey needs a new table"
        )
    merged_versions = table.notes().get("versions", {})
    current_versions = get_shard_versions(sessions_df)
    metadata = {
        "shards": sorted(current_versions),
        "versions": current_versions,
        "journey": repr(journey),
    }
    if not table.exists():
        table.upsert(visitor_rollup(sessions_df, journey), notes=metadata)
    elif merged_versions != current_versions:
        if merged_versions.items() < current_versions.items():
            is_new_shard = f"table_suffix IN ({literal_list(sorted(current_versions.keys() - merged_versions))})"
            old_df = filter_to_visitors(table.read(), sessions_df.where(is_new_shard))
            new_df = visitor_rollup(
                prefilter_to_cohort(sessions_df, is_new_shard),
                journey,
                cohort=is_new_shard,
            )
        else:
            old_df = table.read()
            new_df = visitor_rollup(sessions_df, journey)
        changes_df = materialise(
            diff_snapshots(old_df, new_df).where("change_kind != 'unchanged'")
        )
        is_deleted = "change_kind = 'deleted'"
        table.upsert(
            changes_df.where(f"NOT {is_deleted}").drop("change_kind"),
            changes_df.where(is_deleted),
            metadata,
        )
    return table.read()


def get_shard_versions(sessions_df: DataFrame) -> dict[str, str]:
    """Return a version string per shard, built from its row count and a checksum of its partition's file paths."""
    checksums = defaultdict(int)
    for file_path in sessions_df.inputFiles():
        if shard_match := re.search(r"/table_suffix=(\d+)/.*", file_path):
            checksums[shard_match[1]] ^= zlib.crc32(shard_match[0].encode())
    row_counts = collect_at_most(
        sessions_df.groupBy("table_suffix").count(), MAX_DAYS, "shards"
    )
    return {
        shard: f"{row_count} rows in files {checksums[shard]:08x}"
        for shard, row_count in row_counts
    }


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each visitor's new `columns` values and `change_kind`: 'inserted', 'updated', 'unchanged' or 'deleted'."""
    columns = columns or [name for name in new_df.columns if name != "clientid"]
    struct_expr = f"struct({', '.join(map(quoted, columns))})"
    change_kind_expr = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN old <=> new THEN 'unchanged'
        ELSE 'updated' END"""
    return (
        old_df.selectExpr("clientid", f"{struct_expr} AS old")
        .join(
            new_df.selectExpr("clientid", f"{struct_expr} AS new"), "clientid", "full"
        )
        .selectExpr("clientid", "new.*", f"{change_kind_expr} AS change_kind")
    )
