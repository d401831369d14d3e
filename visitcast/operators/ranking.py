"""Scalable row numbering and running totals.

A plain window would sort a whole group in one task. Here the rows are range partitioned, each partition
is processed independently, and only its total is carried forward as an offset for later partitions.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitcast.functions.sql import (
    literal_list,
    alias_exprs,
    alias_columns,
    quoted,
    record,
)
from visitcast.sources.tables import materialise

# monotonically_increasing_id() stores the row's index within its partition in these low bits, and the partition id above.
_ROW_INDEX_BITS = 33
_COPIES_PER_CHUNK = 65_536
# Below this row count, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 10_000


def task_count(spark: SparkSession, rows: int, most_per_task: int) -> int:
    """Return a task count that keeps the cores busy and limits each task to about `most_per_task` rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK + 1
    )
    return max(parallelism, math.ceil(rows / most_per_task))


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """For each expression, add `<name>_so_far`, its running total including the current row, and `<name>_total`.

    Sums are computed within each group of `keys`, sorted by `order_by`.
    """
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    return with_running_totals_from_slices(partitioned, keys, order_by, value_exprs)


def with_running_totals_from_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Like `with_running_totals`, for rows already split into ranges numbered by a `slice` column, which is dropped."""
    group_key = record({key: quoted(key) for key in keys})
    # Range boundaries are sampled, so materialise the slices before reading them twice.
    materialised = materialise(rows.selectExpr("*", f"{group_key} AS whole"))
    preceding_window = "OVER (PARTITION BY whole ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = (
        materialised.groupBy("whole", "slice")
        .agg(
            *alias_columns({name: f"sum({expr})" for name, expr in value_exprs.items()})
        )
        .selectExpr(
            "whole",
            "slice",
            *alias_exprs(
                {
                    f"{name}_before": f"coalesce(sum({name}) {preceding_window}, 0)"
                    for name in value_exprs
                }
            ),
            *alias_exprs(
                {
                    f"{name}_total": f"sum({name}) OVER (PARTITION BY whole)"
                    for name in value_exprs
                }
            ),
        )
    )
    # Each slice is one file and gets its own partition. Hash partitioning would distribute the slices unevenly.
    num_partitions = max(
        len(materialised.inputFiles()),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    running_window = (
        Window.partitionBy("whole", "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialised.repartitionById(num_partitions, "slice")
        .withColumns(
            {
                f"{name}_inside": F.expr(f"sum({expr})").over(running_window)
                for name, expr in value_exprs.items()
            }
        )
        .join(offsets, ["whole", "slice"])
        .selectExpr(
            *(quoted(name) for name in rows.columns if name != "slice"),
            *(
                f"{name}_before + {name}_inside AS {name}_so_far"
                for name in value_exprs
            ),
            *(f"{name}_total" for name in value_exprs),
        )
    )


def with_row_index(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a global 0-based row index, ascending by `order_by`. The result is materialised and cheap to reread."""
    sorted_rows = materialise(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr("*", f"monotonically_increasing_id() AS {name}")
    )
    partition_id_expr = f"int(shiftright({name}, {_ROW_INDEX_BITS}))"
    partition_sizes = dict(
        sorted_rows.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    index_expr = f"array({literal_list(offsets)})[{partition_id_expr}] + {name} % {2**_ROW_INDEX_BITS}"
    return sorted_rows.withColumn(name, F.expr(index_expr))


def with_report_rank(
    report: DataFrame,
    order_by: Sequence[str],
    name: str,
    global_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based rank, ascending by `order_by`, to a report that has one row per table column.

    `global_aggs` are computed over the whole report and added as extra columns.
    """
    sort_keys = {f"key_{index}": key for index, key in enumerate(order_by)}
    sortable_row = record(
        {
            **sort_keys,
            "line": record({column: quoted(column) for column in report.columns}),
        }
    )
    global_aggs = global_aggs or {}
    return (
        report.selectExpr(
            f"sort_array(collect_list({sortable_row})).line AS lines",
            *alias_exprs(global_aggs),
        )
        .selectExpr("posexplode(lines) AS (lines_before, line)", *global_aggs)
        .selectExpr("line.*", f"lines_before + 1 AS {name}", *global_aggs)
    )


def replicate_rows(
    df: DataFrame, copies: str, name: str, read_once: bool = False
) -> DataFrame:
    """Replicate each row `copies` times, numbered from 0. Very large counts are first split across tasks.

    Only rows with very large counts are shuffled, at the cost of reading `df` twice. If that is expensive,
    set `read_once` to shuffle all rows instead.
    """
    chunk_size = _COPIES_PER_CHUNK
    num_partitions = df.sparkSession.sparkContext.defaultParallelism

    def split_into_chunks(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*", f"explode(sequence(0L, {copies} - 1, {chunk_size}L)) AS first_copy"
        ).repartition(num_partitions)

    if read_once:
        chunks = split_into_chunks(df)
    else:
        single_chunk_rows = df.where(f"{copies} <= {chunk_size}").selectExpr(
            "*", "0L AS first_copy"
        )
        chunks = single_chunk_rows.unionByName(
            split_into_chunks(df.where(f"{copies} > {chunk_size}"))
        )
    copy_index_expr = f"explode(sequence(first_copy, least(first_copy + {chunk_size}, {copies}) - 1)) AS {name}"
    return chunks.selectExpr("* EXCEPT (first_copy)", copy_index_expr)
