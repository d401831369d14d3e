"""Skew-tolerant joins between two large DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.functions.sql import alias_columns
from visitcast.session import SKEW_SETTINGS, apply_defaults

# One bucket per bit of a positive bigint, so the buckets in use fit in a bitmask.
_NUM_SALT_BUCKETS = 63


def join_large(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join and apply the session defaults that split a hot key across tasks.

    Spark estimates a side's size from its compressed files and assumes every array has one element. It would
    otherwise underestimate large tables of nested or exploded rows and broadcast them.
    """
    apply_defaults(left.sparkSession, SKEW_SETTINGS)
    return left.join(right.hint("merge"), list(keys), how)


class SaltedGroups:
    """Add group aggregates to each row, like a window function, without shuffling a whole group into one task.

    Rows are salted by hashing the expressions in `spread_by`. The summary records which salt buckets a group uses and
    is replicated only to those, so small groups cost nothing extra. Both sides of the join are plain shuffles, which
    lets adaptive execution split a bucket further. Rows with a null key match no summary.
    """

    def __init__(self, rows: DataFrame, *keys: str, spread_by: str) -> None:
        self._keys = keys
        self._rows = rows.withColumn(
            "_lane", F.expr(f"int(pmod(xxhash64({spread_by}), {_NUM_SALT_BUCKETS}))")
        )

    def summary(self, **aggregates: str) -> DataFrame:
        """Aggregate to one row per group. The result may be filtered or joined before it is passed to `attach`."""
        salt_mask_agg = {"_lanes": "bit_or(shiftleft(1L, _lane))"}
        return self._rows.groupBy(*self._keys).agg(
            *alias_columns(salt_mask_agg | aggregates)
        )

    def attach(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's summary."""
        salts_from_mask = f"filter(sequence(0, {_NUM_SALT_BUCKETS - 1}), lane -> getbit(_lanes, lane) = 1)"
        salt_expr = f"explode(if(bit_count(_lanes) = 1, array(bit_count(_lanes - 1)), {salts_from_mask}))"
        salted_summary = summary.withColumn("_lane", F.expr(salt_expr)).drop("_lanes")
        return join_large(
            self._rows, salted_summary, *self._keys, "_lane", how=how
        ).drop("_lane")
