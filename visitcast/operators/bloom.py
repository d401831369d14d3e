"""Bloom filter for identifying non-matching rows before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filter size in 64-bit words. The false positive rate is about 0.1% with 10 million keys and 7.7% with
# 50 million. Only non-zero words are broadcast.
FILTER_WORDS = 1 << 22


def with_bloom_membership(
    rows: DataFrame, members: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column `name` indicating whether the value of the `key` expression might occur in `members`.

    False positives are possible, but false negatives are not. At most `FILTER_WORDS` rows are broadcast,
    regardless of the size of `members`.
    """
    word_index = f"pmod(shiftright(xxhash64({key}), 18), {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    filter_df = members.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = rows.join(
        F.broadcast(filter_df), F.expr(f"{word_index} = _word"), "left"
    )
    return joined_df.withColumn(
        name, F.expr(f"(~coalesce(_bits, 0L) & ({bitmask})) = 0")
    ).drop("_word", "_bits")
