"""Categorical encoding: dummy variables, feature hashing and label indexing."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from visitcast.functions.sql import literal, literal_list, quoted
from visitcast.operators.distributions import category_string_expr, unpivot_columns
from visitcast.sources.tables import collect_at_most

# Dummy encoding adds an entry per level to every row, so use `with_hashed_tokens` for larger vocabularies.
MAX_LEVELS = 100_000
NUM_HASH_FEATURES = 2**20


def fit_category_levels(
    rows: DataFrame, categories: Sequence[str]
) -> dict[str, list[str]]:
    """Return the sorted distinct values of each category, excluding null and '(not set)'."""
    distinct_df = (
        unpivot_columns(rows, categories)
        .where("text IS NOT NULL")
        .select("column_name", "text")
        .distinct()
    )
    levels: dict[str, list[str]] = {name: [] for name in categories}
    for name, level in sorted(
        collect_at_most(distinct_df, MAX_LEVELS, "category levels; hash them instead")
    ):
        levels[name].append(level)
    return levels


def with_dummies(rows: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a 0/1 `dummies` array, dropping each category's first level, and `active_names` for the entries set to 1.

    The levels are fixed, so new data gets the same encoding. Unseen values encode as all zeros.
    """
    dummy_exprs, name_exprs = [], []
    for category, all_levels in levels.items():
        levels_expr = f"array({literal_list(all_levels[1:])})::array<string>"
        value_expr = f"string({quoted(category)})"
        dummy_exprs.append(
            f"transform({levels_expr}, level -> int(level <=> {value_expr}))"
        )
        name_exprs.append(
            f"if(array_contains({levels_expr}, {value_expr}), {literal(category + '_')} || {value_expr}, NULL)"
        )
    return rows.selectExpr(
        "*",
        f"concat({', '.join(dummy_exprs)}) AS dummies",
        f"array_compact(array({', '.join(name_exprs)})) AS active_names",
    )


def with_hashed_tokens(
    rows: DataFrame, categories: Sequence[str], width: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Add sorted 'column=value' `tokens`, their hashed feature `indices` and the resulting sparse `vector`."""
    token_exprs = ", ".join(
        f"{literal(name + '=')} || {category_string_expr(name)}" for name in categories
    )
    # HashingTF and SQL hash() give the same result for numbers but not strings, so pass numeric digests to both.
    hashed_df = (
        rows.selectExpr(
            "*", f"sort_array(array_compact(array({token_exprs}))) AS tokens"
        )
        .selectExpr("*", "transform(tokens, token -> xxhash64(token)) AS digests")
        .selectExpr(
            "*", f"transform(digests, digest -> pmod(hash(digest), {width})) AS indices"
        )
    )
    return (
        HashingTF(numFeatures=width, inputCol="digests", outputCol="vector")
        .transform(hashed_df)
        .drop("digests")
    )


def with_label_index(
    rows: DataFrame, label: str, name: str = "class_code"
) -> DataFrame:
    """Add the zero-based index of each row's label among the sorted distinct labels. Null labels stay null."""
    labels_df = rows.where(f"{quoted(label)} IS NOT NULL").selectExpr(
        quoted(label), f"string({quoted(label)})"
    )
    classes = [
        text
        for _, text in sorted(
            collect_at_most(labels_df.distinct(), MAX_LEVELS, "classes")
        )
    ]
    index_expr = f"int(array_position(array({literal_list(classes)})::array<string>, string({quoted(label)}))) - 1"
    return rows.selectExpr("*", f"{index_expr} AS {quoted(name)}")
