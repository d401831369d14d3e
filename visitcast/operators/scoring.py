"""Score feature rows with stored models, inside the JVM and without a shuffle. Also supports streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.columns import LABEL
from visitcast.functions.scores import class_probabilities, predict_label, sigmoid
from visitcast.functions.sql import literal, literal_list, quoted, balanced_sum
from visitcast.model import MAX_TERMS, Model
from visitcast.sources.tables import create_local_df

# Spark scans map literals linearly, so larger lookups use a broadcast hash join instead.
INLINE_LOOKUP_LIMIT = 64
# Log-odds terms are divided by this factor before summing. A power of two loses no precision, and scaling keeps
# extreme inputs from overflowing to both +inf and -inf, whose sum would be NaN.
_SUM_SCALE_FACTOR = 2.0**200


def build_lookup_expr(
    rows: DataFrame, column: str, numbers: Mapping[str | None, float], default: float
) -> tuple[DataFrame, str]:
    """Return a DataFrame and an expression on it that maps the column's string value, including null, to a number."""
    if len(numbers) > MAX_TERMS:
        raise ValueError(f"{column} has more than {MAX_TERMS:,} values to look up")
    key_expr = f"string({quoted(column)})"
    entries = [(key, float(value)) for key, value in numbers.items() if key is not None]
    if not entries:
        value_expr = "NULL"
    elif len(entries) <= INLINE_LOOKUP_LIMIT:
        value_expr = f"try_element_at(map({literal_list(item for entry in entries for item in entry)}), {key_expr})"
    else:
        value_expr = f"looked_up_{len(rows.columns)}"
        lookup_df = create_local_df(
            rows.sparkSession, entries, f"{value_expr}_key string, {value_expr} double"
        )
        rows = rows.join(
            F.broadcast(lookup_df), F.expr(f"{key_expr} = {value_expr}_key"), "left"
        )
    null_key_value = literal(float(numbers.get(None, default)))
    return (
        rows,
        f"if({key_expr} IS NULL, {null_key_value}, coalesce({value_expr}, {literal(float(default))}))",
    )


def _build_log_odds_expr(rows: DataFrame, model: Model) -> tuple[DataFrame, str]:
    if missing_cols := sorted(set(model.input_columns) - set(rows.columns)):
        raise ValueError(
            f"the rows lack the inputs {missing_cols} of the model {model.name}"
        )
    term_exprs, category_weights = [], {}
    for term in model.terms:
        if term.kind == "equals":
            category_weights.setdefault(term.input_column, {})[term.category] = (
                term.weight / _SUM_SCALE_FACTOR
            )
        else:
            term_exprs.append(term.summand(_SUM_SCALE_FACTOR))
    for column, weights in category_weights.items():
        rows, weight_expr = build_lookup_expr(rows, column, weights, default=0.0)
        term_exprs.append(weight_expr)
    return rows, f"{balanced_sum(term_exprs)} * {literal(_SUM_SCALE_FACTOR)}"


def score(rows: DataFrame, model: Model) -> DataFrame:
    """Add `prob`, the predicted conversion probability, which is never null."""
    with_lookups, log_odds = _build_log_odds_expr(rows, model)
    return with_lookups.selectExpr(
        *map(quoted, rows.columns), f"{sigmoid(log_odds)} AS prob"
    )


def score_with_models(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row per input row and model, with `model_name` and `prob`, in a single scan."""
    if not models:
        return rows.limit(0).selectExpr(
            "*", "string(NULL) AS model_name", "double(NULL) AS prob"
        )
    with_lookups, log_odds_exprs = rows, []
    for model in models:
        with_lookups, log_odds = _build_log_odds_expr(with_lookups, model)
        log_odds_exprs.append(log_odds)
    # Generated code for several models would be too long for the JVM to compile, and far slower than this lambda.
    score_lambda = (
        f"(name, log_odds) -> struct(name AS model_name, {sigmoid('log_odds')} AS prob)"
    )
    scores_expr = f"zip_with(array({literal_list(model.name for model in models)}), array({', '.join(log_odds_exprs)}), {score_lambda})"
    return with_lookups.selectExpr(*map(quoted, rows.columns), f"inline({scores_expr})")


def with_predictions(
    scored: DataFrame, threshold: float = 0.5, label: str = LABEL
) -> DataFrame:
    """Add `predicted_<label>` (1 if `prob` > `threshold`) and both class probabilities as `predicted_<label>_probs`."""
    return scored.selectExpr(
        "*",
        f"{predict_label('prob', threshold)} AS {quoted(f'predicted_{label}')}",
        f"{class_probabilities('prob')} AS {quoted(f'predicted_{label}_probs')}",
    )
