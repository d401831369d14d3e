"""Classification metrics as SQL expressions over the confusion matrix columns tp, fp, fn and tn."""

from visitcast.functions.sql import alias_exprs

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


METRICS = {
    "records": "tp + fp + fn + tn",
    "precision_score": safe_divide("tp", "tp + fp"),
    "recall_score": safe_divide("tp", "tp + fn"),
    "f1_score": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "fpr": safe_divide("fp", "fp + tn"),
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    # Use doubles, because the product of the four marginal totals overflows a bigint at about 100,000 rows.
    "mcc": safe_divide(
        "double(tp) * tn - double(fp) * fn",
        "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
    ),
}


def metric_exprs(*names: str) -> list[str]:
    """Build `selectExpr` arguments that compute the named metrics."""
    return alias_exprs({name: METRICS[name] for name in names})
