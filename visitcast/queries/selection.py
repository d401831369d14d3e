"""Feature selection, hyperparameter tuning and end-to-end studies on the training table's predictors."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import LABEL, PREDICTORS, ROW_KEYS
from visitcast.learning import inference, selection, tuning
from visitcast.plans import preparing, searching, study
from visitcast.queries.standard import TODAY, load_labelled_predictors, training_rows
from visitcast.sources.files import generate_run_path
from visitcast.sources.tables import create_report_df


def anova_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's ANOVA F statistic against the label and mark the top ten as selected."""
    return selection.compute_anova_scores(load_labelled_predictors(spark, data_dir))


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances from a forest of 50 trees."""
    importances = selection.tree_importances(load_labelled_predictors(spark, data_dir))
    return create_report_df(spark, importances, selection.TreeImportance)


def logit_weight_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predictor's coefficient in a class-balanced logistic regression."""
    importances = selection.weight_importances(
        load_labelled_predictors(spark, data_dir)
    )
    return create_report_df(spark, importances, selection.WeightImportance)


def recursive_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 15 predictors by recursive feature elimination (RFE) and rank the eliminated ones."""
    rankings, _ = selection.eliminate_features(
        load_labelled_predictors(spark, data_dir)
    )
    return create_report_df(spark, rankings, selection.EliminationResult)


def elimination_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a model with the 15 RFE-selected predictors on the holdout set, before significance filtering."""
    return study.evaluate_rfe_model(training_rows(spark, data_dir), PREDICTORS)


def combine_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the votes of three feature selectors, and write datasets for the logistic selection and the union."""
    return preparing.write_selections(
        load_labelled_predictors(spark, data_dir),
        generate_run_path(spark, "selections"),
    )


def logit_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient table for the full model and for a refit on the significant predictors."""
    coefficients, _ = inference.fit_significance_stages(
        load_labelled_predictors(spark, data_dir), PREDICTORS
    )
    return create_report_df(spark, coefficients, inference.Coefficient)


def logit_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confidence intervals, likelihoods, likelihood-ratio test, AIC and BIC for the full and reduced models."""
    summaries = inference.summarise_fits(
        load_labelled_predictors(spark, data_dir), PREDICTORS
    )
    return create_report_df(
        spark, summaries, inference.FitSummary, counts=["observations", "df_residual"]
    )


def significant_logit_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a reduced model of significant predictors on the training split and classify all rows."""
    scored_df = study.fit_reduced_model(
        training_rows(spark, data_dir),
        PREDICTORS,
        generate_run_path(spark, "lean-model"),
    )
    return scored_df.selectExpr(
        *ROW_KEYS, LABEL, "split_name", "prob", f"predicted_{LABEL}"
    )


def tune_resampling_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine combinations of over- and undersampling ratios by cross-validated ROC AUC."""
    return tuning.tune_resampling(load_labelled_predictors(spark, data_dir))


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return cross-validation scores for 80 parameter sets. Refit and save the best by F1 and by recall."""
    results = searching.tune_hyperparameters(
        load_labelled_predictors(spark, data_dir),
        generate_run_path(spark, "grid"),
        TODAY,
    )
    return results.trials().selectExpr(
        *tuning.Hyperparameters._fields,
        "rows_scored",
        "mean_f1",
        "mean_recall",
        "best_for_f1",
        "best_for_recall",
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models tuned on the selected, union and full feature sets, using a 20% holdout."""
    df = training_rows(spark, data_dir)
    return study.compare_feature_sets(
        df, PREDICTORS, generate_run_path(spark, "feature-sets"), TODAY
    )


def explore_select_tune_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on the raw table. Return one row per tuned model with its threshold and test metrics."""
    return study.run_study(
        training_rows(spark, data_dir), generate_run_path(spark, "study"), TODAY
    )
