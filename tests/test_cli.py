"""Tests for settings files and the CLI, using a shop with a custom ID column, label and flag."""

from pathlib import Path

import pytest

from visitcast.cli import main
from visitcast.operators.features import SERVING_RULES
from visitcast.settings import Settings, load_settings
from visitcast.sources.models import ModelStore
from visitcast.sources.tables import read_table

EXAMPLE_SETTINGS_PATH = str(Path(__file__).parents[1] / "settings.example.toml")

SHOP_SETTINGS_TOML = """
[default]
visitor_id_column = "cookie"
training_days = 20
custom_variables = ["scrolled"]
dimension = "dimension7"

[default.rules]
label_column = "subscribed"
flags = {{ scrolled = "hit.eventcategory = 'scroll'" }}

[local]
sessions = "{folder}/sessions"
output = "{folder}/output"
bins = {{ thresholds = [0.5], labels = ["cold", "warm"] }}
rules = {{ single_touch = true }}
"""


def test_example_settings_differ_by_environment():
    local = load_settings(EXAMPLE_SETTINGS_PATH, "local")
    production = load_settings(EXAMPLE_SETTINGS_PATH, "production")
    assert local.rules == production.rules == SERVING_RULES
    assert (local.destinations, local.exclude_users, production.exclude_users) == (
        None,
        False,
        True,
    )
    with pytest.raises(ValueError, match="staging"):
        load_settings(EXAMPLE_SETTINGS_PATH, "staging")


def test_exclude_users_requires_crm_users_table():
    with pytest.raises(ValueError, match="crm_users"):
        Settings("sessions", "output", exclude_users=True)


def test_cli_runs_end_to_end_from_exports_to_audience(
    spark, awkward_dir, tmp_path, capsys
):
    (tmp_path / "shop.toml").write_text(SHOP_SETTINGS_TOML.format(folder=tmp_path))
    sessions = read_table(spark, awkward_dir, "web_sessions").withColumnRenamed(
        "clientid", "cookie"
    )
    sessions.coalesce(1).write.parquet(f"{tmp_path}/export", partitionBy="table_suffix")

    def run_cli(*args):
        main(
            ["--settings", f"{tmp_path}/shop.toml", "--today", "2021-07-10", *args],
            spark,
        )
        return capsys.readouterr().out

    assert "rows_loaded" in run_cli("load-shards", f"{tmp_path}/export")
    assert "20210221" in run_cli("check-window", "2021-02-01")
    assert "mcc" in run_cli("train", "2021-02-01", "--suffix", "first")
    assert "no_custom_dimensions" in run_cli("compare-variants", "2021-02-01")
    assert "tandem_share" in run_cli("check-events")
    assert "backtest" in run_cli("choose-threshold", "2021-02-01")
    assert "metric_value" in run_cli("profile")
    assert "count_session" in run_cli("refresh-rollup")
    with pytest.raises(SystemExit, match="no model is stored"):
        run_cli("serve")
    assert "subscribed" in run_cli("backfill", "2021-03-01")
    assert "is_current" in run_cli("retrain")
    assert (
        "scrolled"
        in ModelStore(spark, f"{tmp_path}/output/models").load().input_columns
    )

    assert "predicted_subscribed" in run_cli("serve")
    staged_bins = dict(spark.read.parquet(f"{tmp_path}/output/staging_table").collect())
    assert set(staged_bins.values()) == {"cold", "warm"}
    run_cli("catch-up", "2021-07-01")
    daily_scores = spark.read.parquet(f"{tmp_path}/output/daily_scores")
    assert dict(daily_scores.select("clientid", "score_bin").collect()) == staged_bins
    assert "predicted_subscribed_probs" in run_cli(
        "predict", "2021-07-09", "--model", "first", "--threshold", "0.9"
    )
    with pytest.raises(FileNotFoundError):
        run_cli("predict", "2021-07-08")
    assert "cold" in run_cli("stream", "audience", f"{tmp_path}/output/results_table")
    assert "2021-07-09" in run_cli("stream", "scores", f"{tmp_path}/output/daily_table")
