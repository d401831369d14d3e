"""Tests for cluster scalability: scan pruning, query plans and data skew handling."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    get_all_queries,
    assert_same_rows,
    configured,
    to_epoch_seconds,
    make_df,
    hit,
    run_sql,
    session,
)
from visitcast.learning.blocks import CachedBlocks
from visitcast.learning.folds import make_stratified_folds
from visitcast.learning.linear import FitSpec
from visitcast.operators import bloom, facets
from visitcast.operators.features import SERVING_RULES, build_features
from visitcast.operators.identity import exclude_visitors
from visitcast.operators.journeys import summarise_visits
from visitcast.operators.scoring import score
from visitcast.operators.sessionize import sessionize, sessionize_per_hit
from visitcast.operators.visitors import get_first_and_last_touch, visitor_rollup
from visitcast.queries.equivalents import load_equivalent_sql
from visitcast.queries.standard import (
    TODAY,
    load_labelled_predictors,
    load_production_model,
)
from visitcast.sources import schemas
from visitcast.sources.tables import read_sessions, read_table
from visitcast.streaming.summaries import merge_visits
from visitcast.windows import RunWindow

QUERIES = get_all_queries()

LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_build_features_scans_twice_with_partition_and_column_pruning(spark, tmp_path):
    rows = [
        session("a", to_epoch_seconds(day), [hit(1)])
        for day in (date(2021, 6, 9), TODAY)
    ]
    make_df(spark, rows, schemas.SESSIONS_SCHEMA).write.parquet(
        f"{tmp_path}/sessions", partitionBy="table_suffix"
    )
    # Write a deliberately corrupt file to the partition just before the window, which must be pruned.
    (tmp_path / "sessions/table_suffix=20210608").mkdir()
    (tmp_path / "sessions/table_suffix=20210608/part-0.parquet").write_text(
        "not a Parquet file"
    )

    features_df = build_features(
        read_sessions(spark, f"{tmp_path}/sessions"), RunWindow.daily(TODAY, 30)
    )
    scans = re.findall(r"ReadSchema: (.*)", get_query_plan(features_df))
    assert len(scans) == 2
    assert not any(
        field in scan
        for scan in scans
        for field in ("product", "customdimensions", "eventaction")
    )
    assert features_df.count() == 1


def test_serving_features_add_no_extra_scans_or_hash_shuffles(
    spark, sample_dir, many_tasks
):
    sessions_df = read_table(spark, sample_dir, "web_sessions")
    plan = get_query_plan(
        build_features(sessions_df, RunWindow.daily(TODAY, 30), SERVING_RULES)
    )
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (2, 5)
    # One round-robin shuffle of the aggregated visitor rows distributes the touch pairs across tasks.
    assert plan.count("RoundRobinPartitioning") == 1 and "Window" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_roc_auc",
        "approx_rolling_cohorts",
        "category_conversion_rates",
        "describe_measures",
        "first_last_touch",
        "preconversion_sessions",
        "previous_visit_recency",
        "roc_curves",
        "sessionize_events",
        "threshold_sweep",
        "visitor_history_arrays",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, tiny_dir, many_tasks, name
):
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow",
        get_query_plan(QUERIES[name](spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "name", ["visitor_rollup", "previous_visit_recency", "sessionize_events"]
)
def test_sessions_are_not_broadcast_regardless_of_size_estimate(spark, tiny_dir, name):
    assert "Broadcast" not in get_query_plan(QUERIES[name](spark, tiny_dir))


def test_preconversion_query_shuffles_sessions_once(spark, tiny_dir, many_tasks):
    plan = get_query_plan(QUERIES["preconversion_sessions"](spark, tiny_dir))
    # The other two shuffles identify the converters and partition their hours for the join.
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (2, 3)
    assert "LeftOuter" in plan and "Broadcast" not in plan


def test_scoring_does_not_shuffle(spark, tiny_dir):
    plan = get_query_plan(
        score(
            read_table(spark, tiny_dir, "prediction_rows"),
            load_production_model(spark, tiny_dir),
        )
    )
    assert "partitioning" not in plan and "Python" not in plan


def test_visits_of_one_visitor_are_distributed_across_all_partitions(spark, many_tasks):
    start = to_epoch_seconds(date(2021, 4, 1))
    sessions_df = make_df(
        spark,
        [session("kiosk", start + 900 * n, [hit(1)]) for n in range(2_000)],
        schemas.SESSIONS_SCHEMA,
    )
    visits_df = summarise_visits(sessions_df, [facets.ENGAGEMENT])
    partition_sizes = [
        row["count"]
        for row in visits_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 400
    )


def test_exclude_visitors_uses_skew_join_for_hot_key(spark, many_tasks):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS clientid", "id"
    )
    remaining_df = exclude_visitors(
        df, spark.range(30_000).selectExpr("string(id) AS clientid")
    )
    with configured(spark, LOW_SKEW_THRESHOLDS):
        assert len(remaining_df.collect()) == 40_000
    assert "skew=true" in get_query_plan(remaining_df)


def test_visitor_rollup_uses_skew_join_for_duplicate_sessions(
    spark, many_tasks, tmp_path
):
    spark.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session_df = make_df(
        spark,
        [session("hot", to_epoch_seconds(TODAY), [hit(1)])],
        schemas.SESSIONS_SCHEMA,
    )
    skewed_df = session_df.selectExpr(
        "*", "explode(sequence(1, 60000)) AS n"
    ).repartition(8)
    skewed_df.withColumn(
        "clientid", F.expr("if(n <= 300, string(n), clientid)")
    ).write.parquet(f"{tmp_path}/sessions")
    rollup_df = visitor_rollup(read_sessions(spark, f"{tmp_path}/sessions"))
    with configured(spark, LOW_SKEW_THRESHOLDS):
        assert sorted(row.count_hit for row in rollup_df.collect()) == [1] * 300 + [
            59_700
        ]
    assert "skew=true" in get_query_plan(rollup_df)


def test_touch_pairs_of_duplicate_sessions_are_balanced_across_partitions(spark):
    sessions_df = make_df(
        spark,
        [session("hot", to_epoch_seconds(TODAY), [hit(1)])] * 2_000,
        schemas.SESSIONS_SCHEMA,
    )
    partition_sizes = [
        count
        for _, count in get_first_and_last_touch(sessions_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 4_000_000
        and max(partition_sizes)
        < 4_000_000 / spark.sparkContext.defaultParallelism + 200_000
    )


def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch
):
    df = spark.range(100_000)
    members_df = spark.range(0, 100_000, 10)
    for num_words, max_matches in (
        (bloom.FILTER_WORDS, 10_010),
        (2_000, 12_000),
        (1, 100_000),
    ):
        monkeypatch.setattr(bloom, "FILTER_WORDS", num_words)
        matched_df = bloom.with_bloom_membership(df, members_df, "id", "passes").where(
            "passes"
        )
        true_positives, match_count = matched_df.selectExpr(
            "count_if(id % 10 = 0)", "count(*)"
        ).first()
        assert true_positives == 10_000 and match_count <= max_matches


def test_merge_visits_handles_large_hit_arrays(spark):
    visit = session(
        "robot",
        to_epoch_seconds(TODAY),
        [hit(hit_number) for hit_number in range(200_000)],
    )
    assert (
        merge_visits(make_df(spark, [visit, visit], schemas.SESSIONS_SCHEMA))
        .first()
        .hit_count
        == 200_000
    )


def test_sessionize_per_hit_matches_sessionize_without_collect_list(spark, tiny_dir):
    events_df = read_table(spark, tiny_dir, "events")
    sessionized_dfs = sessionize_per_hit(events_df), sessionize(events_df)
    per_hit_df, expected_df = (
        df.selectExpr("* EXCEPT (hits)", "inline(hits)") for df in sessionized_dfs
    )
    assert "collect_list" not in get_query_plan(per_hit_df)
    assert_same_rows(per_hit_df, expected_df)


def test_stream_uses_rocksdb_state_store_when_provider_is_unset(spark, tiny_dir):
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    QUERIES["stream_current_audience"](spark, tiny_dir)
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate executor loss. Return whether any blocks were cached."""
    spark_package = spark._jvm.org.apache.spark
    spark_env = spark_package.SparkEnv.get()
    rdd_ids = list(spark._jsc.getPersistentRDDs())
    block_manager = spark_env.blockManager()

    def has_cached_blocks():
        return any(
            block_manager.getStatus(
                spark_package.storage.RDDBlockId(rdd_id, 0)
            ).isDefined()
            for rdd_id in rdd_ids
        )

    had_cached_blocks = has_cached_blocks()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in rdd_ids:
        block_manager.master().removeRdd(rdd_id, True)
    assert not has_cached_blocks()
    return had_cached_blocks


def test_fit_recovers_from_executor_loss_before_every_pass(
    spark, tiny_dir, monkeypatch
):
    folds = make_stratified_folds(load_labelled_predictors(spark, tiny_dir))
    original_total = CachedBlocks.total
    was_cached = []

    def total_after_executor_loss(blocks, measure):
        was_cached.append(simulate_executor_loss(spark))
        return original_total(blocks, measure)

    def fit_weights():
        with folds.training_set() as training_set:
            return training_set.fit(
                [FitSpec(folds.data.features, folds.training[0], l2=1.0)]
            )[0].weights

    baseline_weights = fit_weights()
    monkeypatch.setattr(CachedBlocks, "total", total_after_executor_loss)
    assert fit_weights() == pytest.approx(baseline_weights)
    # Skip the first pass, which populates the cache.
    assert len(was_cached) > 3 and all(was_cached[1:])


@pytest.mark.parametrize(
    "name",
    ["fill_daily_table", "stream_merge_visits", "profile_training_table", "roc_curves"],
)
def test_results_do_not_depend_on_ansi_mode_or_aqe(spark, awkward_dir, name):
    with configured(
        spark,
        {"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir),
            run_sql(awkward_dir, load_equivalent_sql(name)),
        )
