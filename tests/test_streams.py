"""Tests that streaming results match batch results regardless of arrival order, micro-batch size and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_arrow_table,
    assert_same_rows,
    configured,
    run_sql,
    stopped_at_commit,
    read_table_records,
)
from visitcast.queries.equivalents import load_equivalent_sql
from visitcast.queries.standard import load_production_model
from visitcast.session import STREAM_SETTINGS
from visitcast.sources.schemas import SCHEMAS_BY_TABLE
from visitcast.sources.tables import read_table
from visitcast.streaming import jobs, summaries

PARTS = 3


def write_stream_batch(source_dir, data_dir, table, batch_index):
    """Write a third of a table to the stream source. Each file's mtime is set a year before the previous file's."""
    source_dir.mkdir(exist_ok=True)
    file_path = source_dir / f"part-{batch_index}.parquet"
    pq.write_table(
        to_arrow_table(
            read_table_records(data_dir, table)[batch_index::PARTS],
            SCHEMAS_BY_TABLE[table],
        ),
        file_path,
    )
    mtime = file_path.stat().st_mtime - batch_index * 365 * 86_400
    os.utime(file_path, (mtime, mtime))


@pytest.fixture
def state_off_the_heap(spark):
    with configured(spark, STREAM_SETTINGS):
        yield


@pytest.mark.parametrize(
    ("track", "table", "statement"),
    [
        (jobs.track_daily_cohorts, "web_sessions", "stream_daily_cohorts"),
        (jobs.track_visitor_labels, "web_sessions", "stream_visitor_labels"),
        (jobs.track_visits, "web_sessions", "stream_merge_visits"),
        (jobs.track_audience, "daily_results", "stream_current_audience"),
    ],
)
def test_upsert_streams_match_batch_after_restart(
    spark, awkward_dir, tmp_path, state_off_the_heap, track, table, statement
):
    source_dir = tmp_path / "arrivals"

    def run_stream():
        return track(
            spark,
            jobs.FileStreamSource(str(source_dir), files_per_batch=1),
            f"{tmp_path}/table",
        ).result()

    write_stream_batch(source_dir, awkward_dir, table, 0)
    run_stream()
    for batch_index in range(1, PARTS):
        write_stream_batch(source_dir, awkward_dir, table, batch_index)
    with stopped_at_commit(1):
        run_stream()
    assert_same_rows(run_stream(), run_sql(awkward_dir, load_equivalent_sql(statement)))


def test_scoring_stream_appends_exactly_once_to_date_partitions(
    spark, awkward_dir, tmp_path
):
    source_dir = tmp_path / "arrivals"
    table_dir = tmp_path / "table"
    model = load_production_model(spark, awkward_dir)
    customers_df = read_table(spark, awkward_dir, "crm_users")

    def run_stream():
        return jobs.start_scoring_stream(
            spark,
            jobs.FileStreamSource(str(source_dir)),
            str(table_dir),
            model,
            0.21,
            customers_df,
        ).result()

    for batch_index in range(PARTS):
        write_stream_batch(source_dir, awkward_dir, "prediction_rows", batch_index)
        run_stream()
    assert_same_rows(
        run_stream(), run_sql(awkward_dir, load_equivalent_sql("stream_score_rows"))
    )
    assert (table_dir / "prediction_date=2021-07-09").is_dir()


def test_running_stream_discovers_new_partitions(spark, awkward_dir, tmp_path):
    sessions_df = read_table(spark, awkward_dir, "web_sessions").where(
        "table_suffix IN ('20210709', '20210710')"
    )

    def write_partition(table_suffix):
        partition_df = sessions_df.where(f"table_suffix = '{table_suffix}'")
        partition_df.coalesce(1).write.parquet(
            f"{tmp_path}/export", mode="append", partitionBy="table_suffix"
        )

    write_partition("20210710")
    stream = jobs.track_visits(
        spark,
        jobs.FileStreamSource(f"{tmp_path}/export", interval="1 second"),
        f"{tmp_path}/table",
    )
    try:
        stream.query.processAllAvailable()
        write_partition("20210709")
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert_same_rows(stream.read(), summaries.merge_visits(sessions_df))


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    assert (
        jobs.track_audience(
            spark, jobs.FileStreamSource(f"{tmp_path}/arrivals"), f"{tmp_path}/table"
        )
        .result()
        .isEmpty()
    )
