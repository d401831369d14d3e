"""Tests for resuming a multi-stage pipeline."""

import pytest

from tests.llm.samples import read_records
from visitcast.llm.stages import run_stages


def test_rerun_executes_only_incomplete_or_invalidated_stages(
    spark, tiny_dir, tmp_path
):
    doc_ids = [row["doc_id"] for row in read_records(tiny_dir, "documents")]
    executed = []

    def make_filter_stage(divisor: int):
        def stage(spark, docs, data_dir):
            executed.append(divisor)
            return docs.where(f"doc_id % {divisor} = 0")

        return f"by_{divisor}", stage

    def failing_stage(spark, docs, data_dir):
        raise InterruptedError

    def run(*stages, **options):
        executed.clear()
        return run_stages(spark, stages, tiny_dir, str(tmp_path), **options)

    with pytest.raises(InterruptedError):
        run(make_filter_stage(2), ("by_3", failing_stage))
    pipeline = [make_filter_stage(2), make_filter_stage(3), make_filter_stage(5)]
    results = run(*pipeline)
    row_counts = [
        sum(doc_id % divisor == 0 for doc_id in doc_ids) for divisor in (1, 2, 6, 30)
    ]
    assert executed == [3, 5]
    assert [result.rows_in for result in results] == row_counts[:-1] and [
        result.rows_out for result in results
    ] == row_counts[1:]

    assert run(*pipeline) == results and executed == []
    assert run(*pipeline, redo_from="by_3")[0] == results[0] and executed == [3, 5]
    assert run(pipeline[0], make_filter_stage(7), pipeline[2])[0] == results[
        0
    ] and executed == [7, 5]
    assert spark.read.parquet(results[-1].path).count() == row_counts[-1]


def test_allows_empty_output_and_rejects_different_source_or_unknown_stage(
    spark, tiny_dir, sample_dir, tmp_path
):
    stages = [
        ("none", lambda spark, docs, data_dir: docs.where("false")),
        ("same", lambda spark, docs, data_dir: docs),
    ]
    assert [
        result.rows_out for result in run_stages(spark, stages, tiny_dir, str(tmp_path))
    ] == [0, 0]
    with pytest.raises(ValueError, match="was not made from"):
        run_stages(spark, stages, sample_dir, str(tmp_path))
    with pytest.raises(ValueError, match="no stage"):
        run_stages(spark, stages, tiny_dir, str(tmp_path), redo_from="other")
