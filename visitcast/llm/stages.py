"""Run corpus pipeline stages with checkpoints, so that an interrupted job resumes after its last completed stage."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from visitcast.llm.corpus import read_corpus_table
from visitcast.sources.files import Journal

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's input and output row counts and its Parquet output path."""

    stage: str
    rows_in: int
    rows_out: int
    path: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output: str,
    redo_from: str | None = None,
) -> list[StageResult]:
    """Run the named stages in order on the documents in `data_dir`, writing each result under `output`.

    A stage is complete once recorded in the journal. A rerun with the same `output` reuses completed stages until the
    first name mismatch or `redo_from`. Changes to input tables or stage code are not detected, so set `redo_from` to
    the first affected stage. Each attempt writes to a new subdirectory; old ones are never deleted.
    """
    if redo_from not in (None, *(name for name, _ in stages)):
        raise ValueError(f"there is no stage {redo_from}")
    journal = Journal(spark, output)
    state = journal.latest() or {"data_dir": data_dir, "finished": []}
    if state.get("data_dir") != data_dir:
        raise ValueError(f"{output} was not made from {data_dir}")

    results = []
    for (name, _), checkpoint in zip(stages, state["finished"], strict=False):
        if name != checkpoint["stage"] or name == redo_from:
            break
        results.append(StageResult(**checkpoint))

    for name, stage in stages[len(results) :]:
        docs = (
            spark.read.parquet(results[-1].path)
            if results
            else read_corpus_table(spark, data_dir, "documents")
        )
        path = f"{output}/{name}/{uuid.uuid4().hex}"
        stage(spark, docs, data_dir).write.parquet(path)
        results.append(
            StageResult(name, docs.count(), spark.read.parquet(path).count(), path)
        )
        journal.append(
            {"data_dir": data_dir, "finished": [result._asdict() for result in results]}
        )
    return results
