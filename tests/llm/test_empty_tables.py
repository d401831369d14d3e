"""Tests that the corpus pipeline and every corpus query handle empty input tables."""

import inspect

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from visitcast.llm import queries
from visitcast.sources.tables import get_table_path

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("run", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tiny_dir, tmp_path, run):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(get_table_path(tiny_dir, name)).empty_table(),
            get_table_path(tmp_path, name),
        )
    assert run(spark, str(tmp_path)).collect() == []
