"""Tests for exact deduplication using the digest index."""

import duckdb
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_executed_plan,
    make_documents_df,
    with_conflicting_columns,
)
from visitcast.llm.exact_duplicates import (
    DigestIndex,
    deduplicate_backlog,
    deduplicate_batch,
    compute_text_digests,
)
from visitcast.llm.queries import find_exact_duplicates
from visitcast.llm.statements import EXACT_DUPLICATE_GROUPS_SQL
from visitcast.sources.files import Journal
from visitcast.sources.tables import get_table_path


def collect_decisions(decisions_df) -> list[tuple]:
    return sorted(
        map(
            tuple,
            decisions_df.select("doc_id", "keep_id", "group_size", "kept").collect(),
        ),
        key=repr,
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = duckdb.read_parquet(get_table_path(sample_dir, "documents")).query(
        "documents", EXACT_DUPLICATE_GROUPS_SQL
    )
    assert sorted(
        map(tuple, find_exact_duplicates(spark, sample_dir).collect())
    ) == sorted(expected.fetchall())


def test_incremental_batches_use_persisted_index_and_are_idempotent(spark, tmp_path):
    first_batch_df = make_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")])
    decisions_df = deduplicate_batch(
        first_batch_df, DigestIndex(spark, str(tmp_path), buckets=3), "monday"
    )
    assert collect_decisions(decisions_df) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    second_batch_df = make_documents_df(spark, [(9, "a"), (8, "A"), (7, "a ")])
    index = DigestIndex(spark, str(tmp_path))
    for _ in range(2):
        decisions_df = deduplicate_batch(second_batch_df, index, "tuesday")
        assert collect_decisions(decisions_df) == [
            (7, 7, 1, True),
            (8, 8, 1, True),
            (9, 2, 1, False),
        ]
    assert (
        index.entries().count() == 4
        and len(list(tmp_path.glob("digests/*/*.parquet"))) <= 6
    )


def test_interrupted_batch_is_not_committed(spark, tmp_path, monkeypatch):
    index = DigestIndex(spark, str(tmp_path))
    batch_df = documents(spark, ["a", "b"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "append", lambda *_: 1 / 0)
        deduplicate_batch(batch_df, index, "first")
    assert index.entries().count() == 0
    assert (
        deduplicate_batch(batch_df, index, "first").where("kept").count()
        == index.entries().count()
        == 2
    )


def test_anti_join_avoids_index_shuffle_and_python_udfs(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    digests_df = compute_text_digests(documents(spark, ["a", "b"]))
    index.append(digests_df, "first")
    plan = get_executed_plan(index.unseen(digests_df))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_keeps_largest_id_for_edge_case_rows(spark, tmp_path):
    long_text = "word " * 400_000
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text + "a", long_text + "b"]
    input_df = with_conflicting_columns(documents(spark, texts))
    results_by_id = index_by_id(
        deduplicate_backlog(input_df, DigestIndex(spark, str(tmp_path)), "all", waves=3)
    )
    max_id_by_text = {text or "": doc_id for doc_id, text in enumerate(texts)}
    assert [results_by_id[doc_id]["keep_id"] for doc_id in range(len(texts))] == [
        max_id_by_text[text or ""] for text in texts
    ]
    assert results_by_id[0]["group_size"] == 4


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(1, "a"), (1, "a"), (None, "a"), (None, "b")],
            [
                (1, 1, 3, True),
                (1, 1, 3, True),
                (None, 1, 3, False),
                (None, None, 1, True),
            ],
        ),
    ],
)
def test_handles_empty_input_duplicate_rows_and_null_ids(
    spark, tmp_path, rows, expected
):
    assert (
        collect_decisions(
            deduplicate_backlog(
                make_documents_df(spark, rows), DigestIndex(spark, str(tmp_path)), "all"
            )
        )
        == expected
    )
