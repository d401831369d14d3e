"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, read_records, with_conflicting_columns
from visitcast.sources.tables import materialise, create_local_df, get_table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INJECTED_ID_OFFSET = 1_000_000


def test_each_stage_drops_its_injected_document(spark, tiny_dir, tmp_path, monkeypatch):
    rows, labels, rng = (
        read_records(tiny_dir, "documents"),
        read_records(tiny_dir, "labels"),
        random.Random(0),
    )
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"] == 1}
    words = [
        word
        for row in rows
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
        for word in row["text"].split()
    ]
    multi_line = "\n".join(" ".join(rng.choices(words, k=20)) for _ in range(20))
    single_line = " ".join(rng.choices(words, k=300))
    # Synthetic data: two clean texts, followed by one for each stage to drop.
    injected_texts = [
        multi_line,
        single_line,
        "Καλημέρα σε όλους 123",
        single_line.upper().replace(" ", "!! "),
        multi_line,
        f"{single_line} the end",
    ]
    rows += [
        {**rows[0], "doc_id": doc_id, "text": text, "lang": None}
        for doc_id, text in enumerate(injected_texts, INJECTED_ID_OFFSET)
    ]
    pq.write_table(pa.Table.from_pylist(rows), get_table_path(tmp_path, "documents"))
    pq.write_table(pa.Table.from_pylist(labels), get_table_path(tmp_path, "labels"))

    outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialise",
        lambda docs: outputs.append(materialise(docs)) or outputs[-1],
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    ids_by_stage = [
        {row.doc_id for row in output.select("doc_id").collect()}
        for output in [*outputs, pieces_df]
    ]
    injected_by_stage = [
        sorted(
            doc_id - INJECTED_ID_OFFSET
            for doc_id in ids
            if doc_id >= INJECTED_ID_OFFSET
        )
        for ids in ids_by_stage
    ]
    assert injected_by_stage == [
        [0, 1, 3, 4, 5],
        [0, 1, 4, 5],
        [0, 1, 5],
        [0, 1],
        [0, 1],
    ]
    assert (
        high_quality_ids <= ids_by_stage[1]
        and ids_by_stage[3] == ids_by_stage[4]
        and "sequence_id" in pieces_df.columns
    )
    assert all(output.columns == list(rows[0]) for output in outputs)
    assert [
        row.text
        for row in outputs[3]
        .where(f"doc_id >= {INJECTED_ID_OFFSET}")
        .orderBy("doc_id")
        .collect()
    ] == [multi_line, single_line]


def test_build_writes_sequences_with_all_packed_tokens(spark, tiny_dir, tmp_path):
    results = corpus_pipeline.build(spark, tiny_dir, str(tmp_path))
    *_, deduped_docs, pieces, sequences = (
        pq.read_table(result.path).to_pydict() for result in results
    )
    assert (
        set(pieces["doc_id"]) == set(deduped_docs["doc_id"])
        and 0 < len(deduped_docs["doc_id"]) < results[0].rows_in
    )
    assert (
        sum(sequences["n_tokens"]) == sum(pieces["length"])
        and max(sequences["n_tokens"]) == 2048
    )
    assert corpus_pipeline.build(spark, tiny_dir, str(tmp_path)) == results


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_dir, name, stage):
    high_quality_ids = {
        label["doc_id"]
        for label in read_records(tiny_dir, "labels")
        if label["quality"] == 1
    }
    rows = [
        tuple(row.values())
        for row in read_records(tiny_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ][:5]
    rows += [
        rows[0],
        (None, None, None, None, None),
        (INJECTED_ID_OFFSET - 1, rows[1][1] * 500, "en", "long", None),
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, INJECTED_ID_OFFSET)
    ]
    input_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "0 AS _removed", "0 AS _id")
    result_df = stage(spark, input_df, tiny_dir)
    assert rows[0][0] in {row.doc_id for row in result_df.collect()}
    assert name == "packing" or result_df.dtypes == input_df.dtypes
    assert (
        stage(spark, create_local_df(spark, [], DOCUMENT_SCHEMA), tiny_dir).collect()
        == []
    )
