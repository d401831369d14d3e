"""Tests for chunk-level deduplication of repeated lines."""

import random
from itertools import pairwise

import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_executed_plan,
    generate_words,
    make_documents_df,
    read_records,
    with_conflicting_columns,
)
from visitcast.llm import line_chunks
from visitcast.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from visitcast.llm.queries import deduplicate_document_chunks


def split_into_chunks(text: str, chunking: ChunkingConfig) -> list[list[str]]:
    lines = text.split("\n")
    min_lines = chunking.min_lines
    line_hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rolling_hashes = []
    state = 0
    for i, incoming_hash in enumerate(line_hashes):
        outgoing_hash = line_hashes[i - chunking.window] if i >= chunking.window else 0
        rotated_hash = (
            outgoing_hash << chunking.window | outgoing_hash >> 64 - chunking.window
        )
        state = ((state << 1 | state >> 63) ^ incoming_hash ^ rotated_hash) % 2**64
        rolling_hashes.append(state - 2**64 * (state >= 2**63))
    boundaries = [
        pos
        for pos in range(min_lines, len(lines) - min_lines + 1)
        if all(
            rolling_hashes[pos - 1] < rolling_hashes[pos - 1 + offset]
            for offset in range(1 - min_lines, min_lines)
            if offset
        )
    ]
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


def brute_force_dedup(
    texts: dict[int, str | None], chunking: ChunkingConfig = ChunkingConfig()
) -> dict[int, str | None]:
    seen, results = set(), dict(texts)
    for doc_id in sorted(doc_id for doc_id, text in texts.items() if text is not None):
        retained_lines = []
        for chunk in split_into_chunks(texts[doc_id], chunking):
            body = "\n".join(chunk).encode()
            keep_chunk = (
                body not in seen or len(chunk) < chunking.min_lines or not body.strip()
            )
            for line in map(str.encode, chunk):
                is_paragraph = (
                    chunking.paragraph_words is not None
                    and len(line.split()) > chunking.paragraph_words
                )
                if keep_chunk and not (is_paragraph and line in seen):
                    retained_lines.append(line.decode())
                seen.add(line)
            seen.add(body)
        results[doc_id] = "\n".join(retained_lines)
    return results


def collect_texts_by_id(df) -> dict[int, str | None]:
    return {doc_id: row["text"] for doc_id, row in index_by_id(df).items()}


def test_sample_corpus_dedup_matches_brute_force_and_runs_in_jvm(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    deduped_df = deduplicate_document_chunks(spark, sample_dir)
    assert collect_texts_by_id(deduped_df) == brute_force_dedup(texts) != texts
    assert not any(
        operator in get_executed_plan(deduped_df)
        for operator in ("Python", "Arrow", "Broadcast", "Window")
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=4, min_lines=3)]
)
def test_detects_duplicate_passage_at_any_offset(spark, many_tasks, chunking):
    passage = [f"shared {i}" for i in range(60)]
    unique_lines = [
        [
            f"{shift} {word} {i}"
            for i, word in enumerate(generate_words(shift + 3, shift))
        ]
        for shift in range(40)
    ]
    texts = [
        "\n".join(lines[:shift] + passage + lines[shift:])
        for shift, lines in enumerate(unique_lines)
    ]
    actual = collect_texts_by_id(
        remove_repeated_chunks(documents(spark, texts), chunking)
    )
    assert (
        actual == brute_force_dedup(dict(enumerate(texts)), chunking)
        and actual[0] == texts[0]
    )
    for doc_id in range(1, len(texts)):
        assert actual[doc_id].count("shared") < 20 and set(unique_lines[doc_id]) <= set(
            actual[doc_id].split("\n")
        )


def test_deduplicates_single_line_paragraphs_only_above_fifty_words(spark):
    long = " ".join(generate_words(51, 1))
    short = "  " + " \t".join(generate_words(50, 2)) + " "
    texts = [
        f"a\n{long}\nb\n{short}",
        f"{short}\nc\n{long}\nd",
        long,
        short,
        f"{long}.",
    ]
    actual = collect_texts_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert actual == {0: texts[0], 1: f"{short}\nc\nd", 2: "", 3: short, 4: texts[4]}
    chunks_only_df = remove_repeated_chunks(
        documents(spark, texts), ChunkingConfig(paragraph_words=None)
    )
    assert collect_texts_by_id(chunks_only_df) == dict(enumerate(texts))


def test_removed_spans_are_disjoint_and_distinct_lines_are_preserved(spark, many_tasks):
    rng = random.Random(0)
    line_pool = [
        " ".join(generate_words(word_count, word_count))
        for word_count in (0, 2, 5, 20, 50, 51, 60, 90)
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 30))) for _ in range(60)]
    texts += ["\n".join(line_pool)] * 2
    actual = index_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == brute_force_dedup(
        dict(enumerate(texts))
    )
    for doc_id, row in actual.items():
        removed_line_numbers = [
            span["first_line"] + offset
            for span in row["removed"]
            for offset in range(span["line_count"])
        ]
        retained_lines = [
            line
            for i, line in enumerate(texts[doc_id].split("\n"), 1)
            if i not in removed_line_numbers
        ]
        assert removed_line_numbers == sorted(set(removed_line_numbers)) and row[
            "text"
        ] == "\n".join(retained_lines)
    assert {line for row in actual.values() for line in row["text"].split("\n")} == set(
        line_pool
    )
    assert actual[len(texts) - 1]["text"] == ""


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_CHUNK_HASH", "length(body)")
    deduped_df = remove_repeated_chunks(
        documents(spark, ["a\nb", "c\nd", "c\nd", "A\nb"])
    )
    assert collect_texts_by_id(deduped_df) == {0: "a\nb", 1: "c\nd", 2: "", 3: "A\nb"}


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = "\n".join(f"line {i % 70_000}" for i in range(100_000))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, "same\n" * 1000]
    input_df = with_conflicting_columns(documents(spark, texts))
    actual = index_by_id(remove_repeated_chunks(input_df))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == brute_force_dedup(
        dict(enumerate(texts))
    )
    assert (
        set(actual[0]) == set(input_df.columns)
        and actual[0]["spans"] == "mine"
        and actual[0]["removed"] == []
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (2, "a\nb"), (None, "c\nd"), (0, "c\nd")]
    actual = (
        remove_repeated_chunks(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text) for row in actual] == [
        (None, "c\nd"),
        (0, ""),
        (1, "a\nb"),
        (1, "a\nb"),
        (2, ""),
    ]
    assert actual[-1].removed == [(1, 2)]
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
