"""Tests for language identification. The small test tables use synthetic languages."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    read_records,
    with_conflicting_columns,
)
from visitcast.llm.languages import (
    FilterConfig,
    fit_language_filters,
    detect_language,
    hash_letter_ngrams,
)
from visitcast.llm.queries import detect_document_languages
from visitcast.sources.tables import create_local_df

LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(language_id: int, num_words: int, seed: int) -> str:
    rng = random.Random(language_id)
    syllables = [
        "".join(rng.choices(string.ascii_lowercase + "äéñжд日本", k=2))
        for _ in range(10)
    ]
    return " ".join(generate_words(num_words, seed, " ".join(syllables)))


def detect_languages(spark, filters, texts) -> list[tuple[str, float]]:
    input_df = with_conflicting_columns(documents(spark, texts))
    return [
        tuple(row[0]) for row in input_df.select(detect_language(filters)).collect()
    ]


def test_ngrams_do_not_cross_word_or_text_boundaries():
    bigrams, trigrams, fourgrams = hash_letter_ngrams(
        pa.array(["Ab, c", "", "12", "aB"]), 4
    )
    counts = [ngrams.lengths().tolist() for ngrams in (bigrams, trigrams, fourgrams)]
    assert counts == [[5, 0, 0, 3], [3, 0, 0, 2], [1, 0, 0, 1]]
    assert fourgrams.values[0] == fourgrams.values[1]


def test_detects_language_of_held_out_documents(spark, sample_dir):
    results_by_id = index_by_id(detect_document_languages(spark, sample_dir))
    rows = read_records(sample_dir, "documents")
    assert len(results_by_id) == len(rows) and all(
        0 <= row["score"] <= 1 for row in results_by_id.values()
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results_by_id.items()
    )
    pairs = [(results_by_id[row["doc_id"]], row["lang"]) for row in rows]
    assert (
        np.mean(
            [
                result["lang_pred"] == lang
                for result, lang in pairs
                if result["held_out"]
            ]
        )
        >= 0.98
    )


def test_supports_more_than_eight_languages_and_does_not_truncate_text(spark):
    examples = [
        (generate_language_text(language_id, 300, seed), f"l{language_id:02}")
        for language_id in range(20)
        for seed in range(12)
    ]
    filters = fit_language_filters(
        create_local_df(spark, examples, LABELLED_SCHEMA), documents_per_language=8
    )
    texts = [
        *(generate_language_text(language_id, 8, 99) for language_id in range(20)),
        f"{generate_language_text(1, 20_000, 1)} {generate_language_text(2, 150_000, 2)}",
    ]
    assert [lang for lang, _ in detect_languages(spark, filters, texts)] == [
        *filters.languages,
        "l02",
    ]


def test_scores_are_corrected_for_filter_false_positive_rate(spark):
    examples = [
        (
            " ".join(
                generate_language_text(language_id, 300, 0)
                for language_id in range(2, 14)
            ),
            "rich",
        ),
        (generate_language_text(1, 300, 0), "poor"),
    ]
    filters = fit_language_filters(
        create_local_df(spark, examples, LABELLED_SCHEMA), FilterConfig(slot_bits=12)
    )
    unknown_text = " ".join(
        generate_words(3000, 3, " ".join("αβγδεζηθικλμνξοπρστυφχψω"))
    )
    mixed_text = f"{unknown_text} {generate_language_text(1, 300, 5)}"
    hit_counts, ngram_counts = filters.popcounts(pa.array([unknown_text, mixed_text]))
    assert hit_counts[0] / ngram_counts[0] == pytest.approx(
        filters.false_positive_rates(), abs=0.03
    )
    assert filters.languages[hit_counts[1].argmax()] == "rich"
    assert detect_languages(spark, filters, [mixed_text])[0][0] == "poor"


def test_handles_edge_case_rows_ties_and_texts_without_letters(spark):
    examples = [
        ("two words", "b"),
        ("two words", "a"),
        ("two words", "a"),
        (None, "c"),
        ("x", None),
        ("x", "und"),
    ]
    filters = fit_language_filters(
        with_conflicting_columns(create_local_df(spark, examples, LABELLED_SCHEMA))
    )
    assert filters.languages == ("a", "b", "c")
    for text, (lang, score) in zip(
        EDGE_CASE_TEXTS, detect_languages(spark, filters, EDGE_CASE_TEXTS), strict=True
    ):
        assert (
            (lang == "a" and 0 <= score <= 1)
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )


def test_language_is_undetermined_without_training_data(spark):
    filters = fit_language_filters(create_local_df(spark, [], LABELLED_SCHEMA))
    assert (
        detect_languages(spark, filters, ["some text"]) == [("und", 0)]
        and detect_languages(spark, filters, []) == []
    )
