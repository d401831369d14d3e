"""Tests for patience alignment and license scanning."""

import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    make_documents_df,
    read_records,
)
from visitcast.llm.license_templates import TEMPLATES
from visitcast.llm.licenses import LicenseScanner, scan_licenses
from visitcast.llm.patience import align, longest_increasing
from visitcast.llm.queries import detect_document_licenses

NOTICES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "All-Rights-Reserved",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
}
SCANNER = LicenseScanner(TEMPLATES, 0.8)
MIT = TEMPLATES[0].wording


def scan_text(text: str) -> list[dict]:
    return SCANNER(pa.array([text]))[0].as_py()


@settings(deadline=None, database=None, derandomize=True)
@given(st.permutations(range(8)))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    pairs = list(enumerate(values))
    subsequences = (seq for size in range(9) for seq in combinations(pairs, size))
    increasing = [
        seq for seq in subsequences if all(a[1] < b[1] for a, b in pairwise(seq))
    ]
    result = tuple(longest_increasing(pairs))
    assert result in increasing and len(result) == max(map(len, increasing))


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert len(align(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    text = "x the y cat z the w dog".split()
    template = "the cat the dog".split()
    assert align(text, template) == [(1, 0), (3, 1), (5, 2), (7, 3)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_matches_only_its_own_license(template):
    license_text = re.sub("[{}]", "", template.wording)
    matches = scan_text(f"Ünrelated “words” © here. {license_text} And more.")
    assert [(match["license"], match["coverage"]) for match in matches] == [
        (template.license, 1.0)
    ]


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint main;", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1"]),
        (
            '<a href="https://creativecommons.org/licenses/by-nc-sa/2.5/">terms</a>',
            ["CC-BY-NC-SA-2.5"],
        ),
        (
            "Under the Creative Commons Attribution-ShareAlike 3.0 Unported License.",
            ["CC-BY-SA-3.0"],
        ),
        ("Creative Commons Attribution 4.0 International", ["CC-BY-4.0"]),
        ("An SPDX identifier names a license. Version 2.0 was written at MIT.", []),
    ],
)
def test_detects_spdx_tags_urls_and_older_versions(text, licenses):
    assert [match["license"] for match in scan_text(text)] == licenses


def test_detects_all_exact_and_edited_licenses_in_long_text():
    edited = "\n# ".join(
        word for i, word in enumerate(MIT.upper().split()) if i % 12 != 2
    )
    filler = "é the software " + " ".join(generate_words(100_000, 0))
    text = f"{filler} {edited} {filler} {MIT} {MIT} the end"
    matches = scan_text(text)
    assert [match["license"] for match in matches] == ["MIT"] * 3
    assert [match["coverage"] for match in matches] == [
        1.0,
        1.0,
        pytest.approx(11 / 12, abs=0.02),
    ]
    assert [text[match["start"] : match["end"]] for match in matches] == [
        MIT.strip()[:-1]
    ] * 2 + [edited[:-1]]


@pytest.mark.parametrize(
    "text",
    [
        " ".join(reversed(MIT.split())),
        MIT[: len(MIT) // 2],
        "Released under the Example License.",
        "Licensed under the Apache License, Version 1.1",
        "all rights are not reserved",
    ],
)
def test_license_keywords_alone_do_not_match(text):
    assert scan_text(text) == []


def test_detects_only_expected_licenses_in_sample_corpus(spark, sample_dir):
    results_by_id = index_by_id(detect_document_licenses(spark, sample_dir))
    for row in read_records(sample_dir, "documents"):
        expected = sorted(
            name for notice, name in NOTICES.items() if notice in (row["text"] or "")
        )
        assert results_by_id[row["doc_id"]]["all_licenses"] == expected
        assert results_by_id[row["doc_id"]]["license"] in (expected or [None])


def test_edge_case_texts_have_no_license_matches(spark):
    input_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "All rights reserved")] * 2]
    )
    results = (
        scan_licenses(input_df.selectExpr("*", "'mine' AS licenses"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in results] == [
        [("All-Rights-Reserved", 1.0, 0, 19)]
    ] * 2 + [[]] * len(EDGE_CASE_TEXTS)
    assert scan_licenses(documents(spark, [])).collect() == []
