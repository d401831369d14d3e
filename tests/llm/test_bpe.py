"""Tests for BPE encoding and decoding, using the tokenizers package as the reference."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    make_documents_df,
    read_records,
    with_conflicting_columns,
)
from visitcast.llm.arrays import Ragged
from visitcast.llm.bpe import (
    ID_TYPE,
    CachingEncoder,
    Vocabulary,
    decode_ids,
    encode_texts,
)
from visitcast.llm.corpus import VOCABULARY_FILE
from visitcast.llm.merges import MAX_SHORT_WORD_LENGTH
from visitcast.llm.queries import compute_token_digests
from visitcast.sources.tables import create_local_df

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r  　\x85\x1f'.,1aeAéΣİ́",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json"])
def both(request) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary.load(request.param), load_reference_tokenizer(request.param)


def assert_matches_reference(
    tokenizer_pair: tuple[Vocabulary, Tokenizer],
    texts: list[str],
    encoder: CachingEncoder | None = None,
) -> None:
    vocabulary, tokenizer = tokenizer_pair
    ids = Ragged.from_binary(
        (encoder or CachingEncoder(vocabulary))(pa.array(texts)), ID_TYPE
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [values.tolist() for values in ids.lists()] == expected
    assert vocabulary.decode(ids).to_pylist() == [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(both, texts):
    assert_matches_reference(both, texts)


def test_matches_reference_below_and_above_short_word_limit(both):
    rng = random.Random(0)
    lengths = [*range(1, MAX_SHORT_WORD_LENGTH + 4), 500, 20_000]
    assert_matches_reference(
        both,
        [
            "".join(rng.choices(letters, k=size))
            for size in lengths
            for letters in ("a", "thein", "=-")
        ],
    )


def test_full_cache_does_not_affect_encoding(both):
    encoder = CachingEncoder(both[0], cache_bytes=100_000)
    for seed in range(6):
        assert_matches_reference(
            both, [" ".join(generate_words(500, seed % 4))], encoder
        )


def test_decode_matches_reference_for_unknown_ids_and_invalid_utf8(both):
    vocabulary, tokenizer = both
    ids = np.r_[np.random.default_rng(1).integers(0, 400, 2000), 99_999, 7].astype(
        ID_TYPE
    )
    expected = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    assert vocabulary.decode(Ragged(ids, np.array([0, len(ids)]))).to_pylist() == [
        expected
    ]


def test_rejects_unsupported_vocabulary():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(config)


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    tokenizer = load_reference_tokenizer(VOCABULARY_FILE)
    results_by_id = index_by_id(compute_token_digests(spark, sample_dir))
    for row in read_records(sample_dir, "documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert results_by_id.pop(row["doc_id"]) == {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(np.array(ids, ID_TYPE)).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
    assert not results_by_id


def test_edge_case_rows_round_trip(spark):
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(200_000, 2))]),
        (None, "no id"),
        (5, "two words"),
    ]
    decoded_df = decode_ids(
        encode_texts(
            with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
        ),
        vocabulary,
    )
    assert decoded_df.where(
        "decoded = coalesce(text, '') AND score = 'mine'"
    ).count() == len(rows)
    assert (
        decode_ids(create_local_df(spark, [[None]], "ids binary"), vocabulary)
        .first()
        .decoded
        == ""
    )
    assert encode_texts(documents(spark, []), vocabulary).collect() == []
