"""Tests for packing token ids into sequences."""

import zlib
from collections import defaultdict

import numpy as np

from tests.llm.samples import read_records
from tests.llm.test_bpe import load_reference_tokenizer
from visitcast.llm.bpe import ID_TYPE
from visitcast.llm.corpus import VOCABULARY_FILE
from visitcast.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from visitcast.llm.queries import pack_training_sequences
from visitcast.sources.tables import create_local_df


def pack_lengths(
    lengths: list[int], config: PackingConfig
) -> list[tuple[list[int], bool]]:
    pieces = (
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        ([piece.length for piece in window.pieces], window.is_leftover)
        for window in pack_best_fit(pieces, config)
    ]


def check_contiguous_lengths(
    pieces: list, key_col: str, offset_col: str
) -> dict[int, int]:
    """Assert that each key's pieces are contiguous from offset 0, and return the total length per key."""
    total_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col] == total_lengths[piece[key_col]] and piece["length"] > 0
        )
        total_lengths[piece[key_col]] += piece["length"]
    return total_lengths


def make_encoded_df(spark, rows):
    encoded_rows = [
        (doc_id, None if ids is None else np.array(ids, ID_TYPE).tobytes())
        for doc_id, ids in rows
    ]
    return create_local_df(spark, encoded_rows, "doc_id long, ids binary")


def test_assigns_pieces_by_best_fit_and_closes_fullest_window():
    config = PackingConfig(end_id=0, capacity=10, open_windows=2, max_padding=10)
    assert pack_lengths([6, 7, 2, 5, 4], config) == [
        ([7, 2], False),
        ([6, 4], False),
        ([5], True),
    ]


def test_splits_piece_to_fill_window_exceeding_max_padding():
    config = PackingConfig(end_id=0, capacity=10, open_windows=2, max_padding=1)
    assert pack_lengths([6, 7, 6], config) == [([7, 3], False), ([6, 3], True)]


def test_packs_sample_corpus_losslessly_within_padding_limit(spark, sample_dir):
    tokenizer = load_reference_tokenizer(VOCABULARY_FILE)
    pieces = pack_training_sequences(spark, sample_dir).collect()
    ids_by_doc = {
        row["doc_id"]: np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            ID_TYPE,
        )
        for row in read_records(sample_dir, "documents")
    }
    assert check_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    sequence_lengths = sorted(
        check_contiguous_lengths(pieces, "sequence_id", "offset").values()
    )
    assert sequence_lengths[1] >= 2048 - 16 and sequence_lengths[-1] <= 2048


def test_merges_partial_windows_across_partitions(spark):
    config = PackingConfig(end_id=1, capacity=100, open_windows=4, max_padding=3)
    lengths = (
        [50] * 200
        + np.random.default_rng(0).integers(0, 260, 400).tolist()
        + [99, 199, 300_000]
    )
    encoded_df = make_encoded_df(
        spark, [(doc_id, range(length)) for doc_id, length in enumerate(lengths)]
    ).repartition(40)
    pieces = pack_documents(encoded_df, config).collect()
    assert check_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: length + 1 for doc_id, length in enumerate(lengths)
    }
    sequence_lengths = sorted(
        check_contiguous_lengths(pieces, "sequence_id", "offset").values()
    )
    assert sequence_lengths[2] >= 97 and sequence_lengths[-1] <= 100


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    config = PackingConfig(end_id=1, capacity=8)
    for num_tokens, expected_last in (
        (10, [18, 19, 1, 7, 7, 7, 7, 7]),
        (11, [18, 19, 20, 1]),
    ):
        sequences_df = assemble_sequences(
            pack_documents(
                make_encoded_df(spark, [(0, range(10, 10 + num_tokens))]), config
            ),
            config,
            7,
        )
        actual = sorted(
            np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences_df.collect()
        )
        assert actual == [[*range(10, 18)], expected_last]


def test_packs_null_empty_and_duplicate_rows(spark):
    encoded_df = make_encoded_df(
        spark, [(1, None), (2, []), (3, [5]), (3, [5]), (None, [6, 7])]
    )
    conflicting_df = encoded_df.selectExpr("*", "-1 AS offset", "-1 AS sequence_id")
    pieces = (
        pack_documents(conflicting_df, PackingConfig(end_id=1))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (piece.doc_id, np.frombuffer(piece.ids, ID_TYPE).tolist()) for piece in pieces
    ]
    assert actual == [(None, [6, 7, 1]), (1, [1]), (2, [1]), (3, [5, 1]), (3, [5, 1])]
    assert list(check_contiguous_lengths(pieces, "sequence_id", "offset").values()) == [
        9
    ]
    assert (
        pack_documents(make_encoded_df(spark, []), PackingConfig(end_id=1)).collect()
        == []
    )
