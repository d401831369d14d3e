"""Encode and decode text with a byte-level BPE vocabulary in the `tokenizer.json` format.

Token ids are stored as one binary value per document, packed as little-endian unsigned 32-bit integers. Trainers
memory-map this layout, and Spark can transfer it without serialising each id.
"""

import json
import os
import re
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.llm.arrays import Ragged, lengths_to_offsets
from visitcast.llm.merges import MergeRules
from visitcast.llm.texts import map_slices, sanitize_text
from visitcast.llm.word_rules import PreTokenizer, byte_alphabet

ID_TYPE = "<u4"
ID_BYTES = 4

_CACHE_BYTES = 1 << 26
_BYTES_PER_CACHE_ENTRY = 128
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """A byte-level BPE vocabulary, loaded on the driver and serialised with the tasks."""

    def __init__(self, description: dict) -> None:
        _require_supported(description)
        self.rules = PreTokenizer(description)
        model = description["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeRules(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        self._inner_ids = np.array([vocab[symbol] for symbol in byte_alphabet()])
        self._final_ids = np.array(
            [vocab[symbol + suffix] for symbol in byte_alphabet()]
        )

        self._added = {
            token["content"]: token["id"]
            for token in description.get("added_tokens") or []
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._restores_bytes = description.get("decoder") is not None
        to_bytes = self.rules.as_bytes if self._restores_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocab.items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load `filename` from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                    encoding="utf-8"
                )
            )
        )

    def encode(self, texts: list[str]) -> Ragged:
        """Encode each text as token ids, without inserting special tokens, truncating or padding."""
        if not self._added_pattern.search(" ".join(texts)):
            return self._encode_ordinary(texts)
        # The split alternates between ordinary text and added tokens. Each added token encodes to a single id.
        segments_by_text = [self._added_pattern.split(text) for text in texts]
        segments = list(chain.from_iterable(segments_by_text))
        ordinary = sorted(set(segments) - set(self._added))
        added_ids = Ragged(
            np.array([*self._added.values()], ID_TYPE), np.arange(len(self._added) + 1)
        )
        segment_index = {
            segment: index for index, segment in enumerate([*ordinary, *self._added])
        }
        ids = (
            self._encode_ordinary(ordinary)
            .extended(added_ids)
            .take(np.array([segment_index[s] for s in segments]))
        )
        return ids.merged(lengths_to_offsets(list(map(len, segments_by_text))))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of ids to text. If no decoder is configured, tokens are joined with spaces."""
        tokens = self._spellings.take(np.minimum(ids.values, len(self._spellings) - 1))
        if tokens.null_count:
            ids = ids.where(tokens.is_valid().to_numpy(False))
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(ids.offsets.astype(np.int32), tokens)
        joined = pc.binary_join(token_lists, b"" if self._restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_ordinary(self, texts: list[str]) -> Ragged:
        words_by_text = pa.array(
            map(self.rules.words, texts), pa.list_(pa.string()), size=len(texts)
        )
        byte_values, offsets = Ragged.from_binary(words_by_text.values)
        byte_ids = self._inner_ids[byte_values]
        word_ends = offsets[1:] - 1
        byte_ids[word_ends] = self._final_ids[byte_values[word_ends]]
        ids = self._merges.apply(Ragged(byte_ids, offsets)).merged(
            words_by_text.offsets.to_numpy()
        )
        return Ragged(ids.values.astype(ID_TYPE), ids.offsets)


def _require_supported(description: dict) -> None:
    model = description["model"]
    added_tokens = description.get("added_tokens") or []
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token.get(option) for token in added_tokens)
    ]
    if model.get("type", "BPE") != "BPE" or '"ByteLevel"' not in json.dumps(
        description.get("pre_tokenizer")
    ):
        unsupported.append("a model that is not byte-level BPE")
    if (description.get("decoder") or {}).get("type", "ByteLevel") != "ByteLevel":
        unsupported.append("a decoder that is not byte-level")
    if any(re.search(r"\s", token["content"]) for token in added_tokens):
        unsupported.append("white space in an added token")
    if unsupported:
        raise ValueError(
            f"the vocabulary uses what is not supported: {', '.join(unsupported)}"
        )


class CachingEncoder:
    """Encodes whole texts, caching the token ids of previously seen chunks within a fixed memory budget."""

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = _CACHE_BYTES) -> None:
        self._vocabulary = vocabulary
        self._cache_bytes = cache_bytes
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._used_bytes > self._cache_bytes:
            self._forget()
        chunks = self._vocabulary.rules.stretches(Ragged.from_binary(texts))
        unique_chunks = chunks.vocabulary.view(pa.string()).to_numpy(False)
        cache_indices = np.fromiter(
            map(self._entries.get, unique_chunks, repeat(-1)),
            np.int64,
            len(unique_chunks),
        )
        cache_indices[cache_indices < 0] = self._remember(
            unique_chunks[cache_indices < 0].tolist()
        )
        return (
            self._ids.take(cache_indices[chunks.codes.values])
            .merged(chunks.codes.offsets)
            .to_binary()
        )

    def _remember(self, chunks: list[str]) -> range:
        cache_indices = range(self._ids.size, self._ids.size + len(chunks))
        ids = self._vocabulary.encode(chunks)
        self._entries.update(zip(chunks, cache_indices, strict=True))
        self._ids = self._ids.extended(ids)
        self._used_bytes += (
            _BYTES_PER_CACHE_ENTRY * len(chunks)
            + sum(map(len, chunks))
            + ids.values.nbytes
        )
        return cache_indices

    def _forget(self) -> None:
        self._entries: dict[str, int] = {}
        self._ids, self._used_bytes = (
            Ragged(np.zeros(0, ID_TYPE), lengths_to_offsets([])),
            0,
        )


def encode_texts(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `ids` column with the token ids of each row's full `text`.

    Null or empty text produces no ids. A special token that appears literally in the text is encoded as its id.
    BPE merges apply to whole words, with no length limit. Rows are encoded independently, without a shuffle.
    """
    return documents_df.withColumn(
        "ids", map_slices(CachingEncoder(vocabulary), sanitize_text(), "binary")
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from each row's `ids`.

    Null ids decode to an empty string. Out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(Ragged.from_binary(ids, ID_TYPE))

    return encoded_df.withColumn(
        "decoded", map_slices(decode_batch, F.coalesce("ids", F.lit(b"")), "string")
    )
