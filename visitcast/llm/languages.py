"""Language identification with bit-sliced Bloom filters over letter n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and store one bit per
language in each slot, so a few lookups and an AND give the bitmask of all languages that contain an n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitcast.llm.arrays import Ragged, lengths_to_offsets, mix64
from visitcast.llm.texts import map_slices, iter_slices, sanitize_text
from visitcast.operators.batches import tree_aggregate_batches
from visitcast.sources.tables import collect_at_most, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class FilterConfig:
    """N-gram selection and sizing parameters for the Bloom filters.

    An n-gram is added to a language's filter if its relative frequency is at least `min_share`, unless it is over
    `max_contrast` times as frequent in another language. This excludes noise from foreign quotations and boilerplate.
    """

    longest_ngram: int = 4
    slot_bits: int = 20
    probes: int = 2
    min_share: float = 1e-6
    max_contrast: float = 8.0

    def __post_init__(self) -> None:
        if self.longest_ngram < 2 or not 0 < self.slot_bits * self.probes <= 64:
            raise ValueError(
                "n-grams need two symbols or more, and all probes must fit in one 64-bit hash"
            )

    def slots(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the slot index of each n-gram, as one array per probe."""
        slot_mask = (1 << self.slot_bits) - 1
        return [
            (ngrams >> probe * self.slot_bits) & slot_mask
            for probe in range(self.probes)
        ]


def hash_letter_ngrams(texts: pa.Array, max_n: int) -> Iterator[Ragged]:
    """Yield the n-gram hashes of each text's lowercased words for n = 2..`max_n`. Word boundaries count as symbols."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype="<u4").view("<U1")
    )[code_points]
    code_points = (code_points * is_letter).astype(np.uint64)
    offsets = lengths_to_offsets([len(text) for text in padded])

    hashes = mix64(code_points + 1)
    in_word = is_letter[:-1] | is_letter[1:]
    for n in range(2, max_n + 1):
        hashes = mix64(hashes[:-1] + code_points[n - 1 :])
        yield Ragged(hashes.view(np.int64), offsets).where(in_word)
        in_word = in_word[:-1] & is_letter[n - 1 : -1]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit b of `planes[p, slot]` belongs to language 8 * p + b, in alphabetical order."""

    languages: tuple[str, ...]
    planes: np.ndarray
    design: FilterConfig

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        set_bits = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.planes]
        )
        return (
            set_bits[: len(self.languages)] / self.planes.shape[1]
        ) ** self.design.probes

    def popcounts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's number of filter hits per language and its total n-gram count."""
        hit_counts = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        for ngrams in hash_letter_ngrams(texts, self.design.longest_ngram):
            slots, row_offsets = self.design.slots(ngrams.values), ngrams.owners() * 256
            totals += ngrams.lengths()
            for plane_idx, plane in enumerate(self.planes):
                masks = reduce(
                    np.bitwise_and, (plane[probe_slots] for probe_slots in slots)
                )
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=256 * len(texts)
                )
                hit_counts[:, plane_idx] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
        return hit_counts.reshape(len(texts), -1)[:, : len(self.languages)], totals


def fit_language_filters(
    documents: DataFrame,
    config: FilterConfig = FilterConfig(),
    documents_per_language: int = 5000,
) -> LanguageFilters:
    """Fit the filters on (text, lang) rows, ignoring rows whose language is null or `und`.

    A language with more than `documents_per_language` rows is downsampled to roughly that many by text hash, and
    duplicate texts count once. Only the built filters leave the executors: by default, one megabyte per eight
    languages.
    """
    spark = documents.sparkSession
    labelled = documents.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    ).where(f"lang != '{UNDETERMINED}'")
    doc_counts = sorted(
        collect_at_most(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    rates = [
        (lang, i, documents_per_language / doc_count)
        for i, (lang, doc_count) in enumerate(doc_counts)
    ]
    sampled = labelled.join(
        F.broadcast(
            create_local_df(spark, rates, "lang string, language long, rate double")
        ),
        "lang",
    )
    sampled = sampled.where(f"pmod(xxhash64(text), {1 << 52}) < rate * {1 << 52}")

    ngram_counts = _count_ngrams(
        sampled.select("language", "text").distinct(), config.longest_ngram
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("uses").alias("total"))
    selected = (
        ngram_counts.join(F.broadcast(totals), "language")
        .selectExpr("language", "ngram", "uses / total AS share")
        .where(F.col("share") >= config.min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("ngram")))
        .where(F.col("share") * config.max_contrast >= F.col("highest"))
    )
    shape = (max(len(doc_counts) + 7, 8) // 8, 1 << config.slot_bits)

    def build_planes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        planes = np.zeros(shape, np.uint8)
        languages = batch["language"].to_numpy()
        for slots in config.slots(batch["ngram"].to_numpy()):
            np.bitwise_or.at(
                planes, (languages // 8, slots), (1 << languages % 8).astype(np.uint8)
            )
        yield planes

    planes = tree_aggregate_batches(
        selected.select("language", "ngram").repartition(4),
        build_planes,
        np.bitwise_or,
        partitions=4,
    )
    languages = tuple(lang for lang, _ in doc_counts) or (UNDETERMINED,)
    return LanguageFilters(
        languages, np.zeros(shape, np.uint8) if planes is None else planes, config
    )


def _count_ngrams(documents: DataFrame, max_n: int) -> DataFrame:
    """Return n-gram counts as (language, ngram, uses). Each batch is pre-aggregated before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                for texts in iter_slices(batch["text"].filter(languages == language)):
                    for ngrams in hash_letter_ngrams(texts, max_n):
                        hashes, counts = np.unique(ngrams.values, return_counts=True)
                        yield pa.record_batch(
                            {
                                "language": np.full(len(hashes), language),
                                "ngram": hashes,
                                "uses": counts,
                            }
                        )

    partial_counts = documents.mapInArrow(
        count_partition, "language long, ngram long, uses long"
    )
    return partial_counts.groupBy("language", "ngram").agg(F.sum("uses").alias("uses"))


def detect_language(filters: LanguageFilters, column: str = "text") -> Column:
    """Return the detected language as a (name, score) struct, based only on the full text in `column`.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for false positives.
    The highest score wins, with ties broken alphabetically. Null texts and texts without letters get `und` and 0, as
    do all texts if no language was fitted. Rows are scored independently, without a shuffle.
    """
    fp_rates = filters.false_positive_rates()
    names = pa.array([*filters.languages, UNDETERMINED])

    def detect_batch(texts: pa.Array) -> pa.Array:
        hit_counts, totals = filters.popcounts(texts)
        hit_rates = hit_counts / np.maximum(totals, 1)[:, None]
        scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-12), 0, 1)
        predictions = np.where(
            totals > 0, scores.argmax(axis=1), len(filters.languages)
        )
        return pa.StructArray.from_arrays(
            [names.take(predictions), scores.max(axis=1)], ["name", "score"]
        )

    return map_slices(detect_batch, sanitize_text(column), "name string, score double")
