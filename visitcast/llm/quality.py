"""A document quality classifier that uses attention over all passages to learn which ones determine the label."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitcast.llm.arrays import Ragged, lengths_to_offsets
from visitcast.llm.attention import AttentionNetwork, train_network
from visitcast.llm.passages import FEATURE_COUNT, extract_passage_features
from visitcast.llm.texts import map_slices, iter_slices, sanitize_text
from visitcast.operators.batches import tree_aggregate_batches

# Passage features keyed by (text hash, label). Values are in [0, 1], so float16 is precise enough for training.
_Sample = dict[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    network: AttentionNetwork
    passage_words: int


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_documents: int = 8000,
    max_passages: int = 80_000,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents (doc_id, text) labelled 0 or 1 in `labels` (doc_id, quality), skipping null ids or labels.

    The network is fitted on a random sample of at most `max_documents` whole documents, truncated once it reaches
    `max_passages`. Examples are deduplicated on (text, label). The result is independent of row order and partitioning.
    With no labelled documents, the model always predicts 0.5.
    """
    targets = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    targets = (
        targets.distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "label")
        .limit(max_documents)
    )
    examples = documents.select("doc_id", "text").join(F.broadcast(targets), "doc_id")
    examples = examples.select(
        sanitize_text().alias("text"),
        F.xxhash64("text", F.lit(seed)).alias("draw"),
        "label",
    )

    def sample_batch(batch: pa.RecordBatch) -> Iterator[_Sample]:
        keys = zip(batch["draw"].to_pylist(), batch["label"].to_pylist(), strict=True)
        bags = (
            bag
            for texts in iter_slices(batch["text"])
            for bag in extract_passage_features(texts, passage_words).lists()
        )
        yield _truncate_sample(
            {key: bag.astype(np.float16) for key, bag in zip(keys, bags, strict=True)},
            max_passages,
        )

    sample = (
        tree_aggregate_batches(
            examples,
            sample_batch,
            lambda left, right: _truncate_sample(left | right, max_passages),
        )
        or {}
    )
    features = np.concatenate(
        [np.zeros((0, FEATURE_COUNT), np.float16), *sample.values()]
    )
    bags = Ragged(features, lengths_to_offsets([len(bag) for bag in sample.values()]))
    return QualityModel(
        train_network(bags, np.array([label for _, label in sample]), steps, seed),
        passage_words,
    )


def _truncate_sample(sample: _Sample, max_passages: int) -> _Sample:
    keys = sorted(sample)
    bag_offsets = lengths_to_offsets([len(sample[key]) for key in keys])
    return {
        key: sample[key] for key in keys[: np.searchsorted(bag_offsets, max_passages)]
    }


def predict_quality(model: QualityModel, column: str = "text") -> Column:
    """Return a (score, attention) struct for the full text in `column`. No other columns are read.

    `score` is the probability of label 1. `attention` has one weight per passage; they sum to 1 and show each passage's
    contribution. Null or empty text is treated as one empty passage. Rows are scored independently, without a shuffle.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts, model.passage_words)
        outputs = model.network.forward(bags)
        attention = Ragged(outputs.attention, bags.offsets).to_lists()
        return pa.StructArray.from_arrays(
            [outputs.scores, attention], ["score", "attention"]
        )

    return map_slices(
        score_batch, sanitize_text(column), "score double, attention array<double>"
    )
