"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels exist only at the bag level. The network encodes each instance in a bag, learns its attention weight, and
classifies the weighted mean of the encodings.
"""

from typing import NamedTuple

import numpy as np

from visitcast.llm.arrays import Ragged

_ENCODING_WIDTH = 32
_ATTENTION_WIDTH = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` have one row per bag; the others have one row per instance."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Network weights. Gradients use the same structure."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, rng: np.random.Generator
    ) -> "AttentionNetwork":
        """Initialise a network that has uniform attention and scores every bag 0.5."""
        encoder = rng.normal(0, num_features**-0.5, (num_features, _ENCODING_WIDTH))
        content, gate = rng.normal(
            0, _ENCODING_WIDTH**-0.5, (2, _ENCODING_WIDTH, _ATTENTION_WIDTH)
        )
        encoder_bias, classifier = np.zeros((2, _ENCODING_WIDTH))
        return cls(
            encoder,
            encoder_bias,
            content,
            gate,
            np.zeros(_ATTENTION_WIDTH),
            classifier,
            np.zeros(1),
        )

    def forward(self, bags: Ragged) -> Activations:
        """Run the forward pass. Every bag must contain at least one instance."""
        starts = bags.offsets[:-1]
        bag_indices = bags.owners()
        encodings = np.tanh(bags.values @ self.encoder + self.encoder_bias)
        contents = np.tanh(encodings @ self.content)
        gates = _sigmoid(encodings @ self.gate)
        attn_logits = (contents * gates) @ self.relevance
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ self.classifier + self.classifier_bias)
        return Activations(encodings, contents, gates, attention, pooled, scores)

    def gradient(self, bags: Ragged, labels: np.ndarray) -> "AttentionNetwork":
        """Compute the gradient of the mean log loss over the bags."""
        encodings, contents, gates, attention, pooled, scores = self.forward(bags)
        bag_indices = bags.owners()
        d_logit = (scores - labels) / len(labels)
        d_instance_logit = d_logit[bag_indices] * attention
        d_attn_logit = d_instance_logit * (
            (encodings - pooled[bag_indices]) @ self.classifier
        )
        d_gated = np.outer(d_attn_logit, self.relevance)
        d_content = d_gated * gates * (1 - contents**2)
        d_gate = d_gated * contents * gates * (1 - gates)
        d_encoding = (
            np.outer(d_instance_logit, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoding * (1 - encodings**2)
        return AttentionNetwork(
            encoder=bags.values.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encodings.T @ d_content,
            gate=encodings.T @ d_gate,
            relevance=(contents * gates).T @ d_attn_logit,
            classifier=pooled.T @ d_logit,
            classifier_bias=d_logit.sum(keepdims=True),
        )


def train_network(
    bags: Ragged, labels: np.ndarray, num_steps: int, seed: int
) -> AttentionNetwork:
    """Train with Adam on random minibatches and linear learning rate decay. Empty input gives an untrained network."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(bags.values.shape[1], rng)
    if not bags.size:
        return network
    feature_means = bags.values.mean(axis=0, dtype=float)
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(bags.size, size=_BATCH_SIZE)
        instances, offsets = bags.take(batch_indices)
        grads = network.gradient(
            Ragged(instances - feature_means, offsets), labels[batch_indices]
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments, strict=True
        ):
            grad += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_means @ network.encoder
    )
