"""Multiple-instance classifier with gated attention pooling (Ilse, Tomczak and Welling, ICML 2018).

Bags are passed as a single instance matrix plus the number of consecutive rows in each bag. Bags must be non-empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.training import sigmoid
from tillhouse.llm.words import positions_in_runs

_HIDDEN, _ATTENTION = 32, 16
_BATCH_BAGS = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.001

# Added to each feature's standard deviation so that scaling does not amplify noise in near-constant features.
_MIN_STD = 0.05


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the last two are per bag."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention model: feature scaling parameters plus encoder, attention and output weights."""

    center: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Encode the instances, apply attention pooling within each bag, and classify the pooled vectors."""
        w = self.weights
        offsets = np.cumsum(bag_sizes) - bag_sizes
        hidden = np.tanh(
            (instances - self.center) / self.spread @ w["encoder"] + w["encoder_bias"]
        )
        content = np.tanh(hidden @ w["content"])
        gate = sigmoid(hidden @ w["gate"])
        logits = (content * gate) @ w["attention"]
        attention = np.exp(
            logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes)
        )
        attention /= np.add.reduceat(attention, offsets).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, offsets)
        return Activations(
            hidden,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ w["output"] + w["output_bias"]),
        )

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean bag-level cross-entropy loss, keyed by weight name."""
        w = self.weights
        acts = self.forward(instances, bag_sizes)
        d_output = (acts.probability - labels) / len(labels)
        d_pooled = np.outer(d_output, w["output"]).repeat(bag_sizes, axis=0)
        d_logits = acts.attention * (
            (acts.hidden - acts.pooled.repeat(bag_sizes, axis=0)) * d_pooled
        ).sum(axis=1)
        d_gated = np.outer(d_logits, w["attention"])
        d_content = d_gated * acts.gate * (1 - acts.content**2)
        d_gate = d_gated * acts.content * acts.gate * (1 - acts.gate)
        d_hidden = (
            acts.attention[:, None] * d_pooled
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        d_encoded = d_hidden * (1 - acts.hidden**2)
        return {
            "encoder": ((instances - self.center) / self.spread).T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": acts.hidden.T @ d_content,
            "gate": acts.hidden.T @ d_gate,
            "attention": (acts.content * acts.gate).T @ d_logits,
            "output": acts.pooled.T @ d_output,
            "output_bias": d_output.sum(keepdims=True),
        }


def train_attention(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> GatedAttention:
    """Train a model on bag labels with Adam. With no training bags, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = instances.shape[1]
    weight_shapes = {
        "encoder": (n_features, _HIDDEN),
        "content": (_HIDDEN, _ATTENTION),
        "gate": (_HIDDEN, _ATTENTION),
        "attention": (_ATTENTION,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape)
        for name, shape in weight_shapes.items()
    }
    weights |= {
        "encoder_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    if not len(bag_sizes):
        return GatedAttention(np.zeros(n_features), np.ones(n_features), weights)

    model = GatedAttention(
        instances.mean(axis=0), instances.std(axis=0) + _MIN_STD, weights
    )
    offsets = np.cumsum(bag_sizes) - bag_sizes
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        bag_ids = rng.integers(len(bag_sizes), size=_BATCH_BAGS)
        row_ids = offsets[bag_ids].repeat(bag_sizes[bag_ids]) + positions_in_runs(
            bag_sizes[bag_ids]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(
            instances[row_ids], bag_sizes[bag_ids], labels[bag_ids]
        ).items():
            gradient += _WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return model
