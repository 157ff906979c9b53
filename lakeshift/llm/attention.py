"""A small multiple-instance learning network that classifies bags and weights their instances.

Instances are encoded and pooled with gated attention, and a logistic unit scores the pooled vector
(Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ENCODED, _ATTENDING = 32, 16
_STEPS = 1500
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (np.tanh(values / 2) + 1) / 2


@dataclass(frozen=True, eq=False)
class GatedAttention:
    weights: dict[str, np.ndarray]

    @classmethod
    def random(cls, num_features: int, rng: np.random.Generator) -> "GatedAttention":
        shapes = {
            "encoder": (num_features, _ENCODED),
            "content": (_ENCODED, _ATTENDING),
            "gate": (_ENCODED, _ATTENDING),
            "attention": (_ATTENDING,),
            "output": (_ENCODED,),
        }
        initial_weights = {
            name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
            for name, shape in shapes.items()
        }
        return cls(
            initial_weights
            | {"encoder_bias": np.zeros(_ENCODED), "output_bias": np.zeros(1)}
        )

    def _forward(self, instances: np.ndarray, sizes: np.ndarray):
        """Return all activations for non-empty bags of ``sizes`` consecutive instances."""
        w = self.weights
        offsets = np.cumsum(sizes) - sizes
        encoded = np.tanh(instances @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        attn_logits = (content * gate) @ w["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, offsets).repeat(sizes)
        )
        attention /= np.add.reduceat(attention, offsets).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return encoded, content, gate, attention, pooled, scores

    def score(self, bag: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the probability of label 1 and the attention weight of each instance."""
        *_, attention, _, scores = self._forward(bag, np.array([len(bag)]))
        return float(scores[0]), attention

    def gradients(
        self, bags: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean logistic loss over the bags."""
        w = self.weights
        instances = np.concatenate(bags)
        sizes = np.array([len(b) for b in bags])
        encoded, content, gate, attention, pooled, scores = self._forward(
            instances, sizes
        )
        d_logit = (scores - labels) / len(bags)
        d_instance_logit = attention * d_logit.repeat(sizes)
        d_attn_logits = d_instance_logit * (
            (encoded - pooled.repeat(sizes, axis=0)) @ w["output"]
        )
        d_gated = np.outer(d_attn_logits, w["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(d_instance_logit, w["output"])
        d_encoded += d_content @ w["content"].T + d_gate @ w["gate"].T
        d_linear = d_encoded * (1 - encoded**2)
        return {
            "encoder": instances.T @ d_linear,
            "encoder_bias": d_linear.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


def fit_attention(
    bags: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0
) -> GatedAttention:
    """Train with AdamW on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = GatedAttention.random(bags[0].shape[1], rng)
    exp_avg = dict.fromkeys(network.weights, 0.0)
    exp_avg_sq = dict.fromkeys(network.weights, 0.0)
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(bags), size=_BAGS_PER_STEP)
        lr = _LEARNING_RATE * (1 - step / _STEPS)
        for name, gradient in network.gradients(
            [bags[i] for i in batch], labels[batch]
        ).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * gradient**2
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8
            update = exp_avg[name] / (1 - 0.9**step) / denom
            network.weights[name] -= lr * (
                update + _WEIGHT_DECAY * network.weights[name]
            )
    return network
