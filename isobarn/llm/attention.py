"""Gated attention classifier for multiple instance learning (Ilse, Tomczak and Welling, 2018)."""

from dataclasses import dataclass
from itertools import islice

import numpy as np

from isobarn.llm.arrays import sizes_to_bounds, parent_indices, concat_ranges
from isobarn.llm.boosting import sigmoid

_HIDDEN, _GATES = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 1e-4


@dataclass
class GatedAttention:
    """Bag classifier that encodes each instance, applies gated attention pooling, and scores the pooled embedding."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> "GatedAttention":
        """Initialize a model that predicts 0.5 for every bag."""
        shapes = {
            "encode": (n_features, _HIDDEN),
            "attend": (_HIDDEN, _GATES),
            "gate": (_HIDDEN, _GATES),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        zero_init_sizes = {
            "encode_bias": _HIDDEN,
            "rate": _GATES,
            "score": _HIDDEN,
            "score_bias": 1,
        }
        return cls(
            weights | {name: np.zeros(size) for name, size in zero_init_sizes.items()}
        )

    @classmethod
    def fit(
        cls, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int
    ) -> "GatedAttention":
        """Train with Adam to minimize log loss on the bag labels. Every bag must be non-empty."""
        rng = np.random.default_rng(0)
        model = cls.untrained(instances.shape[1], rng)
        if not len(labels):
            return model
        first_moments = dict.fromkeys(model.weights, 0.0)
        second_moments = dict.fromkeys(model.weights, 0.0)
        epochs = (rng.permutation(len(labels)) for _ in range(steps))
        batches = (
            bags
            for order in epochs
            for bags in np.array_split(order, -(-len(order) // _BAGS_PER_STEP))
        )
        for step, bags in enumerate(islice(batches, steps), start=1):
            sizes = bounds[bags + 1] - bounds[bags]
            grads = model.gradients(
                instances[concat_ranges(bounds[bags], sizes)],
                sizes_to_bounds(sizes),
                labels[bags],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, weight in model.weights.items():
                grad = grads[name] + _WEIGHT_DECAY * weight
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
                weight -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def predict(
        self, instances: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each instance's attention weight within its bag."""
        *_, attention, _, probs = self._forward(instances, bounds)
        return probs, attention

    def gradients(
        self, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight."""
        hidden, content, gate, attention, pooled, probs = self._forward(
            instances, bounds
        )
        weights = self.weights
        bag_indices = parent_indices(bounds)
        d_logits = (probs - labels) / len(labels)
        d_instance_logits = attention * d_logits[bag_indices]
        d_attention_logits = d_instance_logits * (
            (hidden - pooled[bag_indices]) @ weights["score"]
        )
        d_product = np.outer(d_attention_logits, weights["rate"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_hidden = np.outer(d_instance_logits, weights["score"])
        d_hidden += d_content @ weights["attend"].T + d_gate @ weights["gate"].T
        d_encoding = d_hidden * (1 - hidden**2)
        return {
            "encode": instances.T @ d_encoding,
            "encode_bias": d_encoding.sum(axis=0),
            "attend": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "rate": d_attention_logits @ (content * gate),
            "score": d_logits @ pooled,
            "score_bias": d_logits.sum(keepdims=True),
        }

    def _forward(
        self, instances: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        bag_indices = parent_indices(bounds)
        starts = bounds[:-1]
        hidden = np.tanh(instances @ weights["encode"] + weights["encode_bias"])
        content = np.tanh(hidden @ weights["attend"])
        gate = sigmoid(hidden @ weights["gate"])
        attention_logits = (content * gate) @ weights["rate"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        return (
            hidden,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ weights["score"] + weights["score_bias"]),
        )
