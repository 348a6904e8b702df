"""Sparse logistic regression trained with FTRL (follow-the-regularized-leader, McMahan et al., 2013).

Examples are hash-partitioned into shards. In each round, every shard trains independently from the
shared optimizer state, and the resulting states are averaged. Shard assignment and row order depend
only on the examples, so training is deterministic across clusters and task retries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from orderloom.llm.arrays import parent_indices

LinkFunction = Callable[[np.ndarray], np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Features(NamedTuple):
    """Sparse features in CSR format (`bounds`, `columns`, `values`), plus a few `dense` features.

    A weight matrix has one row per output; its last columns correspond to the dense features.
    """

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    @classmethod
    def with_intercept(
        cls, bounds: np.ndarray, columns: np.ndarray, values: np.ndarray
    ):
        return cls(bounds, columns, values, np.ones((len(bounds) - 1, 1)))

    def plus(self, feature: np.ndarray) -> "Features":
        return self._replace(dense=np.column_stack([self.dense, feature]))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        row_indices = parent_indices(np.diff(self.bounds))
        num_rows = len(self.dense)
        sparse_logits = [
            np.bincount(row_indices, coefs[self.columns] * self.values, num_rows)
            for coefs in weights
        ]
        return (
            np.column_stack(sparse_logits)
            + self.dense @ weights[:, -self.dense.shape[1] :].T
        )

    def block(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the active weight columns for rows `start:end` and a dense matrix over them."""
        bounds = self.bounds[start : end + 1]
        active_columns, col_indices = np.unique(
            self.columns[bounds[0] : bounds[-1]], return_inverse=True
        )
        matrix = np.zeros((len(bounds) - 1, len(active_columns)))
        matrix[parent_indices(np.diff(bounds)), col_indices] = self.values[
            bounds[0] : bounds[-1]
        ]
        dense_columns = np.arange(-self.dense.shape[1], 0)
        return np.concatenate([active_columns, dense_columns]), np.hstack(
            [matrix, self.dense[start:end]]
        )


# Converts a table of examples to features and targets. NaN targets contribute no gradient.
PrepareFunction = Callable[[pa.Table], tuple[Features, np.ndarray]]


@dataclass(frozen=True)
class Ftrl:
    """An FTRL optimizer with its learning rate, elastic-net penalties and sharding settings.

    In each of the `rounds`, a shard runs full epochs until it has taken at least `min_steps` steps.
    """

    rate: float
    l1: float
    l2: float
    rounds: int = 2
    min_steps: int = 200
    batch_rows: int = 16
    shard_rows: int = 2000

    def weights(self, grad_sum: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums (z) and squared gradient sums (n)."""
        soft_thresholded = np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0)
        return -soft_thresholded / ((1 + np.sqrt(grad_sq_sum)) / self.rate + self.l2)

    def train(
        self,
        examples: DataFrame,
        prepare: PrepareFunction,
        link: LinkFunction,
        scales: np.ndarray,
    ) -> np.ndarray:
        """Fit weights on materialized `examples`, each with a unique pseudorandom `order` value.

        `scales` has the same shape as the weights and scales each feature separately per output.
        """
        shard_id = pmod(
            xxhash64("order"), lit(ceil(examples.count() / self.shard_rows) or 1)
        )
        state = np.zeros((2, *scales.shape), np.float32)

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("order")
            updated_state = self._descend(state.copy(), *prepare(shard), link, scales)
            blobs = [
                output_state.tobytes() for output_state in updated_state.swapaxes(0, 1)
            ]
            order = pa.repeat(shard["order"][0], len(blobs))
            return pa.table(
                {"order": order, "output": np.arange(len(blobs)), "state": blobs}
            )

        # Average per output on the executors, since all shard states may not fit on one node.
        def average_states(group: pa.Table) -> pa.Table:
            blobs = group.sort_by("order")["state"]
            mean = sum(np.frombuffer(blob.as_py(), np.float32) for blob in blobs) / len(
                blobs
            )
            return pa.table({"output": group["output"][:1], "state": [mean.tobytes()]})

        for _ in range(self.rounds):
            shards = examples.withColumn("shard", shard_id).groupBy("shard")
            shard_states = shards.applyInArrow(
                train_shard, "order long, output long, state binary"
            )
            averaged = shard_states.groupBy("output").applyInArrow(
                average_states, "output long, state binary"
            )
            for output, mean in averaged.collect():
                state[:, output] = np.frombuffer(mean, np.float32).reshape(2, -1)
        return (self.weights(*state) * scales).astype(np.float32)

    def _descend(
        self,
        state: np.ndarray,
        features: Features,
        targets: np.ndarray,
        link: LinkFunction,
        scales: np.ndarray,
    ) -> np.ndarray:
        batch_starts = list(range(0, len(targets), self.batch_rows))
        for start in batch_starts * ceil(self.min_steps / len(batch_starts)):
            end = start + self.batch_rows
            active_columns, matrix = features.block(start, end)
            (grad_sum, grad_sq_sum), scale = (
                state[:, :, active_columns],
                scales[:, active_columns],
            )
            weights = self.weights(grad_sum, grad_sq_sum)
            errors = np.nan_to_num(
                link(matrix @ (weights * scale).T) - targets[start:end]
            )
            gradient = errors.T @ matrix * scale
            new_grad_sq_sum = grad_sq_sum + gradient**2
            sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.rate
            state[:, :, active_columns] = (
                grad_sum + gradient - sigma * weights,
                new_grad_sq_sum,
            )
        return state
