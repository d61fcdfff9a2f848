"""Logistic regression on binary features using FTRL-proximal (McMahan et al., 2013).

Shards are trained in parallel from the same initial state, and their states are then averaged.
Each coordinate is averaged only over the shards that contain it, to avoid diluting rare features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_list, lit, pmod, struct

from stockgap.llm.runtime import Materialiser


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimiser with per-coordinate learning rates.

    A coordinate's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. Its weight
    is exactly 0 until its accumulated gradient exceeds ``l1`` in magnitude. Training runs ``mixes``
    rounds of state averaging, with ``epochs`` passes over each shard per round.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    mixes: int = 3
    epochs: int = 2
    shard_examples: int = 2500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, z: np.ndarray, n: np.ndarray, features: np.ndarray, label: int
    ) -> None:
        """Update the state in place from one example, given as distinct feature indices."""
        squared_grad_sums = n[features]
        weights = self.weights(z[features], squared_grad_sums)
        gradient = sigmoid(weights.sum()) - label
        sigma = (
            np.sqrt(squared_grad_sums + gradient**2) - np.sqrt(squared_grad_sums)
        ) / self.alpha
        z[features] += gradient - sigma * weights
        n[features] += gradient**2

    def fit(
        self, examples: DataFrame, n_features: int, materialize: Materialiser
    ) -> np.ndarray:
        """Fit weights on a materialized DataFrame of ``order``, ``label`` and ``features``."""
        n_shards = 1 + examples.count() // self.shard_examples
        sorted_examples = array_sort(collect_list(struct("order", "label", "features")))
        shards = examples.groupBy(pmod("order", lit(n_shards))).agg(
            sorted_examples.alias("examples")
        )
        shards = materialize(shards.select("examples").repartition(n_shards))
        z, n = np.zeros(n_features), np.zeros(n_features)
        for _ in range(self.mixes):
            # Collects at most one row per (shard, feature) to the driver.
            states = self._learn_shards(shards, z, n).toArrow()
            features = states["feature"].to_numpy()
            shard_counts = np.maximum(np.bincount(features, minlength=n_features), 1)
            z, n = (
                np.bincount(features, states[c].to_numpy(), n_features) / shard_counts
                for c in "zn"
            )
        return self.weights(z, n)

    def _learn_shards(
        self, shards: DataFrame, z: np.ndarray, n: np.ndarray
    ) -> DataFrame:
        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (row.values for batch in batches for row in batch["examples"]):
                local_z, local_n = z.copy(), n.copy()
                feature_lists = shard.field("features").to_numpy(zero_copy_only=False)
                examples = list(
                    zip(feature_lists, shard.field("label").to_pylist(), strict=True)
                )
                for features, label in examples * self.epochs:
                    self.learn(local_z, local_n, features, label)
                seen = np.unique(np.concatenate(feature_lists))
                yield pa.record_batch(
                    {"feature": seen, "z": local_z[seen], "n": local_n[seen]}
                )

        return shards.mapInArrow(train_partition, "feature int, z double, n double")


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that cannot overflow."""
    return np.exp(-np.logaddexp(0, -margin))
