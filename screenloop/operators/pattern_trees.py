"""Boosted trees fitted on counts of symptom patterns, for many small fits at once.

A fit needs only how many rows of each class have each of the 2^k patterns of k flags. That makes it
small enough for a single task, so Spark can run one fit per group in parallel. The trees are those that
MLlib's ``GBTClassifier`` grows on the same counts (log loss, variance as impurity, every flag at every
node); use ``model.fit_classifier`` where one model is wanted, as it can be saved and loaded.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from screenloop.schema import FLAGS, GBT_PARAMS


def pattern_number() -> Column:
    """A row's flags as the bits of a number; as in scoring, a missing flag reads as 1."""
    return reduce(add, (F.when(F.col(flag) <= 0, 0).otherwise(1 << i) for i, flag in enumerate(FLAGS)))


def boosted_margins(counts: np.ndarray, params: dict | None = None) -> np.ndarray:
    """Fit on ``counts`` (class 0 or 1, pattern) and return every pattern's margin.

    A positive margin means class 1, whose probability is 1 / (1 + exp(-2 * margin)). Patterns without
    rows get the margin of the leaves that they fall into; without any rows, all margins are 0."""
    params = {**GBT_PARAMS, **(params or {})}
    negative, positive = np.asarray(counts, float)
    patterns = np.arange(len(negative))
    bits = patterns[:, None] >> np.arange(len(patterns).bit_length() - 1) & 1
    margin = _tree(bits, negative + positive, positive - negative, params["maxDepth"])
    for _ in range(params["maxIter"] - 1):
        residual = 4 * positive / (1 + np.exp(2 * margin)) - 4 * negative / (1 + np.exp(-2 * margin))
        margin += params["stepSize"] * _tree(bits, negative + positive, residual, params["maxDepth"])
    return margin


def _tree(bits: np.ndarray, weight: np.ndarray, total: np.ndarray, depth: int) -> np.ndarray:
    """Mean of ``total`` per ``weight`` in each pattern's leaf of one regression tree."""
    node = np.zeros(len(bits), int)
    for level in range(depth):
        # Weight and total of each node, and of its rows that have a flag.
        n, t = (np.bincount(node, x, 1 << level)[:, None] for x in (weight, total))
        n1, t1 = (np.stack([np.bincount(node, x * b, 1 << level) for b in bits.T], 1) for x in (weight, total))
        splits = (n1 > 0) & (n1 < n)
        spread = np.where(splits, t1**2 / np.where(splits, n1, 1) + (t - t1) ** 2 / np.where(splits, n - n1, 1), 0)
        gain = np.where(splits, spread - t**2 / np.maximum(n, 1), 0)
        flag, useful = gain.argmax(1), gain.max(1) > 1e-9
        node = 2 * node + np.where(useful[node], bits[np.arange(len(bits)), flag[node]], 0)
    n, t = (np.bincount(node, x, 1 << depth) for x in (weight, total))
    return (t / np.maximum(n, 1))[node]
