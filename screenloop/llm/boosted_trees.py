"""Histogram gradient-boosted trees for document scores.

MLlib fits the trees on binned features; the fitted trees are then flattened into arrays, so that a
whole batch of documents walks down each tree together in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenloop.llm.staging import fresh_folder

#: Labelled documents that a model is fitted on at most. They are drawn by a hash of their doc_id.
MAX_LABELLED = 12_000
ROUNDS, DEPTH, STEP = 30, 4, 0.2


@dataclass(frozen=True)
class BoostedTrees:
    """Flattened trees: for node ``i`` its feature, threshold and children; leaves lead to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Sum of the trees' votes for each row of features."""
        rows, total = np.arange(len(features)), np.zeros(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                low = features[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return total

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * self.margin(features)))


def constant(share: float) -> BoostedTrees:
    """A single leaf: the answer where there is nothing to learn from."""
    share = min(max(share, 0.01), 0.99)
    zero = np.zeros(1, int)
    return BoostedTrees(zero, zero, np.zeros(1), zero, zero, np.array([np.log(share / (1 - share)) / 2]), 1)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_LABELLED) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents: doc_id, text, label (0 or 1).

    The ids drawn are broadcast; their number is bounded by ``max_rows``. Of several texts under one
    doc_id, the first in alphabetical order is taken, so repeated rows don't add to the sample.
    """
    drawn = (
        labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1)).distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("doc_id", "text", "label")


def fit_trees(rows: DataFrame, rounds: int = ROUNDS, depth: int = DEPTH) -> BoostedTrees:
    """Fit on ``features`` (array of double) and ``label``; without both classes, a constant."""
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return constant(float(next(iter(counts), 0.5)))
    vectors = rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=STEP, maxBins=64, seed=7).fit(vectors.coalesce(2))
    return _flatten(model, rows, depth)


def _flatten(model, rows: DataFrame, depth: int) -> BoostedTrees:
    """Arrays from the table of nodes that MLlib stores with a model (its size follows the model's)."""
    folder = fresh_folder(rows, "model")
    model.write().save(folder)
    node: Column = F.col("nodeData")
    table = rows.sparkSession.read.parquet(f"{folder}/data").select(
        "treeID", node["id"].alias("id"), node["prediction"].alias("value"), node["leftChild"].alias("left"),
        node["rightChild"].alias("right"), node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
    )
    nodes = table.toPandas().sort_values(["treeID", "id"])
    tree, own = nodes["treeID"].to_numpy(), nodes["id"].to_numpy()
    first = np.searchsorted(tree, np.arange(tree.max() + 1))
    leaf = nodes["left"].to_numpy() < 0
    here = first[tree] + own
    return BoostedTrees(
        roots=first,
        feature=np.where(leaf, 0, nodes["feature"].to_numpy()),
        threshold=np.where(leaf, 0.0, nodes["threshold"].to_numpy(float)),
        left=np.where(leaf, here, first[tree] + nodes["left"].to_numpy()),
        right=np.where(leaf, here, first[tree] + nodes["right"].to_numpy()),
        value=nodes["value"].to_numpy() * np.array(model.treeWeights)[tree],
        depth=depth,
    )
