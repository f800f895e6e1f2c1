"""Gradient-boosted trees that Spark fits and that tasks evaluate with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame


@dataclass
class Trees:
    """Decision trees as flat arrays; a leaf points to itself.

    ``score`` gives the probability of the label 1 for each row of features.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for root in self.roots:
            at = np.full(len(features), root)
            for _ in range(self.depth):
                at = np.where(features[rows, self.feature[at]] <= self.threshold[at], self.below[at], self.above[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-2 * np.clip(total, -50, 50)))


def _constant(value: float) -> Trees:
    zero = np.zeros(1, np.int64)
    return Trees(zero, zero, np.zeros(1), zero, zero, np.array([value]), 0)


def fit_trees(rows: DataFrame, rounds: int = 20, depth: int = 4, seed: int = 7) -> Trees:
    """Fit ``label`` (0 or 1) by ``features`` (array of doubles).

    ``rows`` should be stored, since it is read once per level of each tree.
    Without rows of both labels the score is constant.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return _constant(10.0 if counts.get(1) else -10.0)
    data = rows.select(array_to_vector("features").alias("features"), "label").coalesce(4).cache()
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed, stepSize=0.3, minInstancesPerNode=5,
                          maxMemoryInMB=128).fit(data)
    data.unpersist()
    nodes: list[list[float]] = []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2] = add(node.leftChild(), weight)
            nodes[at][3] = add(node.rightChild(), weight)
        return at

    roots = [add(tree.rootNode(), weight)
             for tree, weight in zip(model._call_java("trees"), model.treeWeights)]
    feature, threshold, below, above, value = zip(*nodes)
    return Trees(np.array(roots), np.array(feature, np.int64), np.array(threshold), np.array(below, np.int64),
                 np.array(above, np.int64), np.array(value), depth)
