"""Gradient-boosted trees, fitted by Spark and applied as a column expression.

Spark's tree learner fits on a bounded table of labelled rows. The fitted
trees become nested CASE expressions, so they score inside any projection,
also inside arrays, without a join or a second pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names a feature of the row (or array element) that is scored.
Feature = Callable[[str], Column]


@dataclass(frozen=True)
class Branch:
    """A split (``left`` if the feature is at most ``threshold``) or, without a feature, a leaf's value."""

    value: float = 0.0
    feature: str | None = None
    threshold: float = 0.0
    left: Branch | None = None
    right: Branch | None = None

    def score(self, feature: Feature) -> Column:
        if self.feature is None:
            return F.lit(self.value)
        return F.when(feature(self.feature) <= self.threshold, self.left.score(feature)).otherwise(self.right.score(feature))


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[tuple[float, Branch]]

    def probability(self, feature: Feature) -> Column:
        """Probability of label 1, from 0 to 1."""
        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + F.lit(weight) * tree.score(feature)
        return 1 / (1 + F.exp(-2 * margin))


def _branch(node, features: list[str]) -> Branch:
    if node.subtreeDepth() == 0:
        return Branch(value=node.prediction())
    split = node.split()
    return Branch(
        feature=features[split.featureIndex()],
        threshold=split.threshold(),
        left=_branch(node.leftChild(), features),
        right=_branch(node.rightChild(), features),
    )


def fit_trees(rows: DataFrame, features: list[str], label: str = "label", rounds: int = 10, depth: int = 3, weight: str | None = None) -> BoostedTrees | None:
    """Fit on labelled rows; None unless both labels occur. The caller bounds the rows, for instance by counting equal ones in ``weight``."""
    table = rows.select(F.col(label).cast("double").alias("label"), (F.col(weight) if weight else F.lit(1)).cast("double").alias("row_weight"), *(F.col(f).cast("double").alias(f) for f in features))
    sizes = {r["label"]: r["count"] for r in table.groupBy("label").count().collect()}
    if set(sizes) != {0.0, 1.0}:
        return None
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(table)
    learner = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=7)
    if weight:
        # Spark looks for splits in a random part of the rows, at least 10,000 and at least the square of the bins.
        # One counted row may stand for many, so the bins are enough for all rows.
        learner = learner.setWeightCol("row_weight").setMaxBins(max(learner.getMaxBins(), math.ceil(math.sqrt(sum(sizes.values())))))
    model = learner.fit(vectors)
    return BoostedTrees([(w, _branch(t._java_obj.rootNode(), features)) for w, t in zip(model.treeWeights, model.trees)])
